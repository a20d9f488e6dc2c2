"""CSV source for spreadsheet exports.

Spark's built-in CSV reader applies one header to all files, converts a quoted CRLF to LF, and reads
a file with multiline fields in a single task. This module instead reads files as text lines, which
are splittable, and then merges the lines that belong to one multiline record.
"""

from urllib.parse import unquote as unquote_url

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from fundtally import files
from fundtally.errors import MAX_ERROR_EXAMPLES, InputError
from fundtally.functions.csv_text import (
    has_unclosed_quote,
    null_if_missing,
    parse_value,
    split_fields,
    unquote,
)
from fundtally.operators.joins import lookup_join
from fundtally.operators.windows import SlicedWindow, max_before, sum_before
from fundtally.schemas import TableSpec
from fundtally.session import materialize, release

# Sort key column that preserves the order of records in their source files.
READING_ORDER = "_reading_order"
EXCERPT_LENGTH = 80


def read_sheet(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a CSV file or folder, resolving each file's columns by name, and add :data:`READING_ORDER`.

    Outside quotes, LF, CRLF and a bare CR each terminate a record, and lines containing only spaces and
    tabs are skipped. Declared columns get their schema name and type; other columns remain strings and
    are null for files that lack them. A required column is included only if every file has it.

    Four errors fail the job and report the source file: invalid UTF-8, which could make different titles
    compare equal; an unclosed quote, which would consume all later records; a record with extra fields,
    whose values may have shifted; and a value that cannot be cast to its declared type.
    """
    records = _read_lines(spark, path)
    headers = _collect_distinct_headers(records)
    _raise_on_invalid_encoding(headers)
    if any(header.multi_line for header in headers):
        records = _merge_multiline_records(_read_lines_with_endings(spark, path))
        headers = _collect_distinct_headers(records)
    if not headers:
        return records.select(READING_ORDER)
    return _map_fields_to_columns(
        _with_header_index(records.filter(_is_record()), headers), headers, table
    )


def _read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read one row per line into ``text``. Without a ``separator``, split on any line break."""
    lines = spark.read.text(
        files.escape_glob(path), lineSep=separator, recursiveFileLookup=True
    )
    sort_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    return lines.select(sort_key.alias(READING_ORDER), col("value").alias("text"))


def _read_lines_with_endings(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``text`` and its ``ending``, which is part of the value inside a quoted field.

    Spark does not expose the line terminator, so the read splits on LF only and CRs are handled here.
    """
    parts = split(concat("text", lit("\n")), r"(?<=\r)(?!\n)")
    lines = _read_lines(spark, path, "\n").select(
        READING_ORDER, posexplode(parts).alias("part", "ended")
    )
    text = rtrim("ended", lit("\r\n"))
    return lines.select(
        col(READING_ORDER).withField("part", col("part")).alias(READING_ORDER),
        text.alias("text"),
        substr("ended", length(text) + 1).alias("ending"),
    )


def _source_file() -> Column:
    return col(READING_ORDER)["file"].alias("file")


def _is_record() -> Column:
    return ltrim("text", lit(" \t")) != ""


def _get_header_per_file(records: DataFrame) -> DataFrame:
    first_record = min_by(
        "text", when(_is_record(), col(READING_ORDER).dropFields("file"))
    )
    multi_line = bool_or(has_unclosed_quote(col("text"))).alias("multi_line")
    sanitized = make_valid_utf8("text")
    bad_line = F.min(
        when(
            ~is_valid_utf8("text"),
            struct(_source_file(), left(sanitized, lit(EXCERPT_LENGTH))),
        )
    )
    agg_exprs = (
        split_fields(make_valid_utf8(first_record)).alias("fields"),
        multi_line,
        bad_line.alias("foreign"),
    )
    return records.groupBy(_source_file()).agg(*agg_exprs).dropna(subset="fields")


def _collect_distinct_headers(records: DataFrame) -> list[Row]:
    """Collect the ``fields`` and ``names`` of each distinct header, in order of appearance.

    ``multi_line`` flags whether any file with that header has multiline records. ``foreign`` holds a
    sample file and line with invalid UTF-8, if there is one.
    """
    headers = (
        _get_header_per_file(records)
        .groupBy("fields")
        .agg(
            F.min("file").alias("file"),
            F.max("multi_line").alias("multi_line"),
            F.min("foreign").alias("foreign"),
        )
    )
    return sorted(
        headers.withColumn("names", transform("fields", unquote)).collect(),
        key=lambda row: row.file,
    )


def _raise_on_invalid_encoding(headers: list[Row]) -> None:
    if bad_lines := sorted(header.foreign for header in headers if header.foreign)[
        :MAX_ERROR_EXAMPLES
    ]:
        locations = "; ".join(
            f"{unquote_url(file)}: {text}" for file, text in bad_lines
        )
        raise InputError(f"A spreadsheet is not saved as UTF-8: {locations}")


def _with_header_index(records: DataFrame, headers: list[Row]) -> DataFrame:
    """Add ``header_no``, the index in ``headers`` of the header of each record's source file."""
    if len(headers) == 1:
        return records.withColumn("header_no", lit(0))
    header_index = (
        array_position(lit([header.fields for header in headers]), col("fields")) - 1
    )
    index_by_file = materialize(
        _get_header_per_file(records).select(
            "file", header_index.cast("int").alias("header_no")
        )
    )
    return lookup_join(
        records.select("*", _source_file()), index_by_file, "file", "inner"
    ).drop("file")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field with the preceding line.

    Each line preserves the quote state (inside or outside), toggles it, or resets it to a fixed value.
    A line's starting state can therefore be derived from the last reset and the number of toggles since.
    """
    open_from_outside, open_from_inside = (
        has_unclosed_quote(concat(lit(prefix), "text")) for prefix in ("", '"')
    )
    window = SlicedWindow(["file"], [READING_ORDER])
    sliced = window.slice(lines.select("*", _source_file()))
    toggle_count = sum_before((open_from_outside & ~open_from_inside).cast("int"))
    with_counts = window.add(
        sliced, flips=toggle_count, lines_before=sum_before(lit(1))
    )
    state_reset = when(
        open_from_outside == open_from_inside,
        struct(READING_ORDER, (open_from_outside.cast("int") + col("flips"))),
    )
    with_state = materialize(window.add(with_counts, settled=max_before(state_reset)))
    starts_record = (zeroifnull("settled.col2") + col("flips")) % 2 == 0
    try:
        _raise_on_unclosed_quotes(
            with_state,
            starts_record,
            when(starts_record, open_from_outside).otherwise(open_from_inside),
        )
        start_key = when(starts_record, col(READING_ORDER))
        grouped = window.add(with_state, opened=max_before(start_key)).groupBy(
            coalesce(start_key, "opened").alias("record")
        )
        order_by = ", ".join(
            f"{READING_ORDER}.{field}" for field in ("block", "line", "part")
        )
        text = rtrim(
            expr(f"listagg(text || ending) WITHIN GROUP (ORDER BY {order_by})"),
            lit("\r\n"),
        )
        return materialize(
            grouped.agg(text.alias("text")).withColumnRenamed("record", READING_ORDER)
        )
    finally:
        release(sliced, with_state)


def _raise_on_unclosed_quotes(
    lines: DataFrame, starts_record: Column, ends_in_quotes: Column
) -> None:
    """Raise :class:`InputError` if a file ends inside a quoted field, reporting where its last record starts."""
    record_start = struct(
        (col("lines_before") + 1).alias("line"),
        left("text", lit(EXCERPT_LENGTH)).alias("text"),
    )
    end_states = lines.groupBy("file").agg(
        max_by(ends_in_quotes, "lines_before").alias("unclosed"),
        F.max(when(starts_record, record_start)).alias("last"),
    )
    malformed = (
        end_states.filter("unclosed")
        .select("file", "last.*")
        .orderBy("file")
        .take(MAX_ERROR_EXAMPLES)
    )
    if malformed:
        locations = "; ".join(
            f"line {line} of {unquote_url(file)}: {text}"
            for file, line, text in malformed
        )
        raise InputError(
            f"A quote never closes in the record that begins on {locations}"
        )


def _map_fields_to_columns(
    records: DataFrame, headers: list[Row], table: TableSpec
) -> DataFrame:
    """Parse ``records`` into the union of the columns in ``headers``, using one projection for all headers."""

    def lookup_by_header(values: list) -> Column:
        return lit(values)[col("header_no")]

    # Explode a single-element array so the optimizer does not re-evaluate the split for each reference.
    with_fields = records.withColumn(
        "fields", explode(array(split_fields(col("text"))))
    )
    header_fields = lookup_by_header([header.fields for header in headers])
    extra_fields_error = _raise_parse_error(
        "A record has more fields than the header", col("text")
    )
    is_data = when(array_size("fields") > array_size(header_fields), extra_fields_error)
    is_data = is_data.otherwise(col("fields") != header_fields)

    layouts = [_resolve_column_names(header.names, table) for header in headers]
    position_maps = [
        {name.lower(): position for position, name in enumerate(names)}
        for names in layouts
    ]
    declared = {
        column
        for column in table.types
        if any(table.header(column) in header.names for header in headers)
    }
    columns = {}
    for name in dict.fromkeys(name for names in layouts for name in names):
        text = null_if_missing(
            unquote(
                get(
                    "fields",
                    lookup_by_header(
                        [positions.get(name.lower(), -1) for positions in position_maps]
                    ),
                )
            )
        )
        value = (
            _cast_or_raise(text, table.header(name), table.types[name])
            if name in declared
            else text
        )
        columns.setdefault(name.lower(), value.alias(name))
    missing_required = [
        column
        for column in table.required
        if any(column not in names for names in layouts)
    ]
    return (
        with_fields.filter(is_data)
        .select(*columns.values(), READING_ORDER)
        .drop(*missing_required)
    )


def _resolve_column_names(headers: list[str], table: TableSpec) -> list[str]:
    """Map CSV ``headers`` to unique column names. Declared columns take precedence on a name collision."""
    present_columns = (
        column for column in table.types if table.header(column) in headers
    )
    names = {headers.index(table.header(column)): column for column in present_columns}
    used_names = set(names.values())
    for position, header in enumerate(headers):
        if position not in names:
            name = header or f"_c{position}"
            while name.lower() in used_names:
                name += "_extra"
            used_names.add(name.lower())
            names[position] = name
    return [names[position] for position in range(len(headers))]


def _cast_or_raise(text: Column, header: str, data_type: str) -> Column:
    if data_type == "string":
        return text
    # Tools that store nullable id columns as floats export 12 as 12.0.
    normalized = regexp_replace(text, r"\.0+\z", "") if data_type == "bigint" else text
    cast_error = _raise_parse_error(
        f"The column '{header}' holds a value that is no {data_type}", text
    )
    return coalesce(
        parse_value(normalized, data_type), when(text.isNotNull(), cast_error)
    )


def _raise_parse_error(message: str, value: Column) -> Column:
    return raise_error(
        concat(lit(f"{message}: "), value, lit(" (in "), _source_file(), lit(")"))
    )
