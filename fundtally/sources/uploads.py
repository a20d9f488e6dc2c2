"""Parse and validate raw uploads (``upload_files``), where each row contains a whole file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    map_from_arrays,
    posexplode_outer,
    sequence,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from fundtally.functions.csv_text import (
    has_unclosed_quote,
    null_if_missing,
    parse_value,
    split_fields,
    split_records,
    unquote,
)
from fundtally.functions.json_text import json_elements
from fundtally.schemas import LOOKUP_TABLES, SHEET_TABLES, TABLES

RECORDS_PER_CHUNK = 2_000

# Ordering columns for uploaded records; later records supersede earlier ones.
ARRIVAL_ORDER = ("received_at", "file_id", "record_no")


def filter_by_kind(uploads: DataFrame, *kinds: str) -> DataFrame:
    """Filter uploads, or rows derived from them, to the given ``kinds``."""
    return uploads.filter(col("kind").isin(*kinds))


def required_headers() -> Column:
    """Return the required CSV headers for each row's ``kind``."""
    headers = lit([TABLES[kind].required_headers for kind in SHEET_TABLES])
    return map_from_arrays(lit(list(SHEET_TABLES)), headers)[col("kind")]


def with_file_errors(uploads: DataFrame) -> DataFrame:
    """Add ``fault``, the file-level validation error, or null for a valid file. A bare CR counts as a line break.

    The first matching error is reported: ``unclosed_quote`` or ``missing_column`` for a CSV file,
    ``not_an_array`` for a lookup, and ``unknown_kind`` for any other file.
    """

    def get_sheet_error(records: Column) -> Column:
        # An unclosed quote turns the rest of the file into one record, so only the last needs checking.
        unclosed = has_unclosed_quote(try_element_at(records, lit(-1)))
        missing = array_except(required_headers(), _parse_header(records))
        return when(unclosed, "unclosed_quote").when(
            array_size(missing) > 0, "missing_column"
        )

    content, kind = col("content"), col("kind")
    file_error = (
        when(
            kind.isin(*SHEET_TABLES),
            transform(array(split_records(content, bare_cr=True)), get_sheet_error)[0],
        )
        .when(
            kind.isin(*LOOKUP_TABLES),
            when(json_elements(content).isNull(), "not_an_array"),
        )
        .otherwise("unknown_kind")
    )
    return uploads.withColumn("fault", file_error)


def _parse_header(records: Column) -> Column:
    return coalesce(transform(split_fields(get(records, 0)), unquote), array())


def parse_sheet_records(
    uploads: DataFrame, header_names: Sequence[str] = (), bare_cr: bool = False
) -> DataFrame:
    """Explode the ``content`` of CSV uploads into one row per ``record``, split into still-quoted ``fields``.

    ``record_no`` 0 is the header row, which is emitted even for an empty file. Every row includes the
    file's ``header``, its ``missing_columns``, and the ``positions`` of ``header_names`` in the header.
    Records are repartitioned in chunks so that a large file is parsed in parallel.
    With ``bare_cr``, a bare CR also terminates a record.
    """
    metadata_columns = [column for column in uploads.columns if column != "content"]
    header_exprs = {
        "missing_columns": array_except(required_headers(), "header"),
        "positions": array(
            *(array_position("header", name) - 1 for name in header_names)
        ).cast("array<int>"),
    }
    sheets = (
        uploads.select(
            *metadata_columns, split_records(col("content"), bare_cr).alias("records")
        )
        .withColumn("header", _parse_header(col("records")))
        .withColumns(header_exprs)
    )
    chunk_starts = sequence(
        lit(0), greatest(array_size("records") - 1, lit(0)), lit(RECORDS_PER_CHUNK)
    )
    chunks = (
        sheets.withColumn("start", explode(chunk_starts))
        .withColumn("records", F.slice("records", col("start") + 1, RECORDS_PER_CHUNK))
        .repartition("file_id", "start")
    )
    return chunks.select(
        "*", posexplode_outer("records").alias("offset", "record")
    ).select(
        *metadata_columns,
        "header",
        *header_exprs,
        (col("start") + zeroifnull("offset")).alias("record_no"),
        "record",
        split_fields(col("record")).alias("fields"),
    )


def parse_typed_records(
    uploads: DataFrame,
    kind: str,
    extra_columns: Sequence[str] = (),
    not_null: Sequence[str] = (),
    check_types: bool = True,
) -> DataFrame:
    """Run :func:`parse_sheet_records` for one kind, resolving required columns and ``extra_columns`` by header.

    ``reason`` is null for a valid row. It is ``missing_columns`` for every row of a file that lacks a
    required header; otherwise it is the record's first validation error: ``surplus_fields``,
    ``invalid_<column>`` or, for the ``not_null`` columns, ``missing_<column>``. If ``check_types`` is
    false, a value that cannot be cast becomes null without being flagged as invalid.
    """
    table = TABLES[kind]
    columns = [*table.required, *extra_columns]
    records = parse_sheet_records(
        filter_by_kind(uploads, kind), [table.header(column) for column in columns]
    )
    raw_values = {
        f"{column}_text": field_value(col("positions")[index])
        for index, column in enumerate(columns)
    }
    typed_values = {
        column: parse_value(col(f"{column}_text"), table.types[column])
        for column in columns
    }

    reason = (
        when(array_size("missing_columns") > 0, "missing_columns")
        .when(is_header(), None)
        .when(array_size("fields") > array_size("header"), "surplus_fields")
    )
    for column in columns:
        if check_types and table.types[column] != "string":
            reason = reason.when(
                col(column).isNull() & col(f"{column}_text").isNotNull(),
                f"invalid_{column}",
            )
        if column in not_null:
            reason = reason.when(col(column).isNull(), f"missing_{column}")
    return (
        records.withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("reason", reason)
        .drop("positions", *raw_values)
    )


def field_value(position: Column) -> Column:
    """Return the unquoted field at the zero-based ``position``, or null if it is out of range or a missing value."""
    return null_if_missing(unquote(get("fields", position)))


def is_header() -> Column:
    """Return whether a row is its file's header row."""
    return col("record_no") == 0


def select_with_validation_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from :func:`parse_typed_records`, plus those :func:`accepted` and :func:`rejected` need."""
    error_context = when(is_header(), array_join("missing_columns", ", ")).otherwise(
        col("record")
    )
    detail = when(col("reason").isNotNull(), error_context)
    return records.select(
        "file_id", "record_no", *columns, "reason", detail.alias("detail")
    )


def accepted(triaged: DataFrame) -> DataFrame:
    """Return the valid data records, excluding header rows."""
    return triaged.filter(col("reason").isNull() & ~is_header()).drop(
        "reason", "detail"
    )


def rejected(triaged: DataFrame) -> DataFrame:
    """Return the quarantine rows: each invalid record with its raw text, and each skipped file once, as record 0."""
    is_skipped_file = is_header() & col("reason").isNotNull()
    is_invalid_record = col("reason") != "missing_columns"
    return triaged.filter(is_skipped_file | is_invalid_record).select(
        "file_id", "record_no", "reason", "detail"
    )


def parse_lookup_lists(uploads: DataFrame) -> DataFrame:
    """Parse uploaded maps and catalogs into ``elements``, which is null unless the file is a single JSON array."""
    return (
        filter_by_kind(uploads, *LOOKUP_TABLES)
        .withColumn("elements", json_elements(col("content")))
        .drop("content")
    )


def find_malformed_lists(lookups: DataFrame) -> DataFrame:
    """Return the quarantine rows for :func:`parse_lookup_lists`, with the same schema as :func:`rejected`."""
    return lookups.filter(col("elements").isNull()).select(
        "file_id",
        lit(0).alias("record_no"),
        lit("no_json_array").alias("reason"),
        col("kind").alias("detail"),
    )


def explode_lookup_entries(lookups: DataFrame) -> DataFrame:
    """Return one row per element with its ``pos``, ``id``, and ``title`` (maps) or ``category`` (catalogs)."""
    metadata_columns = [column for column in lookups.columns if column != "elements"]
    elements = lookups.select(
        *metadata_columns, posexplode_outer("elements").alias("pos", "element")
    ).dropna(subset="pos")
    chunks = elements.repartition(
        *metadata_columns, floor(col("pos") / RECORDS_PER_CHUNK)
    )
    return chunks.withColumn(
        "entry", from_json("element", "id bigint, title string, category bigint")
    ).select(
        *metadata_columns,
        "pos",
        "entry.id",
        when(col("kind") == "challenge_map", col("entry.title")).alias("title"),
        when(col("kind") == "proposal_catalog", col("entry.category")).alias(
            "category"
        ),
    )
