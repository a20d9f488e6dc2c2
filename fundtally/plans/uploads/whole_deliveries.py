"""Load each delivery of uploaded files atomically.

The files in a delivery reference each other, so reports on a partial load would be misleading. Each
kind of file has its own table, which is the union of all versions in the output folder. A single
version holds a delivery's records for every table, so they all become visible at the same time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from fundtally.errors import raise_if_not_empty
from fundtally.functions.csv_text import parse_value
from fundtally.operators.batches import split_by_hash
from fundtally.operators.joins import lookup_join
from fundtally.schemas import LOOKUP_TABLES, SHEET_TABLES, TABLES
from fundtally.session import cached, materialize, release
from fundtally.sinks.outputs import (
    QUARANTINE,
    RESULT,
    Output,
    OutputFolder,
    Version,
    read_versions,
)
from fundtally.sources import uploads
from fundtally.sources.tables import Source, read_table

BROKEN_FILES = "broken_files"
LOADED_FILES = "loaded_files"
LATE_FILES = "late_files"
LINEAGE_COLUMNS = ("delivery_id", "file_id")


def load_whole_deliveries(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    batches: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Load every new delivery that has no invalid files, and return the load status of each delivery.

    A file is invalid if it has an unclosed quote, its header lacks a required column, it is not the
    expected JSON array, or its kind is unknown. Invalid files are listed in ``broken_files``, or with
    ``strict`` fail the job before anything is written. Their delivery is skipped entirely and retried
    on the next run. Records with more fields than their header go to ``quarantine``.

    Each delivery is loaded exactly once, even if the job is interrupted or rerun. Late-arriving files
    are only listed in ``late_files``. ``batches`` splits a backlog into separately committed batches.
    """
    upload_files = read_table(spark, source, "upload_files")
    folder = OutputFolder(spark, output)
    loaded_files = folder.read_appended(
        LOADED_FILES, "delivery_id bigint, file_id bigint"
    )
    loaded_deliveries = loaded_files.select("delivery_id").distinct()
    late_files = lookup_join(
        upload_files.select(*LINEAGE_COLUMNS),
        loaded_deliveries,
        "delivery_id",
        "left_semi",
    ).exceptAll(loaded_files)
    pending_files = (
        lookup_join(upload_files, loaded_deliveries, "delivery_id", "left_anti")
        if folder.latest()
        else upload_files
    )
    # Materialize the lookup file contents in this pass, so reading them later does not rescan every spreadsheet.
    lookup_content = when(col("kind").isin(*LOOKUP_TABLES), col("content")).alias(
        "content"
    )
    checked_files = materialize(
        uploads.with_file_errors(pending_files).select(
            *LINEAGE_COLUMNS, "kind", "fault", lookup_content
        )
    )
    if strict:
        raise_if_not_empty(
            _filter_invalid_files(checked_files).orderBy("file_id"), "broken files"
        )
    versions = []
    for batch in zip(
        *(
            split_by_hash(df, "delivery_id", batches)
            for df in (pending_files, checked_files, late_files)
        )
    ):
        with folder.new_version() as version:
            _load_deliveries(version, *batch)
        versions.append(version)
    release(checked_files)
    rejected_deliveries = read_versions(spark, versions, RESULT).filter(
        ~col("accepted")
    )
    return folder.read_appended(RESULT).filter("accepted").union(rejected_deliveries)


def _filter_invalid_files(checked_files: DataFrame) -> DataFrame:
    return checked_files.dropna(subset="fault").drop("content")


def _load_deliveries(
    version: Version,
    upload_files: DataFrame,
    checked_files: DataFrame,
    late_files: DataFrame,
) -> None:
    version.write(LATE_FILES, late_files)
    rejected_deliveries = version.write(
        BROKEN_FILES, _filter_invalid_files(checked_files)
    ).select("delivery_id")

    def filter_valid_deliveries(files: DataFrame) -> DataFrame:
        return lookup_join(
            files.select(*LINEAGE_COLUMNS, "kind", "content"),
            rejected_deliveries,
            "delivery_id",
            "left_anti",
        )

    version.write(
        LOADED_FILES, filter_valid_deliveries(checked_files).select(*LINEAGE_COLUMNS)
    )
    sheet_records = _extract_data_records(
        uploads.filter_by_kind(filter_valid_deliveries(upload_files), *SHEET_TABLES)
    )
    with cached(sheet_records) as records, cached(
        uploads.explode_lookup_entries(
            uploads.parse_lookup_lists(filter_valid_deliveries(checked_files))
        )
    ) as entries:
        reason = lit("surplus_fields").alias("reason")
        version.write(
            QUARANTINE,
            records.filter("rejected").select(
                *LINEAGE_COLUMNS, "record_no", reason, "detail"
            ),
        )
        for kind in SHEET_TABLES:
            version.write(
                kind, _build_sheet_table(records.filter(~col("rejected")), kind)
            )
        for kind in LOOKUP_TABLES:
            version.write(
                kind,
                uploads.filter_by_kind(entries, kind).select(
                    *LINEAGE_COLUMNS, *TABLES[kind].required
                ),
            )
        record_statuses = records.select("delivery_id", "rejected").union(
            entries.select("delivery_id", lit(False))
        )
        version.write(RESULT, _summarize_deliveries(checked_files, record_statuses))


def _extract_data_records(sheets: DataFrame) -> DataFrame:
    """Parse the non-header records of ``sheets``. Only ``rejected`` records keep their raw text, in ``detail``."""
    records = uploads.parse_sheet_records(sheets, bare_cr=True).filter(
        ~uploads.is_header()
    )
    has_extra_fields = array_size("fields") > array_size("header")
    rejected = has_extra_fields.alias("rejected")
    detail = when(has_extra_fields, col("record")).alias("detail")
    return records.select(
        *LINEAGE_COLUMNS, "kind", "record_no", "header", "fields", rejected, detail
    )


def _build_sheet_table(records: DataFrame, kind: str) -> DataFrame:
    """Parse the records of ``kind`` into its declared schema, collecting the remaining fields in ``other_fields``.

    A value that cannot be cast to its column type becomes null, and its raw text is kept in ``other_fields``.
    """
    spec = TABLES[kind]
    positions = {
        column: (array_position("header", spec.header(column)) - 1).cast("int")
        for column in spec.types
    }
    values = {
        column: parse_value(uploads.field_value(position), spec.types[column])
        for column, position in positions.items()
    }
    parsed_positions = array(
        *(
            when(col("row")[c].isNotNull(), position)
            for c, position in positions.items()
        )
    )
    unparsed_positions = array_except(
        transform("header", lambda _, position: position), parsed_positions
    )

    def build_field_struct(position: Column) -> Column:
        return struct(
            get("header", position).alias("name"),
            uploads.field_value(position).alias("value"),
        )

    typed_records = uploads.filter_by_kind(records, kind).withColumn(
        "row", struct(*(v.alias(c) for c, v in values.items()))
    )
    other_fields = F.filter(
        transform(unparsed_positions, build_field_struct),
        lambda field: field["value"].isNotNull(),
    )
    return typed_records.select(
        *LINEAGE_COLUMNS, "record_no", "row.*", other_fields.alias("other_fields")
    )


def _summarize_deliveries(
    checked_files: DataFrame, record_statuses: DataFrame
) -> DataFrame:
    invalid_file_id = when(col("fault").isNotNull(), col("file_id"))
    deliveries = checked_files.groupBy("delivery_id").agg(
        count("*").alias("file_count"),
        count("fault").alias("broken_files"),
        (count("fault") == 0).alias("accepted"),
        F.min(invalid_file_id).alias("broken_file_id"),
        min_by("fault", invalid_file_id).alias("fault"),
    )
    record_counts = record_statuses.groupBy("delivery_id").agg(
        count_if(~col("rejected")).alias("loaded_records"),
        count_if("rejected").alias("rejected_records"),
    )
    return deliveries.join(record_counts, "delivery_id", "left").fillna(
        0, ["loaded_records", "rejected_records"]
    )
