"""Validate uploaded spreadsheets before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, count_if, nullif

from fundtally.functions.digests import sha256_digest
from fundtally.operators.joins import lookup_join
from fundtally.schemas import SHEET_TABLES
from fundtally.sources import uploads
from fundtally.sources.tables import Source, read_table


def check_upload_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Report each spreadsheet's missing and extra columns, its ragged records, and whether it is a duplicate."""
    return inspect_sheets(read_table(spark, source, "upload_files"))


def inspect_sheets(upload_files: DataFrame) -> DataFrame:
    """Return one row per CSV upload. ``repeat_of`` is the first file with the same delivery, kind and content.

    Contents are compared by SHA-256 digest, so duplicate detection does not shuffle the file text.
    """
    sheets = uploads.filter_by_kind(upload_files, *SHEET_TABLES).withColumn(
        "digest", sha256_digest("content")
    )
    dedup_keys = ["delivery_id", "kind", "digest"]
    originals = sheets.groupBy(*dedup_keys).agg(F.min("file_id").alias("original"))

    file_stats = (
        uploads.parse_sheet_records(sheets)
        .groupBy("file_id", *dedup_keys, "header", "missing_columns")
        .agg(
            count_if(~uploads.is_header()).alias("records"),
            count_if(array_size("fields") != array_size("header")).alias(
                "ragged_records"
            ),
        )
    )
    return lookup_join(file_stats, originals, dedup_keys).select(
        "file_id",
        "kind",
        "missing_columns",
        F.filter(
            "header", lambda name: ~array_contains(uploads.required_headers(), name)
        ).alias("extra_columns"),
        "records",
        "ragged_records",
        nullif("original", "file_id").alias("repeat_of"),
    )
