"""Merge uploaded corrections into the score sheet and the withdrawal register.

Skipped files and rejected records, including records without an id, go to ``quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fundtally.operators.joins import first_per_key, last_per_key, lookup_join
from fundtally.session import cached
from fundtally.sinks.outputs import QUARANTINE, RESULT, Output, OutputFolder
from fundtally.sources import uploads
from fundtally.sources.tables import Source, read_table

SCORE_COLUMNS = ("proposal_id", "challenge", "rating")
REGISTER = "register"


def merge_proposal_scores(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the latest uploaded correction for each proposal id into a copy of the score sheet.

    The first run starts from ``proposals``, later runs from the copy in ``output``.
    """
    typed_records = uploads.parse_typed_records(
        read_table(spark, source, "upload_files"), "proposals", not_null=["proposal_id"]
    )
    folder = OutputFolder(spark, output)
    previous_version = folder.latest()
    existing_proposals = (
        previous_version.read(RESULT)
        if previous_version
        else read_table(spark, source, "proposals")
    )
    with cached(
        uploads.select_with_validation_columns(
            typed_records, "received_at", *SCORE_COLUMNS
        )
    ) as records, folder.new_version() as version:
        version.write(QUARANTINE, uploads.rejected(records))
        return version.write(
            RESULT, apply_corrections(existing_proposals, uploads.accepted(records))
        )


def apply_corrections(proposals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into the score sheet, recording the ``action`` taken for each row.

    The latest correction for an id replaces every row with that id, even if its values are null.
    Other rows are unchanged, including duplicates.
    """
    latest_corrections = last_per_key(
        corrections, ["proposal_id"], uploads.ARRIVAL_ORDER, ["challenge", "rating"]
    )
    existing_ids = (
        proposals.select("proposal_id").distinct().withColumn("action", lit("updated"))
    )
    upserted = latest_corrections.join(existing_ids, "proposal_id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = lookup_join(
        proposals, latest_corrections, "proposal_id", "left_anti"
    ).select(*SCORE_COLUMNS, lit("kept").alias("action"))
    return unchanged.unionByName(upserted)


def merge_withdrawals(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append newly withdrawn proposals to the register, and return the full register.

    The register is the union of all versions in ``output``. It is append-only: entries are never updated or deleted.
    """
    typed_records = uploads.parse_typed_records(
        read_table(spark, source, "upload_files"),
        "withdrawals",
        not_null=["proposal_id"],
    )
    withdrawals = read_table(spark, source, "withdrawals", "withdrawn_at")
    folder = OutputFolder(spark, output)
    with cached(
        uploads.select_with_validation_columns(
            typed_records, "received_at", "proposal_id"
        )
    ) as records, folder.new_version() as version:
        entries = deduplicate_withdrawals(withdrawals, uploads.accepted(records))
        if folder.latest():
            entries = entries.join(
                folder.read_appended(REGISTER), "proposal_id", "left_anti"
            )
        version.write(QUARANTINE, uploads.rejected(records))
        version.write(REGISTER, entries)
    return folder.read_appended(REGISTER, entries.schema)


def deduplicate_withdrawals(
    withdrawals: DataFrame, uploaded_records: DataFrame
) -> DataFrame:
    """Return one row per withdrawn id, using its earliest time in ``withdrawals`` or else its earliest upload."""
    existing_withdrawals = withdrawals.groupBy("proposal_id").agg(
        F.min("withdrawn_at").alias("withdrawn_at")
    )
    earliest_uploads = first_per_key(
        uploaded_records,
        ["proposal_id"],
        ["received_at", "file_id"],
        ["received_at", "file_id"],
    )
    new_withdrawals = earliest_uploads.join(
        existing_withdrawals, "proposal_id", "left_anti"
    ).withColumnRenamed("received_at", "withdrawn_at")
    return existing_withdrawals.dropna(subset="proposal_id").unionByName(
        new_withdrawals, allowMissingColumns=True
    )
