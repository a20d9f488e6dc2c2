"""Load uploaded files into typed tables, processing each file exactly once.

A table is the union of all versions in the output folder. Files and records that cannot be loaded
go to ``quarantine`` with a reason. ``batches`` splits a large backlog into separately committed batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundtally.operators.joins import lookup_join
from fundtally.schemas import LOOKUP_TABLES, TABLES
from fundtally.session import cached
from fundtally.sinks.outputs import (
    QUARANTINE,
    Output,
    OutputFolder,
    Version,
    process_once,
)
from fundtally.sources import uploads
from fundtally.sources.tables import Source, read_table


def load_assessment_files(
    spark: SparkSession, source: Source, output: Output = None, batches: int = 1
) -> DataFrame:
    """Load new review spreadsheets, and return all reviews loaded so far."""
    column_mapping = {column: column for column in TABLES["assessments"].required}
    return load_sheets(
        read_table(spark, source, "upload_files"),
        "assessments",
        column_mapping,
        output,
        batches,
    )


def load_voting_files(
    spark: SparkSession, source: Source, output: Output = None, batches: int = 1
) -> DataFrame:
    """Load new voting results and return all loaded so far, with the voting system's id as ``chain_proposal_id``."""
    column_mapping = {
        "internal_id": "internal_id",
        "proposal_id": "chain_proposal_id",
        "status": "status",
        "meets_approval_threshold": "meets_approval_threshold",
    }
    return load_sheets(
        read_table(spark, source, "upload_files"),
        "voting_results",
        column_mapping,
        output,
        batches,
    )


def load_sheets(
    upload_files: DataFrame,
    kind: str,
    column_mapping: Mapping[str, str],
    output: Output,
    batches: int = 1,
) -> DataFrame:
    """Append new spreadsheets of ``kind`` to that table, selecting and renaming columns by ``column_mapping``."""

    def load_batch(version: Version, new_files: DataFrame) -> None:
        optional_columns = [
            column for column in column_mapping if column not in TABLES[kind].required
        ]
        with cached(
            uploads.select_with_validation_columns(
                uploads.parse_typed_records(new_files, kind, optional_columns),
                *column_mapping
            )
        ) as records:
            version.write(
                kind, uploads.accepted(records).withColumnsRenamed(dict(column_mapping))
            )
            version.write(QUARANTINE, uploads.rejected(records))

    folder = OutputFolder(upload_files.sparkSession, output)
    process_once(
        uploads.filter_by_kind(upload_files, kind),
        "file_id",
        folder,
        load_batch,
        batches,
    )
    return folder.read_appended(kind)


def load_lookup_files(
    spark: SparkSession, source: Source, output: Output = None, batches: int = 1
) -> DataFrame:
    """Load new challenge maps and proposal catalogs into separate tables, and return all entries loaded so far."""
    lookup_files = uploads.filter_by_kind(
        read_table(spark, source, "upload_files"), *LOOKUP_TABLES
    )
    folder = OutputFolder(spark, output)
    process_once(lookup_files, "file_id", folder, _load_lookups, batches)
    challenge_maps, catalogs = (
        folder.read_appended(kind).withColumn("kind", lit(kind))
        for kind in LOOKUP_TABLES
    )
    entries = challenge_maps.unionByName(catalogs, allowMissingColumns=True)
    return entries.select(
        "file_id", "kind", "pos", "id", "title", "category", "is_first"
    )


def flag_first_entries(entries: DataFrame) -> DataFrame:
    """Add ``is_first``, which flags the first occurrence of each id in a file. Lookups resolve to that entry."""
    first_positions = entries.groupBy("file_id", "id").agg(
        F.min("pos").alias("first_pos")
    )
    joined = lookup_join(entries, first_positions, ["file_id", "id"])
    return joined.withColumn("is_first", col("pos").eqNullSafe(col("first_pos"))).drop(
        "first_pos"
    )


def _load_lookups(version: Version, new_files: DataFrame) -> None:
    with cached(
        uploads.parse_lookup_lists(new_files).select("file_id", "kind", "elements")
    ) as lookup_lists:
        version.write(QUARANTINE, uploads.find_malformed_lists(lookup_lists))
        for kind in LOOKUP_TABLES:
            entries = uploads.explode_lookup_entries(
                uploads.filter_by_kind(lookup_lists, kind)
            ).select("file_id", *TABLES[kind].required)
            version.write(kind, flag_first_entries(entries))
