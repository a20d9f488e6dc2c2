"""Enrich any table that references proposals with challenge titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from fundtally.operators.challenges import (
    CHALLENGE_LOOKUP_COLUMN,
    find_unmatched_rows,
    place,
    resolved_challenge_title,
    build_challenge_lookup,
)
from fundtally.session import cached, materialize, run_concurrently
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder
from fundtally.sinks.sheets import write_csv
from fundtally.sources.sheets import READING_ORDER
from fundtally.sources.tables import Source, read_passthrough_table, read_table

CHALLENGE_HEADER = "Challenge"


def assign_challenges(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the ``entities`` table with each proposal's challenge added, and report the unmatched rows.

    Only ``proposal_id`` is required. Other columns pass through unchanged, except that an existing
    challenge is overwritten. The export is sorted by ``row_no``, numeric values first, or in read
    order if that column is absent. Nested values are exported as JSON.
    """
    entities = read_passthrough_table(spark, source, "entities")
    has_row_no = "row_no" in entities.columns
    if not has_row_no and READING_ORDER not in entities.columns:
        # Materialize immediately, because a recomputed partition might assign different ids to its rows.
        entities = materialize(
            entities.withColumn(READING_ORDER, monotonically_increasing_id())
        )
    with cached(read_placements(spark, source)) as lookup, OutputFolder(
        spark, output
    ).new_version() as version:
        joined = place(entities, lookup)
        result = version.write(
            RESULT, with_challenge_titles(joined).drop(READING_ORDER)
        )
        if has_row_no:
            numeric_row_no = col("row_no").cast("string").try_cast("decimal(38,9)")
            ordered = result.orderBy(numeric_row_no.asc_nulls_last(), "row_no")
        else:
            ordered = (
                with_challenge_titles(joined).orderBy(READING_ORDER).drop(READING_ORDER)
            )
        run_concurrently(
            lambda: version.write(
                "misses",
                find_unmatched_rows(
                    joined, ["row_no", "proposal_id"] if has_row_no else ["proposal_id"]
                ),
            ),
            lambda: write_csv(
                ordered.withColumnRenamed("challenge", CHALLENGE_HEADER),
                version.path(EXPORT),
            ),
        )
    return result


def with_challenge_titles(df: DataFrame) -> DataFrame:
    """Replace the challenge lookup column with ``challenge``. Unmatched rows get an empty string, never null."""
    return df.withColumn("challenge", resolved_challenge_title()).drop(
        CHALLENGE_LOOKUP_COLUMN
    )


def unmatched_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows with no matching challenge, and whether the catalog or the challenge map lookup failed."""
    entities = read_table(spark, source, "entities", "row_no")
    return find_unmatched_rows(
        place(entities, read_placements(spark, source)), ["row_no", "proposal_id"]
    )


def read_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Build the proposal-to-challenge lookup table from the catalog and challenge map in ``source``."""
    return build_challenge_lookup(
        read_table(spark, source, "proposal_catalog"),
        read_table(spark, source, "challenge_map"),
    )
