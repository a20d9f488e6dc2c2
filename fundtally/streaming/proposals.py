"""Streaming jobs for proposals: challenge assignment and vote aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from fundtally.functions.ratings import rating
from fundtally.operators.buckets import bucket_and_sort, prune_buckets
from fundtally.operators.challenges import (
    MATCHED,
    CHALLENGE_LOOKUP_COLUMN,
    place,
    resolved_challenge_title,
)
from fundtally.operators.votes import with_vote_counts
from fundtally.plans.reports.assignment import read_placements
from fundtally.session import materialize
from fundtally.sinks.outputs import RESULT, Output, OutputFolder, Version
from fundtally.sinks.upserts import KeyedTable
from fundtally.sources.tables import Source, read_table
from fundtally.streaming.batches import AVAILABLE_NOW, Pace, read_stream, run_batches

PROPOSAL_KEYS = ("proposal_id",)
ASSIGNED_SCHEMA = (
    "row_no bigint, proposal_id bigint, kind string, challenge string, outcome string"
)
FUNDED_SCHEMA = (
    "challenge string, voted bigint, approved bigint, funded bigint, funded_mean double,"
    " funded_rated bigint, funded_rating_sum double"
)


def stream_assign_challenges(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming entity rows with their challenge. Unmatched rows are also written to ``misses``."""
    entities = read_stream(spark, source, "entities", pace, "row_no", "kind")
    challenge_lookup = materialize(
        bucket_and_sort(read_placements(spark, source), PROPOSAL_KEYS)
    )

    def apply_batch(version: Version, batch: DataFrame) -> None:
        assigned = place(
            batch, prune_buckets(challenge_lookup, batch, PROPOSAL_KEYS)
        ).select(
            "row_no",
            "proposal_id",
            "kind",
            resolved_challenge_title().alias("challenge"),
            f"{CHALLENGE_LOOKUP_COLUMN}.outcome",
        )
        version.write(
            "misses", version.write(RESULT, assigned).filter(col("outcome") != MATCHED)
        )

    folder = OutputFolder(spark, output)
    run_batches(entities, folder, apply_batch, pace)
    return folder.read_appended(RESULT, ASSIGNED_SCHEMA)


def stream_funded_by_challenge(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running vote counts and the mean rating of funded proposals per challenge."""
    votes = read_stream(spark, source, "voting_results", pace).drop(
        "proposal_id", "challenge"
    )
    score_totals = materialize(
        bucket_and_sort(
            aggregate_score_sheet(read_table(spark, source, "proposals")),
            PROPOSAL_KEYS,
            ["challenge"],
        )
    )
    table = KeyedTable(
        OutputFolder(spark, output), RESULT, FUNDED_SCHEMA, ["challenge"]
    )

    def apply_batch(version: Version, batch: DataFrame) -> None:
        funded_mean = try_divide("funded_rating_sum", "funded_rated")
        pruned_totals = prune_buckets(
            score_totals,
            batch.withColumnRenamed("internal_id", "proposal_id"),
            PROPOSAL_KEYS,
        )
        table.add(
            version,
            aggregate_votes_by_challenge(pruned_totals, batch),
            funded_mean=funded_mean,
        )

    run_batches(votes, table.folder, apply_batch, pace)
    return table.read().drop("funded_rated", "funded_rating_sum")


def aggregate_score_sheet(proposals: DataFrame) -> DataFrame:
    """Compute the row count (``lines``), rating count (``rated``) and ``rating_sum`` per proposal and challenge."""
    rating_value = rating("rating")
    return proposals.groupBy("proposal_id", "challenge").agg(
        count("*").alias("lines"),
        count(rating_value).alias("rated"),
        F.sum(rating_value).alias("rating_sum"),
    )


def aggregate_votes_by_challenge(
    score_totals: DataFrame, votes: DataFrame
) -> DataFrame:
    """Join ``votes`` to ``score_totals`` and sum per challenge, including null. The sums are additive across batches."""
    return (
        with_vote_counts(score_totals, votes)
        .groupBy("challenge")
        .agg(
            *(
                F.sum(col("lines") * col(metric)).alias(metric)
                for metric in ("voted", "approved", "funded")
            ),
            F.sum(col("rated") * col("funded")).alias("funded_rated"),
            F.sum(col("rating_sum") * col("funded")).alias("funded_rating_sum"),
        )
    )
