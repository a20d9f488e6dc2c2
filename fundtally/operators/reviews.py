"""Pre-aggregate reviews before joining or ranking them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide

from fundtally.functions.ratings import split_by_magnitude, review_score
from fundtally.operators.joins import first_per_key, lookup_join

PAIR_KEYS = ("proposal_id", "assessor_id")
TOTAL_COLUMNS = ("reviews", "scored", "score_sum")


def aggregate_score_totals(assessments: DataFrame, *keys: str) -> DataFrame:
    """Return the review count (``reviews``), non-null score count (``scored``) and ``score_sum`` per key."""
    return (
        assessments.select(*keys, review_score().alias("score"))
        .groupBy(*keys)
        .agg(
            count("*").alias("reviews"),
            count("score").alias("scored"),
            F.sum("score").alias("score_sum"),
        )
    )


def compute_pair_scores(assessments: DataFrame) -> DataFrame:
    """Return the mean review ``score`` per non-null proposal and assessor pair, or null if the pair is unrated."""
    return (
        assessments.dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(avg(review_score()).alias("score"))
    )


def with_peer_scores(pairs: DataFrame) -> DataFrame:
    """Add ``peer_score`` to scored pairs: the proposal's leave-one-out mean score, or null if it has no other pairs."""
    score_parts = split_by_magnitude(col("score"))
    sums = struct(
        count("*").alias("pairs"),
        *(F.sum(part).alias(name) for name, part in score_parts.items())
    )
    totals = pairs.groupBy("proposal_id").agg(sums.alias("_all"))
    peer_score = try_divide(
        sum(col("_all")[name] - part for name, part in score_parts.items()),
        col("_all.pairs") - 1,
    )
    return (
        lookup_join(pairs, totals, "proposal_id", "inner")
        .withColumn("peer_score", peer_score)
        .drop("_all")
    )


def get_proposal_authors(ideas: DataFrame) -> DataFrame:
    """Return the ``author_id`` from each proposal's first listing, dropping proposals where it is null."""
    first_listings = first_per_key(
        ideas, ["idea_id"], ["campaign_id", "page", "slot"], ["author_id"]
    )
    return first_listings.dropna().withColumnRenamed("idea_id", "proposal_id")
