"""Review audits: discrepancies with the score sheet, and assessors who reviewed their own proposals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    struct,
    try_divide,
    when,
)

from fundtally.functions.people import team_member_ids
from fundtally.functions.ratings import split_by_magnitude, rating, review_score
from fundtally.operators.joins import lookup_join
from fundtally.operators.reviews import PAIR_KEYS
from fundtally.sources.tables import Source, read_table

MAX_RATING_DIFF = 0.5
FLOAT_TOLERANCE = 1e-9


def score_sheet_reconciliation(
    spark: SparkSession, source: Source, allowed_gap: float = MAX_RATING_DIFF
) -> DataFrame:
    """Reconcile each proposal's manually maintained rating against its mean review score."""
    proposals = read_table(spark, source, "proposals")
    return reconcile_ratings(
        proposals, read_table(spark, source, "assessments"), allowed_gap
    )


def reconcile_ratings(
    proposals: DataFrame, assessments: DataFrame, allowed_gap: float = MAX_RATING_DIFF
) -> DataFrame:
    """Return a ``verdict`` for each proposal id in either table. A union and one aggregation replace the join."""
    sheet_rating = col("sheet_rating")
    review_mean = col("review_mean")
    verdict = (
        when(sheet_rating.isNull() & review_mean.isNull(), "unrated")
        .when(review_mean.isNull(), "sheet_only")
        .when(sheet_rating.isNull(), "reviews_only")
        .when(
            F.abs(sheet_rating - review_mean) > allowed_gap + FLOAT_TOLERANCE, "differs"
        )
        .otherwise("agrees")
    )
    return (
        proposals.select("proposal_id", rating("rating").alias("rating"))
        .unionByName(
            assessments.select("proposal_id", review_score().alias("score")),
            allowMissingColumns=True,
        )
        .dropna(subset="proposal_id")
        .groupBy("proposal_id")
        .agg(
            avg("rating").alias("sheet_rating"),
            avg("score").alias("review_mean"),
            count("score").alias("scored_reviews"),
        )
        .withColumn("verdict", verdict)
    )


def self_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Find assessors who reviewed their own proposal and compare their scores with the other assessors' scores."""
    assessments = read_table(spark, source, "assessments", "assessor_id")
    return find_self_reviews(assessments, read_table(spark, source, "ideas"))


def find_self_reviews(assessments: DataFrame, ideas: DataFrame) -> DataFrame:
    """Return one row per proposal and assessor where any listing names the assessor as author or contributor."""
    members = (
        ideas.select(
            col("idea_id").alias("proposal_id"),
            "author_id",
            explode(team_member_ids()).alias("assessor_id"),
        )
        .groupBy(*PAIR_KEYS)
        .agg(bool_or(col("assessor_id") == col("author_id")).alias("is_author"))
    )
    reviews = assessments.dropna(subset=PAIR_KEYS).withColumn("score", review_score())
    parts = split_by_magnitude(col("score"))
    totals = struct(
        count("score").alias("scored"),
        *(F.sum(part).alias(name) for name, part in parts.items()),
    )
    aggs = (
        count("*").alias("reviews"),
        avg("score").alias("own_score"),
        totals.alias("own"),
    )
    self_review_totals = (
        reviews.groupBy(*PAIR_KEYS).agg(*aggs).join(members, list(PAIR_KEYS))
    )
    proposal_totals = reviews.groupBy("proposal_id").agg(totals.alias("all"))
    peer_totals = {
        name: col("all")[name] - col("own")[name] for name in ("scored", *parts)
    }
    peer_mean = try_divide(
        sum(peer_totals[name] for name in parts), peer_totals["scored"]
    )
    return lookup_join(
        self_review_totals, proposal_totals, "proposal_id", "inner"
    ).select(
        *PAIR_KEYS,
        when(col("is_author"), "author").otherwise("contributor").alias("person_role"),
        "reviews",
        "own_score",
        peer_mean.alias("others_score"),
    )
