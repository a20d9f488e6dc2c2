"""Assessor comparisons. Proposals with many reviews use per-proposal aggregates instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from fundtally.functions.ratings import CRITERIA, rating
from fundtally.operators.joins import lookup_join
from fundtally.operators.reviews import PAIR_KEYS, compute_pair_scores, with_peer_scores
from fundtally.operators.windows import SlicedWindow, group_sum, sum_before
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.session import materialize
from fundtally.sources.tables import Source, read_table

# The self-join is quadratic in a proposal's review count, so it is only used up to this many reviews.
MAX_REVIEWS_FOR_PAIRWISE = 100


def assessor_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each assessor by workload and deviation from peer scores, to detect harsh or inconsistent scoring."""
    return profile_assessors(read_table(spark, source, "assessments", "assessor_id"))


def profile_assessors(assessments: DataFrame) -> DataFrame:
    """Return one row per assessor who scored a proposal. ``compared`` counts their proposals with a peer score."""
    score = col("score")
    peer_score = col("peer_score")
    return (
        with_peer_scores(compute_pair_scores(assessments).dropna())
        .groupBy("assessor_id")
        .agg(
            F.count("*").alias("proposal_count"),
            avg(score).alias("mean_score"),
            F.count(peer_score).alias("compared"),
            avg(when(peer_score.isNotNull(), score)).alias("own_mean"),
            avg(peer_score).alias("peer_mean"),
            avg(F.abs(score - peer_score)).alias("mean_gap"),
        )
    )


def assessor_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Report inter-rater agreement by challenge and criterion."""
    assessments = read_table(spark, source, "assessments", "assessor_id")
    return measure_agreement(assessments, read_table(spark, source, "withdrawals"))


def measure_agreement(assessments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Compute the exact agreement rate and mean absolute rating difference per challenge and criterion.

    Covers all pairs of ratings that two different assessors gave the same non-withdrawn proposal.
    Typical proposals have few reviews and are self-joined in one shuffle. Proposals with too many
    reviews use a rating histogram instead, as do those with infinite ratings, whose difference is undefined.
    """
    reviews = assessments.dropna(subset=["challenge", *PAIR_KEYS]).select(
        "challenge", *PAIR_KEYS, *CRITERIA
    )
    has_inf = greatest(*(F.abs(rating(name)) for name in CRITERIA)) == float("inf")
    proposals = reviews.groupBy("proposal_id").agg(
        F.count("*").alias("size"), bool_or(has_inf).alias("infinite")
    )
    outlier_ids = materialize(
        proposals.filter(
            (col("size") > MAX_REVIEWS_FOR_PAIRWISE) | col("infinite")
        ).select("proposal_id")
    )
    pairwise_df = drop_withdrawn(
        lookup_join(reviews, outlier_ids, "proposal_id", "left_anti"), withdrawals
    )
    outlier_df = materialize(
        drop_withdrawn(
            lookup_join(reviews, outlier_ids, "proposal_id", "left_semi"), withdrawals
        )
    )
    return (
        _compare_pairwise(pairwise_df)
        .unionByName(_compare_by_histogram(outlier_df))
        .groupBy("challenge", "criterion")
        .agg(
            F.sum("comparisons").alias("comparisons"),
            try_divide(F.sum("agreements"), F.sum("comparisons")).alias("agreement"),
            try_divide(F.sum("gap_sum"), F.sum("comparisons")).alias("mean_gap"),
        )
        .filter(col("comparisons") > 0)
    )


def _compare_pairwise(reviews: DataFrame) -> DataFrame:
    """Compute ``comparisons``, ``agreements`` and ``gap_sum`` per challenge and criterion using a self-join."""
    # Avoid renaming columns before the join so that both sides have the same plan and reuse one shuffle.
    pairs = reviews.alias("one").join(
        reviews.alias("other"), ["proposal_id", "challenge"]
    )
    pairs = pairs.filter(col("one.assessor_id") < col("other.assessor_id"))

    def build_metrics(name: str) -> Column:
        diff = F.abs(rating(f"one.{name}") - rating(f"other.{name}"))
        aggs = (
            F.count(diff).alias("comparisons"),
            count_if(diff == 0).alias("agreements"),
            F.sum(diff).alias("gap_sum"),
        )
        return struct(lit(name).alias("criterion"), *aggs)

    per_challenge = pairs.groupBy("challenge").agg(
        array(*map(build_metrics, CRITERIA)).alias("criteria")
    )
    return per_challenge.select("challenge", inline("criteria"))


def _compare_by_histogram(reviews: DataFrame) -> DataFrame:
    """Compute the metrics of :func:`_compare_pairwise` without a self-join, so a proposal can span many tasks.

    Counts all pairs within a proposal, then subtracts the pairs among one assessor's duplicate reviews of it.
    """
    duplicate_keys = reviews.groupBy(*PAIR_KEYS).count().filter(col("count") > 1)
    duplicate_reviews = lookup_join(
        reviews, materialize(duplicate_keys), PAIR_KEYS, "left_semi"
    )
    pair_counts = _count_rating_pairs(reviews, ["proposal_id"], sign=1).union(
        _count_rating_pairs(duplicate_reviews, PAIR_KEYS, sign=-1)
    )

    # Sum the signed counts as integers so that they cancel exactly before being multiplied by a rating.
    per_value = pair_counts.groupBy("challenge", "criterion", "value").agg(
        *(
            F.sum(metric).cast("double").alias(metric)
            for metric in ("equal_pairs", "net_wins")
        ),
        F.sum("pairs").alias("pairs"),
    )
    return per_value.groupBy("challenge", "criterion").agg(
        (F.sum("pairs") / 2).cast("bigint").alias("comparisons"),
        (F.sum("equal_pairs") / 2).alias("agreements"),
        F.sum(col("net_wins") * col("value")).alias("gap_sum"),
    )


def _count_rating_pairs(
    reviews: DataFrame, group_keys: Sequence[str], sign: int
) -> DataFrame:
    """Count ordered rating pairs within each ``group_keys`` group, by challenge, criterion and first ``value``.

    ``net_wins`` is the number of pairs where the value is the higher rating minus the number where
    it is the lower, so the absolute differences of all pairs add up to ``sum(value * net_wins)``.
    All counts are derived from each group's rating histogram and multiplied by ``sign``.
    """
    histogram = (
        reviews.select(
            "challenge",
            *group_keys,
            posexplode(array(*map(rating, CRITERIA))).alias("place", "value"),
        )
        .dropna(subset="value")
        .groupBy("challenge", *group_keys, "value")
        .agg(
            *(
                count_if(col("place") == index).alias(name)
                for index, name in enumerate(CRITERIA)
            )
        )
    )
    window = SlicedWindow([*group_keys, "challenge"], ["value"])
    cumulative_counts = window.add(
        window.slice(histogram),
        **{f"{name}_below": sum_before(name) for name in CRITERIA},
        **{f"{name}_size": group_sum(name) for name in CRITERIA},
    )

    def build_metrics(name: str) -> Column:
        freq = col(name)
        below = col(f"{name}_below")
        size = col(f"{name}_size")
        per_rating = {
            "pairs": size - 1,
            "equal_pairs": freq - 1,
            "net_wins": below - (size - below - freq),
        }
        aggs = (
            F.sum((sign * freq).cast("decimal(18,0)") * count).alias(metric)
            for metric, count in per_rating.items()
        )
        return struct(lit(name).alias("criterion"), *aggs)

    per_value = cumulative_counts.groupBy("challenge", "value").agg(
        array(*map(build_metrics, CRITERIA)).alias("tallies")
    )
    return per_value.select("challenge", "value", inline("tallies"))
