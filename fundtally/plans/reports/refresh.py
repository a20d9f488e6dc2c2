"""Incrementally refresh stored review metrics by upserting only the challenges affected by new rows."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fundtally.functions.ratings import review_score
from fundtally.operators.joins import lookup_join
from fundtally.session import cached
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sinks.upserts import KeyedTable
from fundtally.sources.tables import Source, read_table

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

METRICS_SCHEMA = "challenge string, reviews_before bigint, reviews bigint, mean_score double, changed boolean"
EMPTY_METRICS = {"reviews_before": 0, "reviews": 0, "changed": False}
# Means within this tolerance are treated as equal, since floating-point sums depend on summation order.
FLOAT_TOLERANCE = 1e-12


def refresh_changed_challenges(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cut_off: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Snapshot each challenge's review metrics as of a cutoff, then upsert those changed by later rows.

    The initial snapshot is skipped if ``output`` already has metrics for that ``cut_off``. The upsert
    rewrites only challenges with stale metrics, so it is idempotent, and after new reviews or
    withdrawals its result matches a full recompute.
    """
    reviews = read_table(spark, source, "assessments", "received_at").dropna(
        subset="challenge"
    )
    withdrawals = read_table(spark, source, "withdrawals", "withdrawn_at")
    folder = OutputFolder(spark, output).subfolder(
        f"since_{cut_off.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    )
    metrics_table = KeyedTable(folder, RESULT, METRICS_SCHEMA, ["challenge"])
    with cached(
        compute_cutoff_and_current_metrics(reviews, withdrawals, cut_off)
    ) as current:
        if folder.latest() is None:
            snapshot_cols = {
                "reviews": col("reviews_before"),
                "mean_score": col("mean_before"),
                "changed": lit(False),
            }
            with folder.new_version() as version:
                metrics_table.upsert(
                    version, _filter_with_reviews(current.withColumns(snapshot_cols))
                )
        with folder.new_version() as version:
            metrics_table.upsert(
                version, find_changed_metrics(metrics_table.read(), current)
            )
    return _filter_with_reviews(metrics_table.read())


def compute_cutoff_and_current_metrics(
    reviews: DataFrame, withdrawals: DataFrame, cut_off: datetime
) -> DataFrame:
    """Compute each challenge's metrics just before ``cut_off`` and at present.

    A withdrawal with a null timestamp is treated as preceding the cutoff. ``changed`` is true if any
    review has since been added or removed by a withdrawal, even if the net change is zero.
    """
    is_before_cutoff = coalesce(col("withdrawn_at") < cut_off, lit(True))
    withdrawal_flags = withdrawals.groupBy("proposal_id").agg(
        bool_or(is_before_cutoff).alias("withdrawn_early")
    )
    review_totals = reviews.groupBy(
        "challenge", "proposal_id", (col("received_at") < cut_off).alias("early")
    ).agg(
        count("*").alias("rows"),
        count(review_score()).alias("scored"),
        F.sum(review_score()).alias("score_sum"),
    )
    valid_at_cutoff = col("early") & ~col("withdrawn_early").eqNullSafe(True)
    valid_now = col("withdrawn_early").isNull()

    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    return (
        lookup_join(review_totals, withdrawal_flags, "proposal_id", match_nulls=True)
        .groupBy("challenge")
        .agg(
            sum_if("rows", valid_at_cutoff).alias("reviews_before"),
            try_divide(
                sum_if("score_sum", valid_at_cutoff), sum_if("scored", valid_at_cutoff)
            ).alias("mean_before"),
            sum_if("rows", valid_now).alias("reviews"),
            try_divide(
                sum_if("score_sum", valid_now), sum_if("scored", valid_now)
            ).alias("mean_score"),
            bool_or(valid_at_cutoff != valid_now).alias("changed"),
        )
    )


def find_changed_metrics(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``current`` metrics that differ from ``stored``. Challenges no longer present get zero counts."""
    count_cols = list(EMPTY_METRICS)
    old_metrics = stored.withColumnsRenamed(
        {column: f"old_{column}" for column in (*count_cols, "mean_score")}
    )
    joined = current.join(old_metrics, "challenge", "full").fillna(
        EMPTY_METRICS | {f"old_{k}": v for k, v in EMPTY_METRICS.items()}
    )
    mean = col("mean_score")
    old_mean = col("old_mean_score")
    same_mean = mean.eqNullSafe(old_mean) | coalesce(
        F.abs(mean - old_mean) <= FLOAT_TOLERANCE, lit(False)
    )
    same_counts = struct(*count_cols) == struct(
        *(col(f"old_{column}").alias(column) for column in count_cols)
    )
    return joined.filter(~(same_counts & same_mean))


def _filter_with_reviews(metrics: DataFrame) -> DataFrame:
    return metrics.filter(col("reviews_before") + col("reviews") > 0)
