"""Per-challenge analyses: withdrawal impact, review coverage and score distribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from fundtally.functions.ratings import rating, review_score
from fundtally.operators.histograms import build_histogram, quantile, top_mean
from fundtally.operators.joins import lookup_join
from fundtally.operators.withdrawals import (
    drop_withdrawn,
    flag_withdrawn,
    filter_withdrawn,
)
from fundtally.sources.tables import Source, read_table

TARGET_ASSESSOR_COUNT = 3


def withdrawal_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each challenge's metrics with and without its withdrawn proposals."""
    table_names = ("proposals", "assessments", "withdrawals")
    return measure_withdrawals(
        *(read_table(spark, source, name) for name in table_names)
    )


def measure_withdrawals(
    proposals: DataFrame, assessments: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Compute row counts and the top-10% mean before and after withdrawals for each challenge in ``proposals``."""
    phases = when(col("withdrawn"), lit(["before"])).otherwise(lit(["before", "after"]))
    exploded = flag_withdrawn(
        proposals.dropna(subset="challenge"), withdrawals
    ).withColumn("moment", explode(phases))
    challenge_stats = (
        build_histogram(exploded, ["challenge", "moment"], rating("rating"))
        .groupBy("challenge")
        .pivot("moment", ["before", "after"])
        .agg(F.max("size").alias("rows"), top_mean(10).alias("top_10"))
    )
    review_counts = assessments.groupBy("challenge", "proposal_id").count()
    lost_reviews = (
        filter_withdrawn(review_counts, withdrawals)
        .groupBy("challenge")
        .agg(F.sum("count").alias("lost_reviews"))
    )
    return challenge_stats.join(lost_reviews, "challenge", "left").select(
        "challenge",
        col("before_rows").alias("proposal_rows"),
        (col("before_rows") - zeroifnull("after_rows")).alias("withdrawn_rows"),
        zeroifnull("lost_reviews").alias("lost_reviews"),
        col("before_top_10").alias("top_10_before"),
        col("after_top_10").alias("top_10_after"),
    )


def review_coverage(
    spark: SparkSession, source: Source, wanted_assessors: int = TARGET_ASSESSOR_COUNT
) -> DataFrame:
    """Report the reviews each challenge needs for all non-withdrawn proposals to reach ``wanted_assessors``."""
    return measure_coverage(
        read_table(spark, source, "proposals"),
        read_table(spark, source, "assessments", "assessor_id"),
        read_table(spark, source, "withdrawals"),
        wanted_assessors,
    )


def measure_coverage(
    proposals: DataFrame,
    assessments: DataFrame,
    withdrawals: DataFrame,
    wanted_assessors: int = TARGET_ASSESSOR_COUNT,
) -> DataFrame:
    """Summarize coverage per challenge. A proposal's coverage is the count of distinct assessors who rated its impact."""
    non_withdrawn = drop_withdrawn(
        proposals.select("challenge", "proposal_id").dropna().distinct(), withdrawals
    )
    assessor_counts = (
        assessments.filter(rating("impact").isNotNull())
        .groupBy("proposal_id")
        .agg(count_distinct("assessor_id").alias("coverage"))
    )
    coverage = zeroifnull("coverage")
    return (
        lookup_join(non_withdrawn, assessor_counts, "proposal_id")
        .groupBy("challenge")
        .agg(
            count("*").alias("proposal_count"),
            count_if(coverage == 0).alias("unreviewed"),
            count_if(coverage < wanted_assessors).alias("under_reviewed"),
            F.sum(greatest(wanted_assessors - coverage, lit(0))).alias(
                "reviews_needed"
            ),
            F.max(coverage).alias("max_coverage"),
        )
    )


def rating_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics for each challenge's scores, to show the spread that averages hide."""
    return describe_scores(
        read_table(spark, source, "assessments"),
        read_table(spark, source, "withdrawals"),
    )


def describe_scores(assessments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Summarize scored, non-withdrawn reviews per challenge. ``score_sd`` is the sample standard deviation."""
    scores = (
        drop_withdrawn(assessments, withdrawals)
        .select("challenge", review_score().alias("score"))
        .dropna()
    )
    freq, value = col("copies"), col("value")
    mean = F.sum(freq * value).over(Window.partitionBy("challenge")) / col("size")
    return (
        build_histogram(scores, ["challenge"], col("score"))
        .withColumn("squares", freq * F.pow(value - mean, 2))
        .groupBy("challenge")
        .agg(
            F.sum(freq).alias("scored_reviews"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median_score"),
            quantile(0.75).alias("q3"),
            sqrt(try_divide(F.sum("squares"), F.sum(freq) - 1)).alias("score_sd"),
        )
    )
