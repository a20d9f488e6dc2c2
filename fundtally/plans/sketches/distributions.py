"""Approximate quantiles of requested amounts, and approximate means of the top review scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    map_from_entries,
    rint,
    struct,
    when,
)

from fundtally.functions.amounts import ask
from fundtally.functions.ratings import (
    CRITERIA,
    is_valid_rating,
    row_mean,
    top_percent_count,
)
from fundtally.operators.histograms import build_histogram, top_mean
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.sinks.outputs import Output, OutputFolder
from fundtally.sources.tables import Source, read_table

ASK_PERCENTS = (10, 50, 90, 99)

# A KLL sketch of this size has a rank error of at most about 0.04%.
KLL_SIZE = 8_192

# Scores from 1 to 5 fall into 401 bins, with a rounding error of at most 0.005.
BINS_PER_POINT = 100


def approx_ask_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = ASK_PERCENTS
) -> DataFrame:
    """Estimate percentiles of the requested amounts for the ideas in each stage."""
    return estimate_ask_quantiles(read_table(spark, source, "ideas"), percents)


def estimate_ask_quantiles(
    ideas: DataFrame, percents: Sequence[int] = ASK_PERCENTS
) -> DataFrame:
    """Return the exact count of valid ``asks`` and the approximate ``ask`` for each stage and percentile."""
    stage_sketches = (
        ideas.dropna(subset="stage_label")
        .withColumn("ask", ask(col("custom_fields")))
        .groupBy("stage_label")
        .agg(
            count("ask").alias("asks"),
            kll_sketch_agg_bigint("ask", KLL_SIZE).alias("sketch"),
        )
        .filter(col("asks") > 0)
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in percents])
    )
    exploded_quantiles = explode(map_from_arrays(lit(list(percents)), quantiles)).alias(
        "pct", "ask"
    )
    return stage_sketches.select("stage_label", "asks", exploded_quantiles).select(
        "stage_label", "pct", "asks", "ask"
    )


def approx_top_fraction_mean(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write a review score histogram per challenge, and estimate the top-10% mean per challenge and overall."""
    active_assessments = drop_withdrawn(
        read_table(spark, source, "assessments"),
        read_table(spark, source, "withdrawals"),
    )
    with OutputFolder(spark, output).new_version() as version:
        return estimate_top_means(
            version.write("summaries", build_score_histograms(active_assessments))
        )


def build_score_histograms(assessments: DataFrame) -> DataFrame:
    """Return ``bins``, a map from bin to review count, for each challenge. Out-of-range ratings are ignored."""
    score = row_mean(
        *(
            when(is_valid_rating(col(criterion)), col(criterion))
            for criterion in CRITERIA
        )
    )
    return (
        assessments.select(
            "challenge", rint(score * BINS_PER_POINT).cast("int").alias("bin")
        )
        .dropna()
        .groupBy("challenge", "bin")
        .count()
        .groupBy("challenge")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("bins"))
    )


def estimate_top_means(histograms: DataFrame) -> DataFrame:
    """Estimate the top-10% mean of each histogram, plus an overall row with a null ``challenge``."""
    bins = histograms.withColumn(
        "scope", explode(array("challenge", lit(None)))
    ).select(col("scope").alias("challenge"), explode("bins").alias("bin", "reviews"))
    overall_placeholder = histograms.sparkSession.range(1, numPartitions=1).toDF(
        "reviews"
    )
    padded_bins = bins.unionByName(overall_placeholder, allowMissingColumns=True)
    return (
        build_histogram(
            padded_bins,
            ["challenge"],
            col("bin") / BINS_PER_POINT,
            weight=col("reviews"),
        )
        .groupBy("challenge")
        .agg(
            F.max("size").alias("scored_reviews"),
            top_percent_count(F.max("size"), 10).alias("k"),
            top_mean(10).alias("top_10"),
        )
    )
