"""Approximate distinct participant counts, and heavy-hitter detection for assessors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from fundtally.functions.people import team_member_ids
from fundtally.functions.stages import ASSESS_QA
from fundtally.sinks.outputs import Output, OutputFolder
from fundtally.sources.tables import Source, read_table

# 2**14 registers: at most 16 KB per sketch, for a standard error below 1%.
HLL_LG_CONFIG_K = 14
HEAVY_HITTER_SHARE = 0.001


def approx_participants(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write a participant sketch per campaign, and estimate distinct counts per campaign, per fund and overall."""
    active_ideas = read_table(spark, source, "ideas").filter(
        col("stage_label") == ASSESS_QA
    )
    campaigns = read_table(spark, source, "campaigns", "group_id")
    with OutputFolder(spark, output).new_version() as version:
        return estimate_participant_counts(
            version.write(
                "summaries", build_participant_sketches(active_ideas, campaigns)
            )
        )


def build_participant_sketches(ideas: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` for each campaign with participants, and attach its fund, if any."""
    sketches = (
        ideas.select("campaign_id", explode(team_member_ids()).alias("person_id"))
        .groupBy("campaign_id")
        .agg(hll_sketch_agg("person_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    return sketches.join(
        campaigns.select("campaign_id", "group_id"), "campaign_id", "left"
    )


def estimate_participant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct participants at three grains. Merging sketches deduplicates people across campaigns."""
    merged_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    campaign_counts = sketches.select(
        lit("campaign"), "campaign_id", hll_sketch_estimate("sketch")
    )
    fund_counts = (
        sketches.dropna(subset="group_id")
        .groupBy(lit("fund"), "group_id")
        .agg(merged_estimate)
    )
    overall_count = sketches.agg(lit("all"), lit(None), merged_estimate)
    return (
        campaign_counts.union(fund_counts)
        .union(overall_count)
        .toDF("grain", "scope_id", "participants")
    )


def approx_busiest_assessors(
    spark: SparkSession, source: Source, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the assessors who wrote at least ``share`` of all reviews that have an assessor id."""
    return find_heavy_hitters(
        read_table(spark, source, "assessments", "assessor_id"), share
    )


def find_heavy_hitters(
    assessments: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return assessors at or above ``share``. Map-side aggregation makes exact counts as cheap as estimates."""
    counts = (
        assessments.dropna(subset="assessor_id")
        .groupBy("assessor_id")
        .agg(count("*").alias("reviews"))
    )
    counts_with_total = counts.withColumn(
        "total_reviews", assessments.agg(count("assessor_id")).scalar()
    )
    return counts_with_total.filter(col("reviews") / col("total_reviews") >= share)
