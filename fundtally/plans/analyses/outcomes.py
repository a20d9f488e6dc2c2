"""Idea outcomes: the submission-to-funding funnel, and funding by rating, amount and author history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from fundtally.functions.amounts import ask, sum_valid_amounts
from fundtally.functions.ratings import is_valid_rating, rating
from fundtally.functions.stages import ASSESS_QA, GOVERNANCE
from fundtally.functions.votes import is_approved, is_funded
from fundtally.operators.joins import first_per_key, lookup_join
from fundtally.operators.votes import get_funding_decisions, with_vote_counts
from fundtally.operators.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    group_sum,
    sum_before,
)
from fundtally.session import materialize
from fundtally.sources.tables import Source, read_table

BANDS_PER_POINT = 4


def challenge_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report each campaign's drop-off at every step from submission to funding."""
    table_names = ("ideas", "assessments", "withdrawals", "voting_results")
    return compute_funnel(*(read_table(spark, source, name) for name in table_names))


def compute_funnel(
    ideas: DataFrame, assessments: DataFrame, withdrawals: DataFrame, votes: DataFrame
) -> DataFrame:
    """Count distinct ideas per campaign at each funnel step. Each step requires all of the previous ones."""
    idea_id = col("proposal_id").alias("idea_id")
    outcomes = votes.withColumns({"approved": is_approved(), "funded": is_funded()})
    events = [
        assessments.select(idea_id, lit(True).alias("reviewed")),
        withdrawals.select(idea_id, lit(True).alias("withdrawn")),
        outcomes.select(col("internal_id").alias("idea_id"), "approved", "funded"),
    ]
    idea_flags = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            events,
        )
        .groupBy("idea_id")
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("reviewed", "withdrawn", "approved", "funded")
            )
        )
    )
    is_eligible = col("reviewed") & col("withdrawn").isNull()
    return (
        lookup_join(
            ideas.select("campaign_id", "idea_id").distinct(), idea_flags, "idea_id"
        )
        .groupBy("campaign_id")
        .agg(
            count("idea_id").alias("submitted"),
            count_if("reviewed").alias("reviewed"),
            count_if(is_eligible).alias("standing"),
            count_if(is_eligible & col("approved")).alias("approved"),
            count_if(is_eligible & col("approved") & col("funded")).alias("funded"),
        )
    )


def funded_ask_by_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Report the share of each campaign's total requested amount that was funded."""
    return compare_funded_asks(
        read_table(spark, source, "ideas"), read_table(spark, source, "voting_results")
    )


def compare_funded_asks(ideas: DataFrame, votes: DataFrame) -> DataFrame:
    """Compare funded and total asks per campaign, using the first listing of each idea in assessment or voting."""
    active = ideas.dropna(subset="idea_id").filter(
        col("stage_label").isin(ASSESS_QA, GOVERNANCE)
    )
    asks = active.withColumn("ask", ask(col("custom_fields")))
    deduplicated = first_per_key(
        asks, ["campaign_id", "idea_id"], ["page", "slot"], ["ask"]
    )
    return (
        lookup_join(
            deduplicated,
            get_funding_decisions(votes.filter(is_funded()), "idea_id"),
            "idea_id",
        )
        .groupBy("campaign_id")
        .agg(
            count("*").alias("proposal_count"),
            count_if("funded").alias("funded_count"),
            sum_valid_amounts(col("ask")).alias("total_ask"),
            sum_valid_amounts(when(col("funded"), col("ask"))).alias("funded_ask"),
        )
        .withColumn("funded_share", try_divide("funded_ask", "total_ask"))
    )


def funding_rate_by_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Report the funding rate per rating band, to show whether votes correlate with ratings."""
    return compute_funding_rate_by_band(
        read_table(spark, source, "proposals"),
        read_table(spark, source, "voting_results"),
    )


def compute_funding_rate_by_band(proposals: DataFrame, votes: DataFrame) -> DataFrame:
    """Return one row per quarter-point rating band, with a null band for missing and out-of-range ratings."""
    value = rating("rating")
    band = col("rating_band")
    bands = (
        with_vote_counts(proposals, votes)
        .groupBy(
            when(
                is_valid_rating(value), floor(value * BANDS_PER_POINT) / BANDS_PER_POINT
            ).alias("rating_band")
        )
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("voted", "approved", "funded"))
        )
    )
    # The scale has only 17 bands, so this window's partitions stay small.
    desc_window = Window.partitionBy(band.isNull()).orderBy(band.desc())
    cumulative_rate = F.sum("funded").over(desc_window) / F.sum("voted").over(
        desc_window
    )
    return bands.withColumns(
        {
            "funded_rate": col("funded") / col("voted"),
            "funded_rate_at_or_above": when(band.isNotNull(), cumulative_rate),
        }
    )


def passed_over_proposals(spark: SparkSession, source: Source) -> DataFrame:
    """List the unfunded proposals that were rated higher than a funded proposal in the same challenge."""
    return find_funding_inversions(
        read_table(spark, source, "proposals"),
        read_table(spark, source, "voting_results"),
    )


def find_funding_inversions(proposals: DataFrame, votes: DataFrame) -> DataFrame:
    """Return unfunded proposals whose highest rating strictly exceeds that of funded ones, and count the latter.

    The count is a running total over a challenge's distinct ratings, which avoids a self-join of proposals.
    """
    rated = (
        proposals.groupBy("challenge", "proposal_id")
        .agg(F.max(rating("rating")).alias("rating"))
        .dropna()
    )
    decided = lookup_join(rated, get_funding_decisions(votes), "proposal_id", "inner")
    funded_counts = decided.groupBy("challenge", "rating").agg(
        count_if("funded").alias("winners")
    )
    window = SlicedWindow(["challenge"], ["rating"])
    running_totals = window.add(
        window.slice(funded_counts),
        funded_below=sum_before("winners"),
        funded_total=group_sum("winners"),
    )
    unfunded = decided.filter(~col("funded")).drop("funded")
    return lookup_join(
        unfunded,
        running_totals.filter("funded_below > 0").drop("winners", SLICE_COLUMN),
        ["challenge", "rating"],
        "inner",
    )


def proposer_track_record(spark: SparkSession, source: Source) -> DataFrame:
    """Report the submission and funding history of each idea's author as of the idea's creation time."""
    ideas = read_table(spark, source, "ideas", "created_at")
    return compute_author_history(ideas, read_table(spark, source, "voting_results"))


def compute_author_history(ideas: DataFrame, votes: DataFrame) -> DataFrame:
    """Return one row per idea whose first listing has an author and a timestamp. Ties do not count as earlier."""
    history_keys = ["author_id", "created_at"]
    deduplicated = first_per_key(
        ideas,
        ["idea_id"],
        ["campaign_id", "page", "slot"],
        [*history_keys, "custom_fields"],
    )
    # Only the asks of funded ideas are summed, so skip parsing the rest.
    funded_ask = when(col("funded"), ask(col("custom_fields"))).cast("decimal(38,0)")
    idea_outcomes = materialize(
        deduplicated.dropna(subset=["idea_id", *history_keys])
        .join(
            get_funding_decisions(votes.filter(is_funded()), "idea_id"),
            "idea_id",
            "left",
        )
        .select("idea_id", *history_keys, "funded", funded_ask.alias("funded_ask"))
    )
    per_timestamp = idea_outcomes.groupBy(*history_keys).agg(
        count("*").alias("ideas"),
        count_if("funded").alias("wins"),
        F.sum("funded_ask").alias("won"),
    )
    window = SlicedWindow(["author_id"], ["created_at"])
    running_totals = window.add(
        window.slice(per_timestamp),
        earlier_ideas=sum_before("ideas"),
        earlier_funded=sum_before("wins"),
        earlier_funded_ask=sum_before("won"),
    )
    return lookup_join(idea_outcomes, running_totals, history_keys, "inner").select(
        "idea_id",
        "author_id",
        "earlier_ideas",
        "earlier_funded",
        col("earlier_funded_ask").try_cast("bigint"),
    )
