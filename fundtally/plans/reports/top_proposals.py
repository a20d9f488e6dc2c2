"""Rating statistics for the top proposals of each challenge, based on the score sheet.

The size of a challenge's top N% is its row count, including unrated rows, times the percentage,
rounded half to even. For example, the top 10% is 0 of 5 rows, and 2 of 15 or 25 rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from fundtally.functions.ratings import rating, top_percent_count
from fundtally.operators.histograms import (
    count_in_top_percent,
    build_histogram,
    rounded_top_mean,
    top_mean,
)
from fundtally.operators.windows import SlicedWindow, group_sum, sum_before
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.session import materialize
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder
from fundtally.sinks.sheets import write_sheets
from fundtally.sources.tables import Source, read_table

# Row labels for the exported sheet.
TOP_LABELS = {
    "top_10": "Top 10%",
    "top_20": "Top 20%",
    "highest": "Highest",
    "lowest": "Lowest",
}

CURVE_PERCENTS = (5, 10, 20, 50)
RANKS_PER_CHUNK = 10_000


def proposals_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    keep_small_groups: bool = False,
) -> DataFrame:
    """Publish each challenge's top-10% and top-20% mean ratings and its highest and lowest rating."""
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(
            RESULT,
            summarize_top_ratings(
                _read_non_withdrawn_proposals(spark, source), keep_small_groups
            ),
        )
        write_sheets(report, version.path(EXPORT), TOP_LABELS)
    return report


def filter_non_withdrawn_proposals(
    proposals: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Return the proposals that have a non-null challenge and are not withdrawn."""
    return drop_withdrawn(proposals.dropna(subset="challenge"), withdrawals)


def summarize_top_ratings(
    proposals: DataFrame, keep_small_groups: bool = False
) -> DataFrame:
    """Compute each challenge's rounded top-10% and top-20% means and its unrounded max and min rating.

    Unless ``keep_small_groups`` is set, only challenges with a non-empty top 10% are returned. If there
    are none, fall back to those with a non-empty top 20%, and then to all challenges.
    """
    challenge_size = F.sum("copies")
    non_empty_tiers = (top_percent_count(challenge_size, 10) > 0).cast("int") + (
        top_percent_count(challenge_size, 20) > 0
    ).cast("int")
    summary = (
        build_histogram(proposals, ["challenge"], rating("rating"))
        .groupBy("challenge")
        .agg(
            rounded_top_mean(10).alias("top_10"),
            rounded_top_mean(20).alias("top_20"),
            F.max("value").alias("highest"),
            F.min("value").alias("lowest"),
            non_empty_tiers.alias("tops_filled"),
        )
    )
    if not keep_small_groups:
        summary = materialize(summary)
        summary = summary.filter(
            col("tops_filled") == summary.agg(F.max("tops_filled")).scalar()
        )
    return summary.drop("tops_filled")


def top_fraction_curve(
    spark: SparkSession, source: Source, percents: Sequence[int] = CURVE_PERCENTS
) -> DataFrame:
    """Return each challenge's top-N% mean and cutoff rating for every percentage in ``percents``."""
    return compute_top_percent_curve(
        _read_non_withdrawn_proposals(spark, source), percents
    )


def compute_top_percent_curve(
    proposals: DataFrame, percents: Sequence[int] = CURVE_PERCENTS
) -> DataFrame:
    """Compute the top-N% size ``k`` and rating statistics per challenge and percentage, including small challenges."""
    percent = col("top_percent")
    count_in_top = count_in_top_percent(percent)
    return (
        build_histogram(proposals, ["challenge"], rating("rating"))
        .withColumn("top_percent", explode(lit(sorted(set(percents)))))
        .groupBy("challenge", "top_percent")
        .agg(
            top_percent_count(F.max("size"), percent).alias("k"),
            zeroifnull(F.sum(count_in_top)).alias("rated"),
            top_mean(percent).alias("mean_rating"),
            F.min(when(count_in_top.isNotNull(), col("value"))).alias("cutoff_rating"),
        )
    )


def proposal_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank proposals within each challenge and flag those in its top 10% and top 20%."""
    return rank_proposals(_read_non_withdrawn_proposals(spark, source))


def rank_proposals(proposals: DataFrame) -> DataFrame:
    """Assign 1-based row numbers per challenge, ordered by rating descending, then ID ascending, both nulls last.

    Duplicate rows are collapsed before ranking, then exploded back out in repartitioned chunks, so
    neither a very large challenge nor a heavily duplicated row causes task skew.
    """
    row_counts = proposals.groupBy(
        "challenge", "proposal_id", rating("rating").alias("rating")
    ).count()
    window = SlicedWindow(
        ["challenge"], [desc_nulls_last("rating"), asc_nulls_last("proposal_id")]
    )
    with_offsets = window.add(
        window.slice(row_counts),
        above=sum_before("count"),
        challenge_size=group_sum("count"),
    )

    last_rank = col("above") + col("count")
    chunks = with_offsets.withColumn(
        "run", explode(sequence(col("above") + 1, last_rank, lit(RANKS_PER_CHUNK)))
    )
    ranks = sequence("run", least(col("run") + RANKS_PER_CHUNK - 1, last_rank))
    ranked = chunks.repartition("challenge", "run").withColumn(
        "rank_no", explode(ranks)
    )
    return ranked.select(
        "challenge",
        "rank_no",
        "proposal_id",
        "rating",
        "challenge_size",
        (col("rank_no") <= top_percent_count(col("challenge_size"), 10)).alias(
            "in_top_10"
        ),
        (col("rank_no") <= top_percent_count(col("challenge_size"), 20)).alias(
            "in_top_20"
        ),
    )


def _read_non_withdrawn_proposals(spark: SparkSession, source: Source) -> DataFrame:
    return filter_non_withdrawn_proposals(
        read_table(spark, source, "proposals"), read_table(spark, source, "withdrawals")
    )
