"""Reports on funded proposals. Withdrawals are ignored: a funded proposal is counted even if withdrawn."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from fundtally.functions.ratings import fixed_point_mean, rating, round2, to_fixed_point
from fundtally.functions.votes import is_approved, is_funded
from fundtally.operators.challenges import first_entry_per_title
from fundtally.operators.votes import join_votes, with_vote_counts
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder, publish_table
from fundtally.sinks.sheets import read_sheets, format_summary_lines, write_sheets
from fundtally.sources.tables import Source, read_table

# Row labels for the exported sheet.
FUNDED_LABELS = {
    "funded_count": "Count",
    "high": "High",
    "low": "Low",
    "avg_score": "AVG Score",
}

# Labels for the exported summary lines.
OUTCOME_LABELS = {
    "approved": "Proposals - approved",
    "funded_all": "Proposals - funded (all)",
    "funded_regular": "Proposals - funded (regular)",
    "funded_challenge_setting": "Proposals - funded (challenge setting)",
}

CHALLENGE_SETTING_TITLE = "Challenge Setting"


def challenge_specific_funded(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the count and the max, min and mean rating of funded proposals per challenge."""
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(
            RESULT, summarize_funded(*_read_proposals_and_votes(spark, source))
        )
        write_sheets(report, version.path(EXPORT), FUNDED_LABELS)
    return report


def summarize_funded(proposals: DataFrame, votes: DataFrame) -> DataFrame:
    """Aggregate funded proposals by challenge. Unrated proposals are not counted, so ``funded_count`` may be 0."""
    rating_col = rating("rating")
    funded_count = F.sum(when(rating_col.isNotNull(), col("funded")).otherwise(0))
    return (
        with_vote_counts(
            proposals.dropna(subset="challenge"), votes.filter(is_funded())
        )
        .groupBy("challenge")
        .agg(
            funded_count.alias("funded_count"),
            round2(F.max(rating_col)).alias("high"),
            round2(F.min(rating_col)).alias("low"),
            fixed_point_mean(
                F.sum(to_fixed_point(rating_col) * col("funded")), funded_count
            ).alias("avg_score"),
        )
    )


def export_fund_sheets(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export one sheet of funded proposal ratings per fund and return the written cells.

    Each challenge takes its fund from the first challenge map entry for its title. Challenges without a fund are excluded.
    """
    challenge_funds = first_entry_per_title(
        read_table(spark, source, "challenge_map", "group_id"), "group_id"
    ).dropna()
    summary = summarize_funded(*_read_proposals_and_votes(spark, source))
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(RESULT, summary.join(challenge_funds, "challenge"))
        write_sheets(
            report,
            version.path(EXPORT),
            FUNDED_LABELS,
            per=challenge_funds.select("group_id"),
        )
    return read_sheets(spark, version.path(EXPORT), per=["group_id"])


def fund_stats_funded(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    setting_title: str = CHALLENGE_SETTING_TITLE,
) -> DataFrame:
    """Publish approved and funded proposal counts, with funded split into regular and challenge setting."""
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(
            RESULT,
            count_outcomes(*_read_proposals_and_votes(spark, source), setting_title),
        )
        report.select(format_summary_lines(OUTCOME_LABELS)).write.text(
            version.path(EXPORT)
        )
    return report


def count_outcomes(
    proposals: DataFrame, votes: DataFrame, setting_title: str = CHALLENGE_SETTING_TITLE
) -> DataFrame:
    """Return a single row of counts. Approval is independent of funding, and a null challenge counts as regular."""
    is_challenge_setting = col("challenge").eqNullSafe(setting_title)

    def sum_or_zero(counts: Column) -> Column:
        return zeroifnull(F.sum(counts))

    return with_vote_counts(proposals, votes.filter(is_funded() | is_approved())).agg(
        sum_or_zero(col("approved")).alias("approved"),
        sum_or_zero(col("funded")).alias("funded_all"),
        sum_or_zero(when(~is_challenge_setting, col("funded"))).alias("funded_regular"),
        sum_or_zero(when(is_challenge_setting, col("funded"))).alias(
            "funded_challenge_setting"
        ),
    )


def proposals_with_votes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish proposal ratings left-joined to voting results, for auditing the funded reports."""
    proposals, votes = _read_proposals_and_votes(spark, source)
    joined = join_votes(proposals.withColumn("rating", rating("rating")), votes)
    return publish_table(joined, output)


def _read_proposals_and_votes(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "proposals"), read_table(
        spark, source, "voting_results"
    )
