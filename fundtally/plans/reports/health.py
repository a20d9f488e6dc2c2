"""Per-challenge health metrics, computed from review sheets and campaign documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fundtally.functions.ratings import rating
from fundtally.functions.stages import GOVERNANCE, get_campaign_stage_counts
from fundtally.operators.challenges import first_entry_per_title
from fundtally.operators.histograms import build_histogram, rounded_top_mean
from fundtally.operators.joins import lookup_join
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.plans.reports.top_proposals import filter_non_withdrawn_proposals
from fundtally.session import run_concurrently
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder
from fundtally.sinks.sheets import write_sheets
from fundtally.sources.tables import Source, read_table

HEALTH_INPUTS = (
    "assessments",
    "proposals",
    "withdrawals",
    "challenge_map",
    "campaigns",
)

# Row labels for the exported sheet.
HEALTH_LABELS = {
    "valid_reviews": "CA Reviews (valid)",
    "insights": "Insights",
    "ideas": "Ideas",
    "proposals": "Proposals",
    "comments": "Comments",
    "top_10": "Top 10%",
}


def health_check(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    active_stage: str = GOVERNANCE,
    strict: bool = False,
) -> DataFrame:
    """Publish each reviewed challenge's review count, stage counts, comment count and top-10% rating.

    Mapped campaigns without a document are listed in ``missing_documents``. With ``strict``, they fail the job.
    """
    tables = {name: read_table(spark, source, name) for name in HEALTH_INPUTS}
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(
            RESULT, compute_health_metrics(**tables, active_stage=active_stage)
        )
        challenges_without_document = report.filter(col("ideas").isNull()).select(
            "challenge"
        )
        missing_documents = challenges_without_document.join(
            _get_campaign_per_title(tables["challenge_map"]), "challenge"
        )
        run_concurrently(
            lambda: version.list_problems(
                "missing_documents", missing_documents, strict
            ),
            lambda: write_sheets(report, version.path(EXPORT), HEALTH_LABELS),
        )
    return report


def compute_health_metrics(
    assessments: DataFrame,
    proposals: DataFrame,
    withdrawals: DataFrame,
    challenge_map: DataFrame,
    campaigns: DataFrame,
    active_stage: str = GOVERNANCE,
) -> DataFrame:
    """Return one row of metrics per challenge that has a review of a non-withdrawn proposal.

    A review is valid if it has an impact rating. Each title takes its campaign from its first challenge
    map entry. Campaign metrics are 0 for unmapped titles and null for mapped titles with no document.
    """
    proposal_review_counts = (
        assessments.dropna(subset="challenge")
        .groupBy("challenge", "proposal_id")
        .agg(count(rating("impact")).alias("valid"))
    )
    review_counts = (
        drop_withdrawn(proposal_review_counts, withdrawals)
        .groupBy("challenge")
        .agg(F.sum("valid").alias("valid_reviews"))
    )

    histogram = build_histogram(
        filter_non_withdrawn_proposals(proposals, withdrawals),
        ["challenge"],
        rating("rating"),
    )
    top_ratings = histogram.groupBy("challenge").agg(
        rounded_top_mean(10).alias("top_10")
    )

    metric_cols = build_campaign_metrics(active_stage)
    campaign_metrics = campaigns.withColumns(metric_cols).select(
        "campaign_id", *metric_cols
    )
    mapped_metrics = lookup_join(
        _get_campaign_per_title(challenge_map), campaign_metrics, "campaign_id"
    ).withColumn("mapped", lit(True))
    return (
        review_counts.join(mapped_metrics, "challenge", "left")
        .join(top_ratings, "challenge", "left")
        .withColumns(
            {name: when(col("mapped"), col(name)).otherwise(0) for name in metric_cols}
        )
        .select("challenge", *HEALTH_LABELS)
    )


def build_campaign_metrics(active_stage: str = GOVERNANCE) -> dict[str, Column]:
    """Return column expressions for the four health metrics read from a campaign document."""
    stage_counts = get_campaign_stage_counts(col("stage_statistics"), active_stage)
    return {name: stage_counts[name] for name in ("insights", "ideas", "proposals")} | {
        "comments": col("comment_count")
    }


def _get_campaign_per_title(challenge_map: DataFrame) -> DataFrame:
    return first_entry_per_title(challenge_map, "id").withColumnRenamed(
        "id", "campaign_id"
    )
