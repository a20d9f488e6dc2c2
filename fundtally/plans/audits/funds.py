"""Reconcile each fund's document against its campaign documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundtally.functions.stages import ARCHIVE, ASSESS_QA, INSIGHTS, get_stage_count
from fundtally.plans.reports.stages import aggregate_fund_stages
from fundtally.sources.tables import Source, read_table


def fund_total_reconciliation(
    spark: SparkSession, source: Source, active_stage: str = ASSESS_QA
) -> DataFrame:
    """Report discrepancies between a fund's totals and the sum of its published per-challenge counts."""
    campaigns = read_table(spark, source, "campaigns", "group_id")
    return reconcile_fund_totals(
        read_table(spark, source, "campaign_groups"), campaigns, active_stage
    )


def reconcile_fund_totals(
    groups: DataFrame, campaigns: DataFrame, active_stage: str = ASSESS_QA
) -> DataFrame:
    """Return one row per fund and ``figure`` where ``fund_total`` differs from ``campaign_total``.

    Totals can differ because the documents are fetched at different times and duplicate stage
    entries are counted differently. Funds with an empty document have no totals and are excluded.
    """
    stages = {"archived": ARCHIVE, "insights": INSIGHTS, "active": active_stage}
    aggs = (
        F.sum(get_stage_count(col("stage_statistics"), label)).alias(metric)
        for metric, label in stages.items()
    )
    campaign_totals = (
        campaigns.groupBy("group_id")
        .agg(*aggs)
        .unpivot("group_id", None, "figure", "campaign_total")
    )
    return (
        aggregate_fund_stages(groups, active_stage)
        .unpivot("group_id", list(stages), "figure", "fund_total")
        .join(campaign_totals, ["group_id", "figure"], "left")
        .fillna({"campaign_total": 0})
        .withColumn("gap", col("fund_total") - col("campaign_total"))
        .filter(col("gap") != 0)
    )
