"""Data quality checks for the saved idea lists: pagination artifacts, unparseable amounts and count mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    posexplode,
    when,
    zeroifnull,
)

from fundtally.functions.amounts import ask, ask_problem
from fundtally.functions.stages import ASSESS_QA
from fundtally.operators.joins import lookup_join
from fundtally.operators.pages import is_listed, find_last_pages, compute_page_sizes
from fundtally.sources.tables import Source, read_table


def campaign_idea_counts(
    spark: SparkSession, source: Source, active_stage: str = ASSESS_QA
) -> DataFrame:
    """Audit each campaign's pagination by counting listed, duplicate and ignored rows."""
    return count_listed_ideas(read_table(spark, source, "ideas"), active_stage)


def count_listed_ideas(ideas: DataFrame, active_stage: str = ASSESS_QA) -> DataFrame:
    """Count each campaign's listed rows, the active rows and duplicate ids among them, and its unlisted rows."""
    listed_id = when(is_listed(), col("idea_id"))
    return (
        lookup_join(
            ideas, find_last_pages(compute_page_sizes(ideas)), "campaign_id", "inner"
        )
        .groupBy("campaign_id", "last_page")
        .agg(
            count_if(is_listed()).alias("listed"),
            count_if(is_listed() & (col("stage_label") == active_stage)).alias(
                "active"
            ),
            (count(listed_id) - count_distinct(listed_id)).alias("repeats"),
            count_if(~is_listed()).alias("ignored"),
        )
    )


def invalid_funding_requests(
    spark: SparkSession, source: Source, active_stage: str = ASSESS_QA
) -> DataFrame:
    """List the active ideas that are excluded from the baseline's total ask because their amount is invalid."""
    return find_invalid_asks(read_table(spark, source, "ideas"), active_stage)


def find_invalid_asks(ideas: DataFrame, active_stage: str = ASSESS_QA) -> DataFrame:
    """Return the rows in ``active_stage``, on any page, whose ask is ``missing`` or ``unreadable``."""
    fields = col("custom_fields")
    invalid = ideas.filter((col("stage_label") == active_stage) & ask(fields).isNull())
    return invalid.select(
        "campaign_id", "page", "slot", "idea_id", ask_problem(fields).alias("reason")
    )


def stage_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each campaign's reported stage counts against its saved ideas and return the discrepancies."""
    return reconcile_stage_counts(
        read_table(spark, source, "campaigns"), read_table(spark, source, "ideas")
    )


def reconcile_stage_counts(campaigns: DataFrame, ideas: DataFrame) -> DataFrame:
    """Return one row per campaign and stage whose last ``reported`` count differs from its row count over all pages."""
    stage_entries = campaigns.select(
        "campaign_id", posexplode("stage_statistics").alias("pos", "entry")
    ).select(
        "campaign_id",
        col("entry.label").alias("stage_label"),
        "pos",
        "entry.idea_count",
    )
    counts = (
        stage_entries.unionByName(
            ideas.select("campaign_id", "stage_label"), allowMissingColumns=True
        )
        .dropna(subset="stage_label")
        .groupBy("campaign_id", "stage_label")
        .agg(
            zeroifnull(max_by("idea_count", "pos")).alias("reported"),
            count_if(col("pos").isNull()).alias("listed"),
        )
        .withColumn("gap", col("reported") - col("listed"))
    )
    document_flags = campaigns.select("campaign_id", lit(True).alias("has_document"))
    return lookup_join(
        counts.filter(col("gap") != 0), document_flags, "campaign_id"
    ).fillna({"has_document": False})
