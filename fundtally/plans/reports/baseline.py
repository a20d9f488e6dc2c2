"""The innovation baseline report: idea counts, participant counts and requested funds per challenge."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from fundtally.functions.amounts import ask, sum_valid_amounts
from fundtally.functions.stages import ASSESS_QA, get_campaign_stage_counts
from fundtally.operators.joins import lookup_join
from fundtally.operators.pages import filter_listed_ideas
from fundtally.operators.participants import (
    PARTICIPANT_KEYS,
    count_participants_by_role,
    aggregate_participation,
    is_coproposer,
    is_proposer,
)
from fundtally.session import cached, materialize, run_concurrently
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder
from fundtally.sinks.sheets import write_sheets
from fundtally.sources.tables import Source, read_table

# The row labels of the exported sheet. The first is misspelt on purpose, to match existing sheets.
BASELINE_LABELS = {
    "insights": "Ingishts (total)",
    "ideas": "Ideas (total)",
    "archived": "Ideas (archived)",
    "proposals": "Proposals (voting app)",
    "proposers": "Proposers (unique)",
    "coproposers": "Co-proposers (unique)",
    "participants": "Proposers + Co-proposers (unique)",
    "total_ask": "Total Ask (voting app)",
}

IDEA_METRICS = ("proposers", "coproposers", "participants", "total_ask", "invalid_asks")


def innovation_baseline(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    active_stage: str = ASSESS_QA,
    strict: bool = False,
) -> DataFrame:
    """Publish idea counts, participant counts and requested funds for every challenge in the challenge map.

    Unparseable amounts are reported in ``invalid_asks``, totals that overflow 64 bits in ``overflowing_totals``
    and campaigns without a document in ``missing_documents``. With ``strict``, any of these fails the run.
    """
    challenges = get_mapped_challenges(read_table(spark, source, "challenge_map"))
    campaigns = read_table(spark, source, "campaigns")
    ideas = read_table(spark, source, "ideas")
    active_ideas = materialize(
        filter_listed_ideas(ideas, among=filter_active_ideas(ideas, active_stage))
    )
    return publish_baseline(
        compute_baseline_metrics(challenges, campaigns, active_ideas, active_stage),
        active_ideas,
        output,
        strict,
    )


def get_mapped_challenges(challenge_map: DataFrame) -> DataFrame:
    """Deduplicate the challenge map by title, keeping the last entry's ``campaign_id`` and the first's ``pos``."""
    return (
        challenge_map.dropna(subset="title")
        .groupBy(col("title").alias("challenge"))
        .agg(max_by("id", "pos").alias("campaign_id"), F.min("pos").alias("pos"))
    )


def filter_active_ideas(ideas: DataFrame, active_stage: str = ASSESS_QA) -> DataFrame:
    """Return the ideas in ``active_stage``, with their author, contributors and requested amount (``ask``)."""
    return ideas.filter(col("stage_label") == active_stage).select(
        "campaign_id",
        "page",
        "slot",
        "idea_id",
        "author_id",
        "contributors",
        ask(col("custom_fields")).alias("ask"),
    )


def compute_baseline_metrics(
    challenges: DataFrame,
    campaigns: DataFrame,
    active_ideas: DataFrame,
    active_stage: str = ASSESS_QA,
) -> DataFrame:
    """Compute the baseline metrics for each challenge returned by :func:`get_mapped_challenges`.

    Stage counts come from the campaign's own statistics and are null if its document is missing. Participant
    counts and amounts come from :func:`filter_active_ideas` and are 0 if the campaign has no active ideas.
    """
    stage_columns = get_campaign_stage_counts(col("stage_statistics"), active_stage)
    stage_counts = campaigns.withColumns(stage_columns).select(
        "campaign_id", *stage_columns
    )
    ask_totals = active_ideas.groupBy("campaign_id").agg(
        sum_valid_amounts(col("ask")).alias("total_ask"),
        count_if(col("ask").isNull()).alias("invalid_asks"),
    )
    idea_metrics = ask_totals.join(
        count_participants_by_role(aggregate_participation(active_ideas)),
        "campaign_id",
        "left",
    )
    metrics = lookup_join(
        lookup_join(challenges, stage_counts, "campaign_id"),
        idea_metrics,
        "campaign_id",
    )
    return (
        metrics.withColumn(
            "total_ask",
            when(col("invalid_asks").isNull(), 0).otherwise(col("total_ask")),
        )
        .fillna(0, ["proposers", "coproposers", "participants", "invalid_asks"])
        .select(*challenges.columns, *stage_columns, *IDEA_METRICS)
    )


def publish_baseline(
    metrics: DataFrame, active_ideas: DataFrame, output: Output, strict: bool
) -> DataFrame:
    """Write the report, its sheet in challenge map order, and any data quality issues, which raise if ``strict``."""
    invalid_asks = active_ideas.filter(col("ask").isNull()).select(
        "campaign_id", "page", "slot", "idea_id"
    )
    with cached(metrics), OutputFolder(
        metrics.sparkSession, output
    ).new_version() as version:
        report = version.write(RESULT, metrics.drop("campaign_id", "pos"))
        has_overflow = col("total_ask").isNull() & col("invalid_asks").isNotNull()
        problems = {
            "missing_documents": metrics.filter(col("ideas").isNull()).select(
                "challenge", "campaign_id"
            ),
            "invalid_asks": lookup_join(
                invalid_asks, metrics, "campaign_id", "left_semi"
            ),
            "overflowing_totals": metrics.filter(has_overflow).select(
                "challenge", "campaign_id"
            ),
        }
        run_concurrently(
            *(
                partial(version.list_problems, name, df, strict)
                for name, df in problems.items()
            ),
            partial(
                write_sheets,
                metrics,
                version.path(EXPORT),
                BASELINE_LABELS,
                order="pos",
            ),
        )
    return report


def participant_roles(
    spark: SparkSession, source: Source, active_stage: str = ASSESS_QA
) -> DataFrame:
    """Return the people included in the baseline's participant counts, with their roles."""
    return assign_roles(
        filter_active_ideas(
            filter_listed_ideas(read_table(spark, source, "ideas")), active_stage
        )
    )


def assign_roles(active_ideas: DataFrame) -> DataFrame:
    """Return one row per campaign and person in ``active_ideas``, flagged as proposer, co-proposer or both."""
    return aggregate_participation(active_ideas).select(
        *PARTICIPANT_KEYS,
        "authored",
        "contributed",
        is_proposer().alias("is_proposer"),
        is_coproposer().alias("is_coproposer"),
    )
