"""Streaming jobs that update campaign metrics as documents and idea pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fundtally.functions.stages import ASSESS_QA
from fundtally.operators.participants import (
    PARTICIPANT_KEYS,
    count_participants_by_role,
    aggregate_participation,
)
from fundtally.plans.reports.health import build_campaign_metrics
from fundtally.session import cached
from fundtally.sinks.outputs import QUARANTINE, RESULT, Output, OutputFolder, Version
from fundtally.sinks.upserts import KeyedTable
from fundtally.sources.documents import CAMPAIGN, decode_campaigns
from fundtally.sources.request_log import (
    RECENCY_COLUMNS,
    get_latest_bodies,
    find_invalid_responses,
)
from fundtally.sources.tables import Source
from fundtally.streaming.batches import AVAILABLE_NOW, Pace, read_stream, run_batches

HEALTH_SCHEMA = (
    "campaign_id bigint, fetched_at timestamp, response_id bigint,"
    " insights bigint, ideas bigint, proposals bigint, comments bigint"
)
PEOPLE_SCHEMA = "campaign_id bigint, person_id bigint, first_authored bigint, first_contributed bigint"
PARTICIPANT_COUNTS_SCHEMA = "campaign_id bigint, active bigint, proposers bigint, coproposers bigint, participants bigint"

FIRST_POSITION_COLUMNS = ("first_authored", "first_contributed")
PARTICIPANT_COUNT_COLUMNS = ("proposers", "coproposers", "participants")


def stream_campaign_health(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the health check's campaign metrics from the request log.

    A failed, malformed or older response never overwrites a newer valid one. Malformed responses are quarantined.
    """
    responses = read_stream(spark, source, "api_responses", pace).filter(
        col("endpoint") == CAMPAIGN.name
    )
    table = KeyedTable(
        OutputFolder(spark, output),
        RESULT,
        HEALTH_SCHEMA,
        CAMPAIGN.keys,
        newest_by=RECENCY_COLUMNS,
    )

    def apply_batch(version: Version, batch: DataFrame) -> None:
        table.upsert(
            version,
            decode_campaigns(get_latest_bodies(batch, CAMPAIGN)).withColumns(
                build_campaign_metrics()
            ),
        )
        version.write(QUARANTINE, find_invalid_responses(batch, CAMPAIGN))

    run_batches(responses, table.folder, apply_batch, pace)
    return table.read().drop("response_id")


def stream_participant_counts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
    active_stage: str = ASSESS_QA,
) -> DataFrame:
    """Maintain exact participant counts per campaign during a crawl, regardless of page arrival order.

    Each person's first position in each role is stored. A batch retracts its participants' previous
    counts and adds them back under their updated roles, so a late page can decrease ``coproposers``.
    """
    ideas = read_stream(spark, source, "ideas", pace).filter(
        col("stage_label") == active_stage
    )
    folder = OutputFolder(spark, output)
    people_table = KeyedTable(folder, "people", PEOPLE_SCHEMA, PARTICIPANT_KEYS)
    counts_table = KeyedTable(
        folder, RESULT, PARTICIPANT_COUNTS_SCHEMA, ["campaign_id"]
    )

    def apply_batch(version: Version, batch: DataFrame) -> None:
        incoming = aggregate_participation(batch).select(
            *PARTICIPANT_KEYS, *FIRST_POSITION_COLUMNS
        )
        existing = people_table.read_keys(incoming)
        min_positions = (
            F.min(column).alias(column) for column in FIRST_POSITION_COLUMNS
        )
        retractions = count_participants_by_role(existing).withColumns(
            {column: -col(column) for column in PARTICIPANT_COUNT_COLUMNS}
        )
        active_counts = batch.groupBy("campaign_id").agg(count("*").alias("active"))
        with cached(
            incoming.unionByName(existing)
            .groupBy(*PARTICIPANT_KEYS)
            .agg(*min_positions)
        ) as merged:
            people_table.upsert(version, merged)
            deltas = (
                count_participants_by_role(merged)
                .unionByName(retractions)
                .unionByName(active_counts, allowMissingColumns=True)
            )
            counts_table.add(version, deltas.fillna(0))

    run_batches(
        ideas.select("campaign_id", "page", "slot", "author_id", "contributors"),
        folder,
        apply_batch,
        pace,
    )
    return counts_table.read()
