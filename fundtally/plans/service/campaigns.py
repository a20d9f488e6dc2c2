"""Upsert campaign and group documents from the request log, and build the campaign version history."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from fundtally.functions.stages import ARCHIVE, ASSESS_QA, get_stage_count
from fundtally.operators.joins import last_per_key
from fundtally.operators.windows import SlicedWindow, max_before
from fundtally.sinks.outputs import (
    QUARANTINE,
    RESULT,
    Output,
    OutputFolder,
    publish_table,
)
from fundtally.sources.documents import (
    CAMPAIGN,
    GROUP,
    Endpoint,
    decode_campaigns,
    decode_groups,
)
from fundtally.sources.request_log import (
    get_valid_bodies,
    get_latest_bodies,
    find_invalid_responses,
)
from fundtally.sources.tables import Source, read_table


class DocumentTable(NamedTuple):
    """A document table's name, its source endpoint, and the decoder that parses response bodies into ``columns``."""

    name: str
    endpoint: Endpoint
    decode: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]


CAMPAIGN_COLUMNS = (
    "campaign_id",
    "group_id",
    "comment_count",
    "stage_statistics",
    "fetched_at",
)
CAMPAIGNS = DocumentTable("campaigns", CAMPAIGN, decode_campaigns, CAMPAIGN_COLUMNS)
GROUPS = DocumentTable(
    "campaign_groups", GROUP, decode_groups, ("group_id", "response", "fetched_at")
)


def merge_campaign_documents(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the latest fetched document of each campaign into a copy of the stored table.

    The first run starts from ``campaigns``, later runs from the copy in ``output``. Responses
    with status 200 whose body is not a JSON object are quarantined.
    """
    return _merge_logged_documents(spark, source, output, CAMPAIGNS)


def merge_group_documents(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the latest fetched document of each fund into a copy of the stored table, to keep fund totals current.

    The first run starts from ``campaign_groups``, later runs from the copy in ``output``. Responses
    with status 200 whose body is not a non-empty JSON array are quarantined.
    """
    return _merge_logged_documents(spark, source, output, GROUPS)


def _merge_logged_documents(
    spark: SparkSession, source: Source, output: Output, table: DocumentTable
) -> DataFrame:
    request_log = read_table(spark, source, "api_responses")
    updates = table.decode(get_latest_bodies(request_log, table.endpoint))
    folder = OutputFolder(spark, output)
    previous_version = folder.latest()
    existing = (
        previous_version.read(RESULT)
        if previous_version
        else read_table(spark, source, table.name, *table.columns)
    )
    with folder.new_version() as version:
        version.write(QUARANTINE, find_invalid_responses(request_log, table.endpoint))
        return version.write(
            RESULT,
            upsert_documents(
                existing.select(*table.columns), updates, table.endpoint.keys[0]
            ),
        )


def upsert_documents(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing`` on ``key`` and record the ``action`` taken for each row.

    An existing document is updated only by a strictly newer one, which overwrites all shared columns.
    """
    update_cols = [
        column
        for column in existing.columns
        if column in updates.columns and column != key
    ]
    incoming = updates.select(key, struct(*update_cols).alias("new"))
    existing_fetched_at = col("fetched_at")
    action = (
        when(existing_fetched_at.isNull(), "inserted")
        .when(col("new.fetched_at") > existing_fetched_at, "updated")
        .otherwise("kept")
    )
    merged_cols = {
        column: when(action == "kept", col(column)).otherwise(col("new")[column])
        for column in update_cols
    }
    return (
        existing.join(incoming, key, "full")
        .withColumn("action", action)
        .withColumns(merged_cols)
        .drop("new")
    )


def campaign_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each campaign's comment and stage counts."""
    documents = decode_campaigns(
        get_valid_bodies(read_table(spark, source, "api_responses"), CAMPAIGN)
    )
    return publish_table(build_version_history(documents), output)


def build_version_history(documents: DataFrame) -> DataFrame:
    """Collapse consecutive fetches with identical metrics into one version, valid until the next version starts.

    A campaign's fetches with the same timestamp are deduplicated, keeping the one logged last.
    """
    statistics = col("stage_statistics")
    metrics = struct(
        col("comment_count").alias("comments"),
        get_stage_count(statistics, ASSESS_QA).alias("active"),
        get_stage_count(statistics, ARCHIVE).alias("archived"),
    )
    with_metrics = documents.withColumn("figures", metrics)
    fetches = last_per_key(
        with_metrics, ["campaign_id", "fetched_at"], ["response_id"], ["figures"]
    )

    window = SlicedWindow(["campaign_id"], ["fetched_at"])
    with_previous = window.add(
        window.slice(fetches), previous=max_before(struct("fetched_at", "figures"))
    )
    opened_at = when(
        ~col("figures").eqNullSafe(col("previous.figures")), col("fetched_at")
    )
    with_version_starts = window.add(
        with_previous.withColumn("opened_at", opened_at),
        open_since=max_before("opened_at"),
    )

    # Every fetch counts toward its own version. A fetch that opens a version also closes the previous one.
    fetch_entry = struct(coalesce("opened_at", "open_since"), lit(None), col("figures"))
    closing_entry = struct(col("open_since"), col("opened_at"), lit(None))
    entry_type = f"struct<valid_from:timestamp,valid_to:timestamp,figures:{dict(fetches.dtypes)['figures']}>"
    return (
        with_version_starts.select(
            "campaign_id",
            inline(array(fetch_entry.cast(entry_type), closing_entry.cast(entry_type))),
        )
        .dropna(subset="valid_from")
        .groupBy("campaign_id", "valid_from")
        .agg(
            F.max("valid_to").alias("valid_to"),
            *(
                F.max(col("figures")[name]).alias(name)
                for name in ("comments", "active", "archived")
            ),
            count("figures").alias("fetches"),
        )
    )
