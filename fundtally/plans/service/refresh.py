"""Crawl the entire service and refresh the stored tables from its responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fundtally.functions.stages import ASSESS_QA
from fundtally.plans.service.campaigns import CAMPAIGN_COLUMNS, upsert_documents
from fundtally.plans.service.downloads import (
    COMPLETE,
    FAILED_REQUESTS,
    download,
    get_failed_requests,
    get_mapped_campaign_ids,
    summarize_crawls,
)
from fundtally.plans.service.ideas import replace_crawled_ideas
from fundtally.session import materialize
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sources.documents import CAMPAIGN, IDEAS, decode_campaigns, split_pages
from fundtally.sources.request_log import (
    to_request_log,
    get_latest_bodies,
    filter_successful_responses,
)
from fundtally.sources.service import RecordedService, Service
from fundtally.sources.tables import Source, read_table


def refresh_tables_from_service(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    service: Service | None = None,
    strict: bool = False,
) -> DataFrame:
    """Crawl every mapped campaign, write updated copies of the stored tables, and return a per-campaign summary.

    Without a ``service``, the ``crawl_responses`` log is replayed. A single version contains
    ``api_responses``, ``failed_requests``, ``campaigns`` and ``ideas``, so it can be the source of
    other jobs, and an interrupted run never leaves a campaign partially updated. A newer document
    replaces the stored one, and a crawl that reached its last page replaces all ideas of its campaign.
    """
    campaign_ids = materialize(
        get_mapped_campaign_ids(read_table(spark, source, "challenge_map"))
    )
    existing_campaigns = read_table(
        spark, source, "campaigns", *CAMPAIGN_COLUMNS
    ).select(*CAMPAIGN_COLUMNS)
    existing_ideas = read_table(spark, source, "ideas", "created_at")
    service = service or RecordedService(read_table(spark, source, "crawl_responses"))
    folder = OutputFolder(spark, output)
    documents = download(service, CAMPAIGN, campaign_ids, folder, strict)
    pages = download(service, IDEAS, campaign_ids, folder, strict)
    complete_crawls = summarize_crawls(pages).filter(col("outcome") == COMPLETE)

    with folder.new_version() as version:
        version.write(
            FAILED_REQUESTS,
            get_failed_requests(documents, CAMPAIGN).union(
                get_failed_requests(pages, IDEAS)
            ),
        )
        request_log = version.write(
            "api_responses", to_request_log(documents.unionByName(pages))
        )
        fetched_campaigns = decode_campaigns(get_latest_bodies(request_log, CAMPAIGN))
        campaigns = version.write(
            "campaigns",
            upsert_documents(existing_campaigns, fetched_campaigns, "campaign_id"),
        )
        ideas = version.write(
            "ideas",
            replace_crawled_ideas(
                existing_ideas,
                split_pages(filter_successful_responses(request_log, IDEAS)),
                complete_crawls,
            ),
        )
        return version.write(
            RESULT,
            _summarize_refresh(
                campaign_ids, request_log, campaigns, ideas, complete_crawls
            ),
        )


def _summarize_refresh(
    summary: DataFrame,
    request_log: DataFrame,
    campaigns: DataFrame,
    ideas: DataFrame,
    complete_crawls: DataFrame,
) -> DataFrame:
    active_count = count_if(col("stage_label") == ASSESS_QA)
    for metrics in (
        request_log.groupBy("campaign_id").agg(count("*").alias("answers")),
        campaigns.select(
            "campaign_id",
            (col("action") != "kept").alias("document_replaced"),
            "comment_count",
        ),
        complete_crawls.select("campaign_id", lit(True).alias("ideas_replaced")),
        ideas.groupBy("campaign_id").agg(
            count("*").alias("idea_rows"), active_count.alias("active_rows")
        ),
    ):
        summary = summary.join(metrics, "campaign_id", "left")
    return summary.fillna(False).fillna(0, ["answers", "idea_rows", "active_rows"])
