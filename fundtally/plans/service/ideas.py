"""Jobs that process the idea pages in the request log, using the latest valid response for each page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fundtally.functions.amounts import ask
from fundtally.operators.joins import last_per_key, lookup_join
from fundtally.operators.pages import compute_crawl_progress, is_listed
from fundtally.plans.service.downloads import COMPLETE, get_mapped_campaign_ids
from fundtally.schemas import TABLES
from fundtally.session import materialize
from fundtally.sinks.outputs import QUARANTINE, RESULT, Output, OutputFolder
from fundtally.sources.documents import IDEAS, decode_ideas, split_pages
from fundtally.sources.request_log import (
    RECENCY_COLUMNS,
    get_latest_page_sizes,
    get_latest_pages,
    filter_successful_responses,
    find_invalid_responses,
)
from fundtally.sources.tables import Source, read_table


def decode_idea_pages(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the logged idea pages as a typed ideas table, and quarantine pages that cannot be parsed."""
    request_log = read_table(spark, source, "api_responses")
    with OutputFolder(spark, output).new_version() as version:
        version.write(QUARANTINE, find_invalid_responses(request_log, IDEAS))
        return version.write(RESULT, extract_ideas(request_log))


def extract_ideas(request_log: DataFrame) -> DataFrame:
    """Return one row per element of each valid page, even if earlier pages are missing."""
    derived_columns = {
        "contributor_ids": col("contributors.id"),
        "ask": ask(col("custom_fields")),
    }
    return (
        decode_ideas(get_latest_pages(request_log))
        .withColumns(derived_columns)
        .drop("contributors", "custom_fields")
    )


def crawl_resume_points(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report the crawl progress of each mapped campaign, and write the requests needed to resume."""
    campaigns = get_mapped_campaign_ids(read_table(spark, source, "challenge_map"))
    request_log = read_table(spark, source, "api_responses")
    with OutputFolder(spark, output).new_version() as version:
        resume_points = version.write(
            RESULT, find_resume_points(campaigns, request_log)
        )
        incomplete_crawls = resume_points.filter(
            col("state") != COMPLETE
        ).withColumnRenamed("stop_page", "page")
        version.write(
            "open_requests",
            incomplete_crawls.select(*IDEAS.keys, IDEAS.path().alias("path")),
        )
    return resume_points


def find_resume_points(campaigns: DataFrame, request_log: DataFrame) -> DataFrame:
    """Return each campaign's first missing or non-full page, and the resulting crawl state."""
    progress = compute_crawl_progress(
        get_latest_page_sizes(request_log)
    ).withColumnRenamed("last_page", "stop_page")
    state = (
        when(col("complete"), COMPLETE)
        .when(col("later_pages") > 0, "gap")
        .when(col("stop_page") == 0, "not_started")
        .otherwise("stopped")
    )
    metric_columns = ["stop_page", "later_pages", "idea_count"]
    campaign_progress = campaigns.join(progress, "campaign_id", "left").fillna(
        0, metric_columns
    )
    return campaign_progress.select(
        "campaign_id", state.alias("state"), *metric_columns
    )


def replace_campaign_ideas(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replace the stored ideas of every campaign that has a complete new crawl, including deletions.

    The first run starts from ``ideas``, later runs from the copy in ``output``, which has all the
    columns of ``ideas``. Campaigns whose crawl is incomplete are listed in ``skipped_campaigns``.
    """
    request_log = read_table(spark, source, "api_responses")
    folder = OutputFolder(spark, output)
    previous_version = folder.latest()
    existing_ideas = (
        previous_version.read(RESULT)
        if previous_version
        else read_table(spark, source, "ideas", "created_at")
    )
    crawls = materialize(compute_crawl_progress(get_latest_page_sizes(request_log)))
    with folder.new_version() as version:
        skipped = crawls.filter(~col("complete")).select(
            "campaign_id", col("last_page").alias("missing_page")
        )
        version.write("skipped_campaigns", skipped)
        updated_ideas = version.write(
            RESULT,
            replace_crawled_ideas(
                existing_ideas, get_latest_pages(request_log), crawls.filter("complete")
            ),
        )
    return updated_ideas.drop("contributors", "custom_fields", "created_at")


def replace_crawled_ideas(
    existing_ideas: DataFrame, pages: DataFrame, complete_crawls: DataFrame
) -> DataFrame:
    """Replace the ideas of campaigns in ``complete_crawls`` with those in ``pages``, flagged as ``replaced``.

    Pages carry no creation timestamp, so ideas already in ``existing_ideas`` keep their ``created_at``.
    """
    columns = list(TABLES["ideas"].types)
    last_pages = complete_crawls.select("campaign_id", "last_page")
    crawled_ideas = decode_ideas(
        lookup_join(pages, last_pages, "campaign_id", "inner").filter(is_listed())
    )
    creation_times = existing_ideas.groupBy("campaign_id", "idea_id").agg(
        F.min("created_at").alias("created_at")
    )
    replacements = lookup_join(
        crawled_ideas, creation_times, ["campaign_id", "idea_id"]
    ).select(*columns, lit(True).alias("replaced"))
    unchanged = lookup_join(
        existing_ideas, last_pages, "campaign_id", "left_anti"
    ).select(*columns, lit(False).alias("replaced"))
    return unchanged.unionByName(replacements)


def idea_stage_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the transitions between workflow stages since the ideas were stored."""
    return count_stage_transitions(
        read_table(spark, source, "ideas"), read_table(spark, source, "api_responses")
    )


def count_stage_transitions(ideas: DataFrame, request_log: DataFrame) -> DataFrame:
    """Count ideas by last stored stage and latest stage on any valid page, including superseded responses."""
    idea_keys = ["campaign_id", "idea_id"]
    logged_ideas = decode_ideas(
        split_pages(filter_successful_responses(request_log, IDEAS))
    )
    old_stages = last_per_key(ideas, idea_keys, ["page", "slot"], ["stage_label"]).toDF(
        *idea_keys, "old_stage"
    )
    new_stages = last_per_key(
        logged_ideas, idea_keys, [*RECENCY_COLUMNS, "slot"], ["stage_label"]
    ).toDF(*idea_keys, "new_stage")
    return (
        lookup_join(new_stages, old_stages, idea_keys, "inner")
        .groupBy("old_stage", "new_stage")
        .agg(count("*").alias("idea_count"))
    )
