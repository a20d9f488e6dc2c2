"""Resumable downloads from the campaign service.

Each job calls the given ``service``, or replays the request log if none is provided. Responses are
saved in batches to the ``<endpoint>_responses`` subfolder, so a restart with the same output folder
sends only missing or failed requests. Each batch records its failures in ``failed_requests``. With
``strict``, the job stops sending requests after the first failure, saves its progress, and raises.

The output folder can be passed to other jobs as their ``api_responses`` input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fundtally.errors import raise_if_not_empty
from fundtally.functions.stages import ASSESS_QA, GOVERNANCE
from fundtally.operators.challenges import first_entry_per_title
from fundtally.operators.joins import lookup_join
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.plans.reports import baseline
from fundtally.plans.reports.health import HEALTH_INPUTS, health_check
from fundtally.plans.reports.stages import export_fund_totals, aggregate_fund_stages
from fundtally.session import materialize
from fundtally.sinks.outputs import RESULT, Output, OutputFolder, read_versions
from fundtally.sources import documents
from fundtally.sources.documents import CAMPAIGN, GROUP, IDEAS, PAGE_SIZE, Endpoint
from fundtally.sources.request_log import (
    RESPONSES,
    RESPONSES_SCHEMA,
    get_responses_folder,
    read_saved_responses,
)
from fundtally.sources.service import OK, RecordedService, Service
from fundtally.sources.tables import Source, read_table

FAILED_REQUESTS = "failed_requests"
COMPLETE = "complete"


def fetch_campaigns(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    service: Service | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch and save the document of every campaign in the challenge map."""
    campaign_ids = get_mapped_campaign_ids(read_table(spark, source, "challenge_map"))
    responses = download(
        service or _build_recorded_service(spark, source),
        CAMPAIGN,
        campaign_ids,
        OutputFolder(spark, output),
        strict,
    )
    return responses.select(
        "campaign_id", "outcome", "attempts", "response_id", "status", _body_if_ok()
    )


def fetch_campaign_ideas(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    service: Service | None = None,
    strict: bool = False,
) -> DataFrame:
    """Crawl and save each campaign's idea pages up to the first non-full page, and return each crawl's outcome.

    Campaign IDs come from the challenge map if ``service`` is given, and from the request log otherwise.
    """
    if service:
        campaign_ids = get_mapped_campaign_ids(
            read_table(spark, source, "challenge_map")
        )
    else:
        service = _build_recorded_service(spark, source)
        campaign_ids = service.known_keys(IDEAS)
    return summarize_crawls(
        download(service, IDEAS, campaign_ids, OutputFolder(spark, output), strict)
    )


def fetch_fund_stats(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    service: Service | None = None,
    group_id: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch and save group documents, then compute each fund's stage totals from the saved copy.

    If ``group_id`` is omitted, fund IDs come from the challenge map when ``service`` is given, and
    from the request log otherwise.
    """
    if group_id is not None:
        group_ids = spark.range(group_id, group_id + 1, numPartitions=1).toDF(
            "group_id"
        )
    elif service:
        group_ids = (
            read_table(spark, source, "challenge_map", "group_id")
            .select("group_id")
            .dropna()
            .distinct()
        )
    else:
        service = _build_recorded_service(spark, source)
        group_ids = service.known_keys(GROUP)
    folder = OutputFolder(spark, output)
    responses = download(
        service or _build_recorded_service(spark, source),
        GROUP,
        group_ids,
        folder,
        strict,
    )
    groups = documents.decode_groups(
        responses.select("group_id", "outcome", _body_if_ok())
    )
    with folder.new_version() as version:
        report = version.write(RESULT, aggregate_fund_stages(groups))
        export_fund_totals(version, report, headings=group_id is None)
    return report


def health_check_from_service(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    service: Service | None = None,
    active_stage: str = GOVERNANCE,
    strict: bool = False,
) -> DataFrame:
    """Fetch the campaign document of every reviewed, mapped challenge, then publish the health check."""
    tables = {
        name: read_table(spark, source, name)
        for name in HEALTH_INPUTS
        if name != "campaigns"
    }
    reviewed_proposals = (
        tables["assessments"].select("challenge", "proposal_id").distinct()
    )
    challenges = (
        drop_withdrawn(reviewed_proposals, tables["withdrawals"])
        .select("challenge")
        .distinct()
    )
    campaign_ids = get_mapped_campaign_ids(
        first_entry_per_title(tables["challenge_map"], "id").join(
            challenges, "challenge"
        )
    )
    folder = OutputFolder(spark, output)
    responses = download(
        service or _build_recorded_service(spark, source),
        CAMPAIGN,
        campaign_ids,
        folder,
        strict,
    )
    return health_check(
        spark,
        tables | {"campaigns": _decode_campaign_responses(responses)},
        folder.path,
        active_stage,
        strict,
    )


def innovation_baseline_from_service(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    service: Service | None = None,
    active_stage: str = ASSESS_QA,
    strict: bool = False,
) -> DataFrame:
    """Fetch the campaign document and ideas of every mapped challenge, then publish the innovation baseline.

    ``document_outcome`` and ``crawl_outcome`` record the request outcomes. Metrics that depend on a
    failed request are null, so that a partial crawl is never mistaken for a small challenge.
    """
    challenges = baseline.get_mapped_challenges(
        read_table(spark, source, "challenge_map")
    )
    campaign_ids = challenges.select("campaign_id").dropna().distinct()
    service = service or _build_recorded_service(spark, source)
    folder = OutputFolder(spark, output)
    campaign_responses = download(service, CAMPAIGN, campaign_ids, folder, strict)
    pages = download(service, IDEAS, campaign_ids, folder, strict)

    ideas = documents.decode_ideas(
        documents.split_pages(pages.select(*IDEAS.keys, _body_if_ok()))
    )
    outcomes = campaign_responses.select(
        "campaign_id", col("outcome").alias("document_outcome")
    ).join(
        summarize_crawls(pages).select(
            "campaign_id", col("outcome").alias("crawl_outcome")
        ),
        "campaign_id",
    )
    active_ideas = materialize(baseline.filter_active_ideas(ideas, active_stage))
    metrics = baseline.compute_baseline_metrics(
        challenges,
        _decode_campaign_responses(campaign_responses),
        active_ideas,
        active_stage,
    )
    metrics_if_complete = {
        name: when(col("crawl_outcome") == COMPLETE, col(name))
        for name in baseline.IDEA_METRICS
    }
    report = lookup_join(metrics, outcomes, "campaign_id").withColumns(
        metrics_if_complete
    )
    return baseline.publish_baseline(report, active_ideas, folder.path, strict)


def download(
    service: Service,
    endpoint: Endpoint,
    keys: DataFrame,
    output: OutputFolder,
    strict: bool,
) -> DataFrame:
    """Fetch the responses still missing from ``output`` for the campaign or fund IDs in ``keys``.

    Returns one row per request, read from the saved copy: successful responses from all runs and failures
    from this run. Responses without a ``response_id`` are assigned one higher than any already in ``output``.
    """
    spark = output.spark
    folder = get_responses_folder(output, endpoint)
    requests = keys.withColumn("page", lit(0)) if endpoint.paged else keys
    prior_successes = folder.read_appended(RESPONSES, RESPONSES_SCHEMA).filter(
        col("outcome") == OK
    )
    is_resuming = folder.latest() is not None
    if is_resuming:
        requests = (
            _find_resume_pages(requests, prior_successes)
            if endpoint.paged
            else requests.join(prior_successes, endpoint.keys[0], "left_anti")
        )
    batch_versions = []
    next_id = 0
    saved_responses = read_saved_responses(spark, output.path)
    for batch in service.respond(endpoint, requests, strict):
        if saved_responses:
            next_id = max(
                next_id,
                saved_responses.agg(zeroifnull(F.max("response_id") + 1)).first()[0],
            )
        with folder.new_version() as version:
            saved_responses = version.write(
                RESPONSES, _to_response_rows(batch, endpoint, next_id)
            )
            failures = version.write(
                FAILED_REQUESTS, get_failed_requests(saved_responses, endpoint)
            )
        batch_versions.append(version)
        if strict:
            raise_if_not_empty(failures, "failed requests")
    new_responses = read_versions(spark, batch_versions, RESPONSES, RESPONSES_SCHEMA)
    return (
        new_responses.unionByName(
            lookup_join(prior_successes, keys, endpoint.keys[0], "left_semi")
        )
        if is_resuming
        else new_responses
    )


def _to_response_rows(batch: DataFrame, endpoint: Endpoint, next_id: int) -> DataFrame:
    new_id = when(col("status").isNotNull(), monotonically_increasing_id() + next_id)
    responses = batch.withColumns(
        {"endpoint": lit(endpoint.name), "response_id": coalesce("response_id", new_id)}
    )
    return responses.to(StructType.fromDDL(RESPONSES_SCHEMA))


def _body_if_ok() -> Column:
    return when(col("outcome") == OK, col("body")).alias("body")


def get_mapped_campaign_ids(challenge_map: DataFrame) -> DataFrame:
    """Return the distinct non-null ``campaign_id`` values in the challenge map."""
    return challenge_map.select(col("id").alias("campaign_id")).dropna().distinct()


def get_failed_requests(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the ``path``, ``outcome``, ``status`` and ``attempts`` of each failed request."""
    failed = responses.filter(col("outcome") != OK)
    return failed.select(endpoint.path().alias("path"), "outcome", "status", "attempts")


def summarize_crawls(pages: DataFrame) -> DataFrame:
    """Return the crawl outcome, last page and idea count for each campaign."""
    last_outcome = max_by("outcome", "page")
    return pages.groupBy("campaign_id").agg(
        when(last_outcome == OK, COMPLETE).otherwise(last_outcome).alias("outcome"),
        F.max("page").alias("last_page"),
        zeroifnull(F.sum("size")).alias("idea_count"),
    )


def _find_resume_pages(first_pages: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """Return the next page of each unfinished crawl. Saved pages are contiguous because batches are saved in order."""
    progress = saved_pages.groupBy("campaign_id").agg(
        (F.max("page") + 1).alias("next_page"),
        bool_or(col("size") != PAGE_SIZE).alias("finished"),
    )
    unfinished = first_pages.join(progress, "campaign_id", "left").filter(
        ~col("finished").eqNullSafe(True)
    )
    return unfinished.select("campaign_id", coalesce("next_page", "page").alias("page"))


def _decode_campaign_responses(responses: DataFrame) -> DataFrame:
    return documents.decode_campaigns(
        responses.filter(col("outcome") == OK).select("campaign_id", "body")
    )


def _build_recorded_service(spark: SparkSession, source: Source) -> RecordedService:
    return RecordedService(read_table(spark, source, "api_responses"))
