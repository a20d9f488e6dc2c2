"""Read service documents from the request log (``api_responses``), which has one row per attempt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    max_by,
    struct,
    when,
)

from fundtally.operators.joins import last_per_key
from fundtally.schemas import TABLES
from fundtally.sinks.outputs import OutputFolder, read_versions
from fundtally.sources.documents import ENDPOINTS, HTTP_OK, IDEAS, Endpoint, split_pages
from fundtally.sources.service import OK

# Ordering columns that determine the latest response to a request.
RECENCY_COLUMNS = ("fetched_at", "response_id")

# The table in which a download saves each wave: the request log columns plus the outcome of the request.
RESPONSES = "responses"
RESPONSES_SCHEMA = (
    f"{TABLES['api_responses'].schema}, outcome string, attempts int, size int"
)


def get_responses_folder(output: OutputFolder, endpoint: Endpoint) -> OutputFolder:
    """Return the subfolder of ``output`` in which a download saves its waves of responses from ``endpoint``."""
    return output.subfolder(f"{endpoint.name}_{RESPONSES}")


def read_saved_responses(spark: SparkSession, output: str) -> DataFrame | None:
    """Read all responses that downloads saved in ``output`` as a request log, or return None if there are none."""
    folders = [
        get_responses_folder(OutputFolder(spark, output), endpoint)
        for endpoint in ENDPOINTS
    ]
    versions = [version for folder in folders for version in folder.versions()]
    if not versions:
        return None
    responses = read_versions(spark, versions, RESPONSES, RESPONSES_SCHEMA)
    # Deduplicate only failures: a restarted replay saves them again, while successful requests are never repeated.
    is_ok = col("outcome") == OK
    return to_request_log(
        responses.filter(is_ok).union(responses.filter(~is_ok).distinct())
    )


def to_request_log(responses: DataFrame) -> DataFrame:
    """Project saved ``responses`` to the request log schema, dropping rows without an HTTP status."""
    return responses.dropna(subset="status").select(*TABLES["api_responses"].types)


def filter_successful_responses(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the HTTP 200 responses from ``endpoint`` without validating their keys or bodies."""
    successful = log.filter(
        (col("endpoint") == endpoint.name) & (col("status") == HTTP_OK)
    )
    return successful.select(*endpoint.keys, *RECENCY_COLUMNS, "body")


def find_invalid_responses(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the HTTP 200 responses from ``endpoint`` that should be quarantined, each with a ``reason``."""
    has_all_keys = array_size(array_compact(array(*endpoint.keys))) == len(
        endpoint.keys
    )
    reason = when(~endpoint.accepts(col("body")), "malformed_body").when(
        ~has_all_keys, "unknown_request"
    )
    return (
        filter_successful_responses(log, endpoint)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def get_valid_bodies(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the HTTP 200 responses from ``endpoint`` that have non-null keys and a well-formed body."""
    return (
        filter_successful_responses(log, endpoint)
        .dropna(subset=endpoint.keys)
        .filter(endpoint.accepts(col("body")))
    )


def get_latest_bodies(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Deduplicate the result of :func:`get_valid_bodies`, keeping the latest response for each request."""
    return last_per_key(
        get_valid_bodies(log, endpoint),
        endpoint.keys,
        RECENCY_COLUMNS,
        [*RECENCY_COLUMNS, "body"],
    )


def get_latest_pages(log: DataFrame) -> DataFrame:
    """Return the ``elements`` of the latest valid response for each idea page."""
    return _get_latest_valid(
        split_pages(filter_successful_responses(log, IDEAS)), "elements"
    )


def get_latest_page_sizes(log: DataFrame) -> DataFrame:
    """Return the ``size`` of the latest valid response for each idea page, without shuffling page bodies."""
    return _get_latest_valid(
        split_pages(filter_successful_responses(log, IDEAS)).withColumn(
            "size", array_size("elements")
        ),
        "size",
    )


def _get_latest_valid(pages: DataFrame, column: str) -> DataFrame:
    # Skip malformed responses inside the aggregate: filtering beforehand would parse each page again.
    recency = when(col(column).isNotNull(), struct(*RECENCY_COLUMNS))
    return (
        pages.groupBy(*IDEAS.keys).agg(max_by(column, recency).alias(column)).dropna()
    )
