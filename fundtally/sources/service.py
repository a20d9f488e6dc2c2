"""Fetch documents from the campaign service, either live or by replaying its request log.

Connection errors are retried up to 15 times. Any response with an HTTP status is final.
"""

import json
import math
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, min_by, row_number, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally import files
from fundtally.errors import JobError, StrictModeError, raise_if_not_empty
from fundtally.functions.json_text import is_json_object, json_elements
from fundtally.operators.batches import split_by_hash
from fundtally.operators.joins import lookup_join
from fundtally.operators.pages import find_last_pages
from fundtally.session import make_unique_path, materialize
from fundtally.sources.documents import HTTP_OK, PAGE_SIZE, Endpoint

# Retry and concurrency limits for requests to the service.
RETRIES = 15
MAX_ATTEMPTS = 1 + RETRIES
MAX_IN_FLIGHT = 10

OK = "ok"
MALFORMED = "malformed"
REFUSED = "refused"
UNREACHABLE = "unreachable"

# response_id is null for services that do not assign response IDs.
RESPONSE_COLUMN_TYPES = {
    "attempts": "int",
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
}

# Takes a request path and returns the status and the body. Raises OSError if the connection is lost.
Fetch = Callable[[str], tuple[int, str | None]]


class Service(Protocol):
    """Interface shared by the live and recorded campaign services."""

    def respond(
        self, endpoint: Endpoint, requests: DataFrame, strict: bool = False
    ) -> Iterator[DataFrame]:
        """Yield the responses to ``requests`` in one or more waves (batches) of :func:`classify_responses` rows.

        Each row of ``requests`` holds the endpoint's keys. Pagination continues for as long as pages
        are full. In ``strict`` mode, requests after a failure may be skipped.
        """


def classify_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add an ``outcome`` to each response, and a ``size`` to valid responses whose body is an array."""
    body, status = col("body"), col("status")
    if endpoint.least_elements is None:
        size = lit(None).cast("int")
        well_formed = is_json_object(body)
    else:
        size = array_size(json_elements(body))
        well_formed = col("size") >= endpoint.least_elements
    outcome = (
        when(status.isNull(), UNREACHABLE)
        .when(status != HTTP_OK, REFUSED)
        .when(well_formed, OK)
    )
    classified = responses.withColumn("size", size).withColumn(
        "outcome", outcome.otherwise(MALFORMED)
    )
    size_if_ok = when(col("outcome") == OK, col("size"))
    return classified.select(
        *endpoint.keys, "outcome", *RESPONSE_COLUMN_TYPES, size_if_ok.alias("size")
    )


@dataclass(frozen=True)
class RecordedService:
    """Replays a request log: successive attempts at a request get its rows in ``response_id`` order.

    No external requests are made, so the replay is a join that runs at full parallelism.
    """

    log: DataFrame

    def known_keys(self, endpoint: Endpoint) -> DataFrame:
        """Return the distinct campaign or fund IDs that have logged attempts for ``endpoint``."""
        return (
            self.log.where(col("endpoint") == endpoint.name)
            .select(endpoint.keys[0])
            .dropna()
            .distinct()
        )

    def respond(
        self, endpoint: Endpoint, requests: DataFrame, strict: bool = False
    ) -> Iterator[DataFrame]:
        """Yield all responses in a single wave.

        Requests are treated as sent in key order. In ``strict`` mode, those after the first failure are skipped.
        """
        responses = self._first_answers(endpoint)
        if endpoint.paged:
            requests = _expand_pagination(
                requests, classify_responses(responses, endpoint)
            )
        if strict:
            requests = _take_until_first_failure(
                materialize(requests), classify_responses(responses, endpoint), endpoint
            )
        yield classify_responses(
            requests.join(responses, list(endpoint.keys), "left").fillna(
                {"attempts": MAX_ATTEMPTS}
            ),
            endpoint,
        )

    def _first_answers(self, endpoint: Endpoint) -> DataFrame:
        # Spark applies the attempt limit before the shuffle, so a frequently polled request does not cause skew.
        attempt_number = row_number().over(
            Window.partitionBy(*endpoint.keys).orderBy("response_id")
        )
        attempts = self.log.where(col("endpoint") == endpoint.name).withColumn(
            "attempts", attempt_number
        )
        return (
            attempts.where(
                (col("attempts") <= MAX_ATTEMPTS) & col("status").isNotNull()
            )
            .groupBy(*endpoint.keys)
            .agg(min_by(struct(*RESPONSE_COLUMN_TYPES), "attempts").alias("answer"))
            .select(*endpoint.keys, "answer.*")
        )


def _take_until_first_failure(
    requests: DataFrame, responses: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Return the ``requests`` up to and including the first, in key order, that has no valid response."""
    request_key = struct(*endpoint.keys)
    failed_requests = requests.join(
        responses.where(col("outcome") == OK), list(endpoint.keys), "left_anti"
    )
    first_failure = failed_requests.agg(F.min(request_key)).first()[0]
    if first_failure is None:
        return requests
    return requests.where(
        request_key
        <= struct(*(lit(first_failure[key]).alias(key) for key in endpoint.keys))
    )


def _expand_pagination(initial_requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every page a crawl requests: the ``initial_requests`` plus the page after each full page it reaches."""
    first_pages = initial_requests.select(
        "campaign_id", col("page").alias("first_page")
    )
    full_pages = materialize(responses.select("campaign_id", "page", "size")).where(
        col("size") == PAGE_SIZE
    )
    candidates = lookup_join(full_pages, first_pages, "campaign_id", "inner").where(
        col("page") >= col("first_page")
    )
    with_last_page = lookup_join(
        candidates,
        find_last_pages(candidates, col("first_page")),
        "campaign_id",
        "inner",
    )
    return initial_requests.union(
        with_last_page.where(col("page") < col("last_page")).select(
            "campaign_id", col("page") + 1
        )
    )


@dataclass(frozen=True)
class AbortSignal:
    """A marker file that a task creates when a request fails, to abort the other tasks.

    If tasks cannot access the shared file system from Python, each stops at its own first failure.
    """

    uri: str

    def pull(self) -> None:
        """Signal all tasks to stop sending requests."""
        with suppress(OSError, pa.ArrowException):
            file_system, path = FileSystem.from_uri(self.uri)
            file_system.open_output_stream(path).close()

    def is_pulled(self) -> bool:
        """Return whether any task has set the abort signal."""
        with suppress(OSError, pa.ArrowException):
            file_system, path = FileSystem.from_uri(self.uri)
            return file_system.get_file_info(path).is_file
        return False

    def stop_if_pulled(self) -> None:
        """Raise if the signal is set: requests were skipped, even if the failed response was lost with its task."""
        if self.is_pulled():
            raise StrictModeError(
                "A request failed, and the task that made it was lost."
            )


@dataclass(frozen=True)
class LiveService:
    """Calls ``fetch``, which must be picklable, from ``in_flight`` tasks that each make one request at a time.

    A wave covers about ``keys_per_wave`` campaigns or funds and up to ``pages_per_wave`` pages of
    each; longer crawls continue in later waves. Each wave is materialized before it is used, so
    losing an executor never changes a response that has already been consumed.
    """

    fetch: Fetch
    in_flight: int = MAX_IN_FLIGHT
    keys_per_wave: int = 5_000
    pages_per_wave: int = 200
    first_pause_seconds: float = 0.5
    longest_pause_seconds: float = 30.0

    def respond(
        self, endpoint: Endpoint, requests: DataFrame, strict: bool = False
    ) -> Iterator[DataFrame]:
        """Yield responses one wave at a time, fetching each wave only when the caller requests it."""
        spark = requests.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise JobError(
                "Turn spark.speculation off: duplicate tasks would exceed the limit on requests in flight."
            )
        requests = materialize(requests)
        abort_signal = (
            AbortSignal(files.to_arrow_uri(spark, make_unique_path(spark, "brake")))
            if strict
            else None
        )
        for wave in split_by_hash(
            requests, endpoint.keys[0], math.ceil(requests.count() / self.keys_per_wave)
        ):
            while True:
                responses = self._fetch_wave(endpoint, wave, abort_signal)
                yield classify_responses(responses, endpoint)
                if abort_signal:
                    raise_if_not_empty(
                        responses.where("failed").select(*endpoint.keys, "status"),
                        "failed requests",
                    )
                    abort_signal.stop_if_pulled()
                paused_crawls = responses.where("paused")
                if paused_crawls.isEmpty():
                    break
                wave = paused_crawls.withColumn("page", col("page") + 1)

    def _fetch_wave(
        self, endpoint: Endpoint, requests: DataFrame, abort_signal: AbortSignal | None
    ) -> DataFrame:
        partitioned = requests.select(*endpoint.keys).repartition(
            self.in_flight, endpoint.keys[0]
        )
        response_ddl = ", ".join(
            f"{column} {data_type}"
            for column, data_type in RESPONSE_COLUMN_TYPES.items()
        )
        schema = StructType(
            [
                *partitioned.schema,
                *StructType.fromDDL(f"{response_ddl}, failed boolean, paused boolean"),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            aborted = False
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                aborted = aborted or (
                    abort_signal is not None and abort_signal.is_pulled()
                )
                if not aborted:
                    responses = list(self._follow(endpoint, request, abort_signal))
                    aborted = abort_signal is not None and responses[-1]["failed"]
                    yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        return materialize(partitioned.mapInArrow(fetch_partition, schema))

    def _follow(
        self, endpoint: Endpoint, request: dict, abort_signal: AbortSignal | None
    ) -> Iterator[dict]:
        for pages_left in reversed(range(self.pages_per_wave)):
            response = self._request(endpoint.path_format % tuple(request.values())) | {
                "fetched_at": datetime.now(UTC)
            }
            document = _parse_valid_body(response, endpoint)
            has_next_page = endpoint.paged and len(document or ()) == PAGE_SIZE
            if abort_signal and document is None:
                abort_signal.pull()
            yield request | response | {
                "failed": document is None,
                "paused": has_next_page and pages_left == 0,
            }
            if not has_next_page or (abort_signal and abort_signal.is_pulled()):
                return
            request = request | {"page": request["page"] + 1}

    def _request(self, path: str) -> dict:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                status, body = self.fetch(path)
            except OSError:
                if attempt < MAX_ATTEMPTS:
                    time.sleep(
                        min(
                            self.first_pause_seconds * 2 ** (attempt - 1),
                            self.longest_pause_seconds,
                        )
                    )
            else:
                return {"attempts": attempt, "status": status, "body": body}
        return {"attempts": MAX_ATTEMPTS, "status": None, "body": None}


def _parse_valid_body(response: dict, endpoint: Endpoint) -> dict | list | None:
    """Return the parsed JSON body, or None if the request failed or the body is invalid for ``endpoint``."""
    try:
        document = (
            json.loads(response["body"] or "", parse_constant=int)
            if response["status"] == HTTP_OK
            else None
        )
    except ValueError:
        return None
    if endpoint.least_elements is None:
        return document if isinstance(document, dict) else None
    return (
        document
        if isinstance(document, list) and len(document) >= endpoint.least_elements
        else None
    )
