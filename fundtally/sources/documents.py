"""The campaign service's three endpoints, and decoders that parse their JSON documents into typed columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    from_json,
    lit,
    posexplode_outer,
    transform,
)

from fundtally.functions.json_text import is_json_object, json_elements
from fundtally.schemas import STAGE_STATISTICS_TYPE, TABLES

PAGE_SIZE = 50
HTTP_OK = 200

# Schemas for the subset of fields read from each document, using the service's field names.
_STATISTICS_JSON_SCHEMA = "array<struct<label:string,ideaCount:bigint>>"
_CAMPAIGN_JSON_SCHEMA = (
    f"commentCount bigint, stageStatistics {_STATISTICS_JSON_SCHEMA}"
)
_GROUP_JSON_SCHEMA = (
    f"campaigns array<struct<id:bigint,stageStatistics:{_STATISTICS_JSON_SCHEMA}>>"
)
_IDEA_JSON_SCHEMA = (
    "id bigint, title string, stageLabel string, authorId bigint,"
    " contributors array<struct<id:bigint>>, customFieldsByKey string"
)


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint. ``keys`` are the columns substituted into ``path_format``, in order."""

    name: str
    keys: tuple[str, ...]
    path_format: str
    least_elements: int | None = None

    @property
    def paged(self) -> bool:
        """Whether the endpoint is paginated, so that a full page triggers a request for the next one."""
        return "page" in self.keys

    def path(self) -> Column:
        """Build the request path from a row's key columns."""
        return format_string(self.path_format, *self.keys)

    def accepts(self, body: Column) -> Column:
        """Check that ``body`` is a JSON object or, if ``least_elements`` is set, an array at least that long."""
        if self.least_elements is None:
            return is_json_object(body)
        return coalesce(
            array_size(json_elements(body)) >= self.least_elements, lit(False)
        )


# The service's endpoints.
CAMPAIGN = Endpoint("campaign", ("campaign_id",), "/v1/campaign/%d")
IDEAS = Endpoint(
    "ideas",
    ("campaign_id", "page"),
    f"/v1/campaigns/%d/ideas/%d/{PAGE_SIZE}",
    least_elements=0,
)
GROUP = Endpoint("group", ("group_id",), "/v1/campaigns/groups/%d", least_elements=1)
ENDPOINTS = (CAMPAIGN, IDEAS, GROUP)


def decode_campaigns(documents: DataFrame) -> DataFrame:
    """Parse the ``body`` of campaign documents into ``comment_count`` and ``stage_statistics``."""
    parsed = documents.withColumn("body", from_json("body", _CAMPAIGN_JSON_SCHEMA))
    return parsed.select(
        "*",
        col("body.commentCount").alias("comment_count"),
        col("body.stageStatistics")
        .cast(STAGE_STATISTICS_TYPE)
        .alias("stage_statistics"),
    ).drop("body")


def decode_groups(documents: DataFrame) -> DataFrame:
    """Parse the ``body`` of group documents into a nested ``response``. A malformed element does not affect others."""
    response = transform(
        json_elements(col("body")),
        lambda element: from_json(element, _GROUP_JSON_SCHEMA),
    )
    return documents.withColumn(
        "response", response.cast(TABLES["campaign_groups"].types["response"])
    ).drop("body")


def split_pages(pages: DataFrame) -> DataFrame:
    """Split the ``body`` of idea pages into ``elements``, which is null unless the body is a JSON array."""
    return pages.withColumn("elements", json_elements(col("body"))).drop("body")


def decode_ideas(pages: DataFrame) -> DataFrame:
    """Explode the ``elements`` of idea pages into one typed row per idea, with its position on the page as ``slot``."""
    passthrough_columns = [column for column in pages.columns if column != "elements"]
    # An inner explode would add a filter on the elements, and so parse each page twice more.
    exploded = pages.select(
        *passthrough_columns, posexplode_outer("elements").alias("slot", "element")
    )
    parsed = exploded.filter(col("slot").isNotNull()).withColumn(
        "idea", from_json("element", _IDEA_JSON_SCHEMA)
    )
    return parsed.select(
        *passthrough_columns,
        "slot",
        col("idea.id").alias("idea_id"),
        col("idea.title").alias("title"),
        col("idea.stageLabel").alias("stage_label"),
        col("idea.authorId").alias("author_id"),
        col("idea.contributors").alias("contributors"),
        col("idea.customFieldsByKey").alias("custom_fields"),
    )
