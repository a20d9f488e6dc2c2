"""JSON file readers for the two ordered lookup tables and for service documents saved in one folder per request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    is_valid_utf8,
    lit,
    posexplode,
    raise_error,
    when,
)

from fundtally import files
from fundtally.errors import InputError
from fundtally.functions.json_text import json_elements
from fundtally.operators.pages import compute_crawl_progress
from fundtally.schemas import TABLES, TableSpec
from fundtally.sources.documents import (
    CAMPAIGN,
    GROUP,
    IDEAS,
    Endpoint,
    decode_campaigns,
    decode_groups,
    decode_ideas,
)


def read_lookup(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a file containing one JSON array as a row per element, with the array index as ``pos``.

    A single task splits the array, and the elements are then parsed in parallel. A very large lookup
    is better stored as a table with a ``pos`` column.
    """
    text_df = spark.read.text(files.escape_glob(path), wholetext=True)
    elements = text_df.select(
        posexplode(_parse_array_or_raise(_decode_content())).alias("pos", "element")
    ).repartition("pos")
    entry_schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in table.types.items()
        if name != "pos"
    )
    entries = elements.select(
        col("pos").cast("bigint"), from_json("element", entry_schema).alias("entry")
    )
    return entries.select("pos", "entry.*")


def read_campaign_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``campaign_id=<id>/*.json`` as the ``campaigns`` table."""
    body = col("body")
    validated_body = when(CAMPAIGN.accepts(body), body).otherwise(
        _raise_malformed_json("object")
    )
    return decode_campaigns(
        _read_bodies(spark, path, CAMPAIGN).withColumn("body", validated_body)
    )


def read_idea_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``campaign_id=<id>/page=<n>/*.json`` as the ``ideas`` table.

    Raises ``InputError`` if a crawl has a gap or lacks its last page. This is checked here because,
    once pages are exploded into rows, a missing page is indistinguishable from an empty one.
    """
    pages = _read_bodies(spark, path, IDEAS).select(
        *IDEAS.keys, _parse_array_or_raise(col("body")).alias("elements")
    )
    crawls = compute_crawl_progress(
        pages.select(*IDEAS.keys, array_size("elements").alias("size"))
    )
    if incomplete := crawls.filter(~col("complete")).first():
        raise InputError(
            f"Page {incomplete.last_page} of campaign {incomplete.campaign_id} is missing from {path}."
        )
    return decode_ideas(pages)


def read_group_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``group_id=<id>/*.json`` as the ``campaign_groups`` table."""
    body = col("body")
    validated_body = when(json_elements(body).isNotNull(), body).otherwise(
        _raise_malformed_json("array")
    )
    return decode_groups(
        _read_bodies(spark, path, GROUP).withColumn("body", validated_body)
    )


DOCUMENT_READERS = {
    "campaigns": read_campaign_documents,
    "ideas": read_idea_pages,
    "campaign_groups": read_group_documents,
}


def _read_bodies(spark: SparkSession, path: str, endpoint: Endpoint) -> DataFrame:
    key_types = TABLES["api_responses"].types
    text_df = spark.read.text(files.escape_glob(path), wholetext=True)
    return text_df.select(
        *(col(key).cast(key_types[key]) for key in endpoint.keys),
        _decode_content().alias("body"),
    )


def _decode_content() -> Column:
    """Return a file's text. Invalid UTF-8 fails the job, since distinct titles could decode to the same string."""
    encoding_error = raise_error(
        concat(col("_metadata.file_path"), lit(" is not saved as UTF-8."))
    )
    return when(is_valid_utf8("value"), col("value")).otherwise(encoding_error)


def _parse_array_or_raise(text: Column) -> Column:
    return coalesce(json_elements(text), _raise_malformed_json("array"))


def _raise_malformed_json(expected_type: str) -> Column:
    return raise_error(
        concat(
            col("_metadata.file_path"),
            lit(f" is not one well-formed JSON {expected_type}."),
        )
    )
