"""Lookups against the proposal catalog and the challenge map, both ordered lists with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from fundtally.operators.joins import first_per_key, lookup_join

MATCHED = "matched"
PROPOSAL_NOT_FOUND = "proposal_not_found"
CHALLENGE_NOT_FOUND = "challenge_not_found"

# The lookup result is nested in one struct column so its fields cannot collide with the caller's columns.
CHALLENGE_LOOKUP_COLUMN = "_placement"


def build_challenge_lookup(
    catalog: DataFrame, challenge_map: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build a lookup table with one row per catalogued proposal.

    :data:`CHALLENGE_LOOKUP_COLUMN` holds the ``category``, ``title`` and ``outcome``. The category
    comes from the proposal's first catalog entry and the title from the category's first map entry,
    with no fallback to later entries. Each ``group_keys`` group is resolved independently. Both
    lookups are resolved here so that the caller's rows need only one join.
    """
    categories = first_per_key(
        catalog, [*group_keys, "id"], ["pos"], ["category"]
    ).withColumnRenamed("id", "proposal_id")
    titles = first_per_key(
        challenge_map, [*group_keys, "id"], ["pos"], ["title"]
    ).withColumnRenamed("id", "category")
    resolved_df = lookup_join(
        categories,
        titles.withColumn("outcome", lit(MATCHED)),
        [*group_keys, "category"],
    )
    lookup_result = _make_lookup_struct(
        col("category"), col("title"), coalesce("outcome", lit(CHALLENGE_NOT_FOUND))
    )
    return resolved_df.select(
        *group_keys, "proposal_id", lookup_result.alias(CHALLENGE_LOOKUP_COLUMN)
    )


def get_catalog_titles(lookup_df: DataFrame) -> DataFrame:
    """Return the ``proposal_id`` and ``challenge`` of each lookup row that resolves to a title."""
    return lookup_df.select(
        "proposal_id", col(CHALLENGE_LOOKUP_COLUMN)["title"].alias("challenge")
    ).dropna()


def place(
    df: DataFrame, lookup_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add :data:`CHALLENGE_LOOKUP_COLUMN` to every row by looking up its ``proposal_id`` in ``lookup_df``."""
    not_found = _make_lookup_struct(lit(None), lit(None), lit(PROPOSAL_NOT_FOUND))
    return lookup_join(df, lookup_df, [*group_keys, "proposal_id"]).withColumn(
        CHALLENGE_LOOKUP_COLUMN, coalesce(CHALLENGE_LOOKUP_COLUMN, not_found)
    )


def resolved_challenge_title() -> Column:
    """Return the resolved challenge title, or an empty string if the lookup failed or the entry has no title."""
    return coalesce(col(CHALLENGE_LOOKUP_COLUMN)["title"], lit(""))


def find_unmatched_rows(resolved_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the rows whose lookup failed, with their ``category`` and the failure ``reason``."""
    lookup_result = col(CHALLENGE_LOOKUP_COLUMN)
    return resolved_df.filter(lookup_result["outcome"] != MATCHED).select(
        *id_columns,
        lookup_result["category"].alias("category"),
        lookup_result["outcome"].alias("reason")
    )


def first_entry_per_title(challenge_map: DataFrame, column: str) -> DataFrame:
    """Return one row per title, renamed to ``challenge``, with ``column`` taken from its first map entry."""
    return first_per_key(challenge_map, ["title"], ["pos"], [column]).withColumnRenamed(
        "title", "challenge"
    )


def join_fund_ids(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the fund's ``group_id`` to each row, dropping rows whose campaign has no fund."""
    funds = campaigns.filter(col("group_id").isNotNull()).select(
        "campaign_id", "group_id"
    )
    return lookup_join(df, funds, "campaign_id", "inner")


def _make_lookup_struct(category: Column, title: Column, outcome: Column) -> Column:
    return struct(
        category.alias("category"), title.alias("title"), outcome.alias("outcome")
    )
