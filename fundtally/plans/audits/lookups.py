"""Referential integrity checks: ambiguous lookup keys, orphaned foreign keys and mislabeled reviews."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by

from fundtally.operators.challenges import get_catalog_titles
from fundtally.operators.joins import lookup_join
from fundtally.plans.reports.assignment import read_placements
from fundtally.sources.tables import Source, read_table

# Maps each referenced id column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "proposals.proposal_id": (
        "assessments.proposal_id",
        "withdrawals.proposal_id",
        "voting_results.internal_id",
    ),
    "challenge_map.id": ("proposal_catalog.category",),
    "campaigns.campaign_id": ("challenge_map.id",),
}


def lookup_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find challenge map and catalog keys whose lookup result depends on which duplicate entry is used."""
    challenge_map = read_table(spark, source, "challenge_map")
    return (
        find_conflicts(challenge_map, "title", "id")
        .union(find_conflicts(challenge_map, "id", "title"))
        .union(
            find_conflicts(
                read_table(spark, source, "proposal_catalog"), "id", "category"
            )
        )
    )


def find_conflicts(lookup_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys of an ordered lookup table that map to multiple values. Null counts as a distinct value."""
    per_value = (
        lookup_df.dropna(subset=key_col)
        .groupBy(key_col, value_col)
        .agg(
            count("*").alias("entries"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )
    return (
        per_value.groupBy(
            lit(f"{key_col}_to_{value_col}").alias("lookup_name"),
            col(key_col).alias("lookup_key"),
        )
        .agg(
            F.sum("entries").alias("entry_count"),
            count("*").alias("value_count"),
            min_by(value_col, "first_pos").cast("string").alias("first_match"),
            max_by(value_col, "last_pos").cast("string").alias("last_match"),
        )
        .filter(col("value_count") > 1)
        .withColumn("lookup_key", col("lookup_key").cast("string"))
    )


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the foreign keys between tables and count the rows that reference each missing id."""
    table_names = {
        column.partition(".")[0]
        for target, columns in FOREIGN_KEYS.items()
        for column in (target, *columns)
    }
    return find_orphaned_foreign_keys(
        {name: read_table(spark, source, name) for name in sorted(table_names)}
    )


def find_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find violations of :data:`FOREIGN_KEYS`. Ids are aggregated before the anti join, so each is looked up once."""

    def select_ids(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return tables[table].select(
            lit(qualified_column).alias("source_column"),
            col(column).alias("missing_id"),
        )

    def find_orphans(target: str) -> DataFrame:
        references = reduce(
            DataFrame.union, map(select_ids, FOREIGN_KEYS[target])
        ).dropna()
        reference_counts = references.groupBy("source_column", "missing_id").agg(
            count("*").alias("row_count")
        )
        return reference_counts.join(
            select_ids(target).select("missing_id").distinct(),
            "missing_id",
            "left_anti",
        )

    return reduce(DataFrame.union, map(find_orphans, FOREIGN_KEYS)).select(
        "source_column", "missing_id", "row_count"
    )


def challenge_label_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Count the reviews whose challenge label is missing or does not match the catalog."""
    return count_challenge_mismatches(
        read_table(spark, source, "assessments"), read_placements(spark, source)
    )


def count_challenge_mismatches(
    assessments: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return one row per mismatched pair of expected and entered challenge, for proposals with a catalog title."""
    actual = assessments.groupBy(
        "proposal_id", col("challenge").alias("typed_challenge")
    ).count()
    expected = get_catalog_titles(placements).withColumnRenamed(
        "challenge", "expected_challenge"
    )
    return (
        lookup_join(actual, expected, "proposal_id", "inner")
        .filter(~col("typed_challenge").eqNullSafe(col("expected_challenge")))
        .groupBy("expected_challenge", "typed_challenge")
        .agg(F.sum("count").alias("reviews"), count("*").alias("proposal_count"))
    )
