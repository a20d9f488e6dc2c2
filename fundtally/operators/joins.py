"""Skew-tolerant joins from DataFrames with hot keys to tables with one or a few rows per key.

Every table in this domain grows with the data, so none of these joins forces a broadcast. Spark
broadcasts a side that it finds to be small. Otherwise it shuffles, and adaptive query execution
(AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fundtally.session import get_shuffle_partitions

ROWS_PER_TILE = 500


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on shared ``keys``, using a plan eligible for AQE skew join optimisation.

    Spark only splits a skewed join if both sides come directly from a shuffle and no later stage
    relies on its partitioning. A null-safe comparison guarantees both, because it is planned on
    derived join keys that no adjacent aggregation shares. Null keys still do not match unless
    ``match_nulls`` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=keys)
        df = df.dropna(subset=keys) if how in ("inner", "left_semi") else df
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join, so neither side is broadcast regardless of size.

    Broadcasts go through the driver. Spark limits the size of each one, but not their total across a job's joins.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows for the same key.

    AQE detects skew from input size and cannot see a join's fan-out. Each key's rows are therefore
    salted into bands on both sides, and every pair of bands forms a tile that is shuffled
    independently. Both inputs are read twice.
    """
    sides = ("_left", "_right")
    tagged_keys = [
        df.select(*keys, lit(side).alias("_side"))
        for df, side in zip((left, right), sides)
    ]
    band_counts = [
        ceil(count_if(col("_side") == side) / rows_per_tile).alias(f"{side}_bands")
        for side in sides
    ]
    bands_per_key = (
        tagged_keys[0]
        .union(tagged_keys[1])
        .groupBy(*keys)
        .agg(*band_counts)
        .filter("_left_bands > 0 AND _right_bands > 0")
    )

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{this_side}_bands")).alias(this_side)
        other_salts = explode(sequence(lit(0), col(f"{other_side}_bands") - 1)).alias(
            other_side
        )
        salted_df = lookup_join(df, bands_per_key, keys, "inner").select(
            *df.columns, salt, other_salts
        )
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *sides
        )

    return (
        salt_and_replicate(left, *sides)
        .hint("merge")
        .join(salt_and_replicate(right, *reversed(sides)), [*keys, *sides])
        .drop(*sides)
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return ``value_columns`` from each key's first row by ``order``, aggregating map-side before the shuffle."""
    return _select_per_key(df, keys, order, value_columns, min_by)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return ``value_columns`` from each key's last row by ``order``, aggregating map-side before the shuffle."""
    return _select_per_key(df, keys, order, value_columns, max_by)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    agg_fn,
) -> DataFrame:
    # Structs prevent hash aggregation, so single columns are left unwrapped.
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    if len(value_columns) == 1:
        return df.groupBy(*keys).agg(
            agg_fn(value_columns[0], sort_key).alias(value_columns[0])
        )
    return (
        df.groupBy(*keys)
        .agg(agg_fn(struct(*value_columns), sort_key).alias("picked"))
        .select(*keys, "picked.*")
    )
