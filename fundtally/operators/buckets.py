"""Hash bucketing for stored tables, so that lookup cost scales with the requested keys rather than table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 4096
# Maximum number of key hashes (eight bytes each) to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def compute_bucket_id(keys: Sequence[str]) -> Column:
    """Compute a row's bucket id from the hash of its ``keys``."""
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")


def bucket_and_sort(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the bucket column and sort by it for writing. Hot keys are split across partitions by ``sort_columns``."""
    return df.withColumn(BUCKET_COLUMN, compute_bucket_id(keys)).orderBy(
        BUCKET_COLUMN, *sort_columns
    )


def prune_buckets(
    bucketed_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``bucketed_df`` to rows whose ``keys``, including nulls, have the same hash as a row of ``keys_df``.

    The Parquet reader uses column statistics to skip the other buckets. Up to ``MAX_BROADCAST_KEYS``
    key hashes are broadcast, which avoids shuffling the table.
    """
    keys_df = keys_df.select(
        *(col(key).cast(bucketed_df.schema[key].dataType) for key in keys)
    ).distinct()
    keys_per_bucket = dict(keys_df.groupBy(compute_bucket_id(keys)).count().collect())
    pruned_df = bucketed_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, keys_per_bucket)) or 'NULL'})"
    ).drop(BUCKET_COLUMN)
    hashes = keys_df.select(xxhash64(*keys).alias("_wanted"))
    can_broadcast = sum(keys_per_bucket.values()) <= MAX_BROADCAST_KEYS
    return pruned_df.join(
        broadcast(hashes) if can_broadcast else hashes,
        xxhash64(*keys) == col("_wanted"),
        "left_semi",
    )
