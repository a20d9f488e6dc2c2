"""Helpers for splitting a DataFrame into batches that can be written sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def split_by_hash(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Hash-partition ``df`` into disjoint batches of similar size, keeping equal keys in the same batch."""
    if num_batches <= 1:
        return [df]
    return [
        df.filter(pmod(xxhash64(key), lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]
