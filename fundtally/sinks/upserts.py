"""Merge-on-read tables with one row per key, which support upserts without a full rewrite."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fundtally.operators.buckets import (
    BUCKET_COLUMN,
    compute_bucket_id,
    bucket_and_sort,
    prune_buckets,
)
from fundtally.operators.joins import last_per_key
from fundtally.session import cached
from fundtally.sinks.outputs import OutputFolder, Version

CHANGES_BETWEEN_COPIES = 15


class KeyedTable:
    """A table in an output folder, stored as a full snapshot plus the deltas of later versions.

    An upsert writes only its own rows, as ``<name>_changes``. The table is periodically compacted
    into a new snapshot, so readers have few deltas to merge. Rows are deduplicated by key, keeping
    the greatest by ``newest_by`` and breaking ties by the latest write. They are bucketed by the
    lookup keys ``found_by`` (all keys by default), so a batch reads only the buckets it touches.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        found_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.keys = keys
        self.newest_by = newest_by
        self.found_by = found_by or keys
        self._stored_schema = StructType(list(self.schema)).add(
            BUCKET_COLUMN, "integer"
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version. It is empty before the first upsert."""
        parts = self._parts()
        return self._combine(self._stack(parts), len(parts))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on the lookup keys. Other rows are pruned before any shuffle."""
        parts = self._parts()
        return (
            self._combine(
                prune_buckets(self._stack(parts), keys_df, self.found_by), len(parts)
            )
            if parts
            else self.read()
        )

    def upsert(self, version: Version, df: DataFrame) -> None:
        """Upsert ``df``, which must be unique by key, as part of ``version``."""
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        df = df.withColumn(BUCKET_COLUMN, compute_bucket_id(self.found_by))
        parts = self._parts()
        if len(parts) > CHANGES_BETWEEN_COPIES:
            snapshot_df = self._combine(self._stack([*parts, df]), len(parts) + 1)
            version.write(
                self.name, bucket_and_sort(snapshot_df, self.found_by, self.keys)
            )
        else:
            version.write(
                f"{self.name}_changes" if parts else self.name,
                df.sortWithinPartitions(BUCKET_COLUMN),
            )

    def add(
        self, version: Version, increments_df: DataFrame, **derived_columns: Column
    ) -> None:
        """Add the amounts in ``increments_df`` to the stored totals by key and recompute ``derived_columns``."""
        sums = [
            F.sum(column).alias(column)
            for column in increments_df.columns
            if column not in self.keys
        ]
        with cached(increments_df.groupBy(*self.keys).agg(*sums)) as amounts_df:
            stored_df = self.read_keys(amounts_df).select(*amounts_df.columns)
            self.upsert(
                version,
                amounts_df.union(stored_df)
                .groupBy(*self.keys)
                .agg(*sums)
                .withColumns(derived_columns),
            )

    def _parts(self) -> list[DataFrame]:
        parts = []
        for version in self.folder.versions():
            if version.has(self.name):
                return [version.read(self.name, self._stored_schema), *parts]
            if version.has(f"{self.name}_changes"):
                parts.insert(
                    0, version.read(f"{self.name}_changes", self._stored_schema)
                )
        return parts

    def _stack(self, parts: list[DataFrame]) -> DataFrame:
        parts = parts or [
            self.folder.spark.createDataFrame([], self._stored_schema).limit(0)
        ]
        return reduce(
            DataFrame.union,
            (part.withColumn("_part", lit(index)) for index, part in enumerate(parts)),
        )

    def _combine(self, unioned_df: DataFrame, num_parts: int) -> DataFrame:
        value_columns = [
            column for column in self.schema.names if column not in self.keys
        ]
        latest_df = (
            last_per_key(
                unioned_df, self.keys, [*self.newest_by, "_part"], value_columns
            )
            if num_parts > 1
            else unioned_df
        )
        return latest_df.select(*self.schema.names)
