"""Ordered window aggregates for groups that are too large for a single task.

A standard window sorts each group in one task. Here the rows are first range-partitioned by
``(keys, order)`` into slices of similar size, so a skewed group spans many tasks. Each slice is
windowed independently, and a small table of per-slice totals carries the running aggregates across
slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    struct,
    zeroifnull,
)

from fundtally.session import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate whose partial results over adjacent row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        """Aggregate ``value`` over the frame from the window's first row through ``last_row``."""
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def sum_before(value: Column | str) -> WindowAggregate:
    """Return the running sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    return WindowAggregate(
        value, F.sum, lambda carry, local: zeroifnull(carry) + zeroifnull(local), -1
    )


def max_before(value: Column | str) -> WindowAggregate:
    """Return the running maximum of ``value`` over the group's preceding rows, or null for the first row."""
    return WindowAggregate(value, F.max, greatest, -1)


def group_sum(value: Column | str) -> WindowAggregate:
    """Return the sum of ``value`` over the whole group."""
    return WindowAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``. Rows that tie on both should be pre-aggregated."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice id. Range boundaries are sampled, so materialise the result to keep them stable."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())
        )

    def add(self, sliced_df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate to a DataFrame returned by :meth:`slice`."""
        slice_window = Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(*self.order)
        local_df = sliced_df.withColumns(
            {
                name: agg.over(agg.value, slice_window)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: only a slice's first and last groups can cross a boundary, so there are
        # at most two rows per shuffle partition.
        carry_df = broadcast(self._carried(sliced_df, aggregates))
        joined_df = local_df.join(
            carry_df, struct(SLICE_COLUMN, *self.keys) == col("_stretch"), "left"
        )
        merged_columns = {
            name: agg.combine(col("_carried")[name], col(name))
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(merged_columns).drop("_stretch", "_carried")

    def _carried(
        self, sliced_df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        slice_groups = sliced_df.groupBy(SLICE_COLUMN, *self.keys)
        slice_totals = slice_groups.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        group_window = Window.partitionBy(*self.keys)
        carry_struct = struct(
            *(
                agg.over(name, group_window.orderBy(SLICE_COLUMN)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_df = slice_totals.select(
            struct(SLICE_COLUMN, *self.keys).alias("_stretch"),
            carry_struct.alias("_carried"),
            count("*").over(group_window).alias("slices"),
        )
        return carry_df.filter(col("slices") > 1).drop("slices")
