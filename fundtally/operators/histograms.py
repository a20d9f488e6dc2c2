"""Exact order statistics for ratings, computed from value counts instead of sorted rows.

Map-side aggregation reduces each group to its distinct values. Manually entered ratings have low
cardinality, but unrounded ones can be unique per row, so the counts are still sorted across range
partitions rather than in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc_nulls_last, floor, least, lit, when

from fundtally.functions.ratings import (
    fixed_point_mean,
    to_fixed_point,
    top_percent_count,
)
from fundtally.operators.windows import SlicedWindow, group_sum, sum_before


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | int = 1
) -> DataFrame:
    """Build the input for this module's aggregates: one row per group and distinct ``value``, including null.

    ``copies`` counts the rows with that value, ``above`` the rows with a higher value (null is lowest)
    and ``size`` all rows in the group. Each row is counted ``weight`` times.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(
        F.sum(lit(weight)).alias("copies")
    )
    desc_window = SlicedWindow(keys, [desc_nulls_last("value")])
    return desc_window.add(
        desc_window.slice(counts), above=sum_before("copies"), size=group_sum("copies")
    )


def count_in_top_percent(percent: Column | int) -> Column:
    """Count a value's occurrences in its group's top ``percent``; null if there are none or the value is null."""
    remaining_slots = top_percent_count(col("size"), percent) - col("above")
    return when(
        col("value").isNotNull() & (remaining_slots > 0),
        least("copies", remaining_slots),
    )


def top_mean(percent: Column | int) -> Column:
    """Aggregate function: return the mean rating of the group's top ``percent``, or null if it has no ratings."""
    top_count = count_in_top_percent(percent)
    return F.sum(top_count * col("value")) / F.sum(top_count)


def rounded_top_mean(percent: Column | int) -> Column:
    """Aggregate function: return :func:`top_mean` rounded to two decimal places."""
    top_count = count_in_top_percent(percent)
    return fixed_point_mean(
        F.sum(top_count * to_fixed_point(col("value"))), F.sum(top_count)
    )


def quantile(probability: float) -> Column:
    """Aggregate function: return the linearly interpolated quantile. The group must not contain nulls."""
    position = probability * (col("size") - 1)
    lower = _value_at_position(floor(position))
    upper = _value_at_position(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor(position))
    )


def _value_at_position(position: Column) -> Column:
    count_below = col("size") - col("above") - col("copies")
    return F.max(when(count_below <= position, col("value")))
