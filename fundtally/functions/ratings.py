"""Column expressions for validating, averaging and rounding ratings."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

CRITERIA = ("impact", "feasibility", "auditability")
MIN_RATING = 1.0
MID_RATING = 3.0
MAX_RATING = 5.0

# At this scale, ratings with up to six decimal places, and their halves and thirds, are exact integers.
FIXED_POINT_SCALE = 6_000_000


def rating(name: str) -> Column:
    """Return the named rating column with NaN replaced by null, so that aggregates skip it."""
    return nanvl(col(name), lit(None).cast("double"))


def is_valid_rating(value: Column) -> Column:
    """Return whether a rating is between 1 and 5, inclusive."""
    return value.between(MIN_RATING, MAX_RATING)


def clamp_rating(value: Column) -> Column:
    """Clamp ``value`` to the valid rating range."""
    return least(greatest(value, lit(MIN_RATING)), lit(MAX_RATING))


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    total = reduce(add, (coalesce(value, lit(0.0)) for value in values))
    non_null_count = reduce(add, (value.isNotNull().cast("int") for value in values))
    return try_divide(total, non_null_count)


def review_score() -> Column:
    """Return a review's overall score: the mean of its non-null criterion ratings."""
    return row_mean(*map(rating, CRITERIA))


def round2(value: Column) -> Column:
    """Round to two decimal places as NumPy does: multiply by 100, round half to even, divide by 100."""
    return rint(value * 100) / 100


def to_fixed_point(value: Column) -> Column:
    """Convert a rating to a fixed-point integer, stored as a double.

    Integer addition in doubles is exact up to 2**53, so fixed-point sums do not depend on row order,
    and a mean on a rounding tie rounds the same way under any partitioning.
    """
    return rint(value * FIXED_POINT_SCALE)


def fixed_point_mean(scaled_sum: Column, count: Column) -> Column:
    """Return the two-decimal mean of ``count`` ratings from their fixed-point sum, or null if there are none."""
    return round2(try_divide(scaled_sum / FIXED_POINT_SCALE, count))


def rounded_mean(value: Column) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded to two decimal places."""
    return fixed_point_mean(F.sum(to_fixed_point(value)), F.count(value))


def top_percent_count(row_count: Column, percent: Column | int) -> Column:
    """Return the number of rows in the top ``percent`` of ``row_count`` rows, rounding half to even."""
    return rint(row_count * percent / 100).cast("bigint")


def split_by_magnitude(score: Column) -> dict[str, Column]:
    """Split a score by magnitude into ``modest`` and ``huge`` components, one of which is 0.

    Leave-one-out sums subtract a row's own score from the total. Summing the components separately
    keeps an outlier such as 1e18 from causing catastrophic cancellation.
    """
    is_outlier = F.abs(score) > 1e4
    return {
        "modest": when(~is_outlier, score).otherwise(0.0),
        "huge": when(is_outlier, score).otherwise(0.0),
    }
