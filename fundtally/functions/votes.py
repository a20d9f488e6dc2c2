"""Predicates on vote outcome flags. Matching is exact: ``funded`` and ``FUNDED `` do not match ``FUNDED``."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Flag values exactly as written by the voting system.
FUNDED = "FUNDED"
NOT_FUNDED = "NOT_FUNDED"
APPROVED = "YES"
NOT_APPROVED = "NO"


def is_funded() -> Column:
    """Return whether a vote row marks its proposal as funded. Never null."""
    return col("status").eqNullSafe(FUNDED)


def is_not_funded() -> Column:
    """Return whether a vote row explicitly marks its proposal as not funded. Never null."""
    return col("status").eqNullSafe(NOT_FUNDED)


def is_approved() -> Column:
    """Return whether a vote row meets the approval threshold, regardless of funding status. Never null."""
    return col("meets_approval_threshold").eqNullSafe(APPROVED)


def has_valid_flags() -> Column:
    """Return whether a vote row's status and approval flags both have valid values. Never null."""
    return (is_funded() | is_not_funded()) & (
        is_approved() | col("meets_approval_threshold").eqNullSafe(NOT_APPROVED)
    )
