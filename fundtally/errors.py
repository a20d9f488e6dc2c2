"""Exceptions that fail a job with an actionable error message."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class JobError(Exception):
    """Base class for errors raised explicitly by this library."""


class InputError(JobError):
    """Raised when an input is missing or lacks a required column."""


class StrictModeError(JobError):
    """Raised when a job run with ``strict=True`` finds a problem that it would otherwise only report."""


def raise_if_not_empty(violations: DataFrame, description: str) -> None:
    """Raise :class:`StrictModeError` with a few sample rows if ``violations`` is not empty."""
    examples = [row.asDict() for row in violations.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise StrictModeError(f"Found {description}, for example: {examples}")
