"""Spark jobs that report on community funds: reviews, scores, votes and participation."""

__version__ = "0.1.0"
