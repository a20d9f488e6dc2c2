"""Workflow stage labels and helpers for a campaign's array of ``(label, idea_count)`` stage statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, try_element_at

# Stage labels exactly as returned by the campaign service.
ARCHIVE = "Archive"
ASSESS_QA = "Assess QA"
GOVERNANCE = "Governance phase"
INSIGHTS = "Insight sharing reserve"


def filter_stage_entries(statistics: Column, label: Column | str) -> Column:
    """Return the entries matching ``label`` in their original order, or an empty array for null input."""
    return coalesce(
        F.filter(statistics, lambda entry: entry["label"] == label), array()
    )


def get_stage_count(statistics: Column, label: str) -> Column:
    """Return the idea count of the last entry matching ``label``, or 0 if it is missing or null."""
    last_entry = try_element_at(filter_stage_entries(statistics, label), lit(-1))
    return coalesce(last_entry["idea_count"], lit(0))


def get_campaign_stage_counts(
    statistics: Column, active_stage: str
) -> dict[str, Column]:
    """Return a campaign's stage counts. ``ideas`` is active plus archived and excludes insights."""
    archived = get_stage_count(statistics, ARCHIVE)
    active = get_stage_count(statistics, active_stage)
    return {
        "insights": get_stage_count(statistics, INSIGHTS),
        "ideas": archived + active,
        "archived": archived,
        "proposals": active,
    }
