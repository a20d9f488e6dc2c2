"""Reconstruct a campaign's idea list from paginated results.

The list runs from page 0 through the first page whose size is not exactly ``PAGE_SIZE``. Missing
pages count as empty, and any pages past the end are stale data from an earlier, longer crawl.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fundtally.operators.joins import lookup_join
from fundtally.sources.documents import PAGE_SIZE


def compute_page_sizes(ideas: DataFrame) -> DataFrame:
    """Return the row count (``size``) of each page present in ``ideas``."""
    return ideas.groupBy("campaign_id", "page").agg(count("*").alias("size"))


def find_last_pages(pages: DataFrame, first_page: Column | int = 0) -> DataFrame:
    """Find each campaign's ``last_page`` from the ``size`` of its known pages.

    The list ends either on ``first_page`` or on the page after a full page. Selecting the lowest
    candidate that is not itself full needs only aggregations, so no task sorts all of a campaign's pages.
    """
    page = col("page")
    is_full = col("size").eqNullSafe(PAGE_SIZE) & (page >= first_page)
    candidates = array(
        _last_page_candidate(lit(first_page), full=False),
        when(is_full, _last_page_candidate(page, full=True)),
        when(is_full, _last_page_candidate(page + 1, full=False)),
    )
    return (
        pages.select("campaign_id", inline(candidates))
        .groupBy("campaign_id", "page")
        .agg(bool_or("full").alias("full"))
        .filter(~col("full"))
        .groupBy("campaign_id")
        .agg(F.min("page").alias("last_page"))
    )


def is_listed() -> Column:
    """Return whether a row's ``page`` is between 0 and its campaign's ``last_page``, inclusive."""
    return col("page").between(0, col("last_page"))


def filter_listed_ideas(ideas: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Filter ``ideas`` to the rows in their campaign's list, without deduplicating.

    If ``among``, a subset of ``ideas``, is given, only that subset is joined and filtered.
    """
    last_pages = find_last_pages(compute_page_sizes(ideas))
    return (
        lookup_join(among or ideas, last_pages, "campaign_id", "inner")
        .filter(is_listed())
        .drop("last_page")
    )


def compute_crawl_progress(pages: DataFrame) -> DataFrame:
    """Compute crawl progress from each page's ``size``, for every campaign with a fetched page.

    ``complete`` indicates whether ``last_page`` itself was fetched, ``idea_count`` sums the sizes
    of the listed pages, and ``later_pages`` counts the pages after ``last_page``.
    """
    page = col("page")
    last_page = col("last_page")
    return (
        lookup_join(pages, find_last_pages(pages), "campaign_id", "inner")
        .groupBy("campaign_id", "last_page")
        .agg(
            bool_or(page == last_page).alias("complete"),
            count_if(page > last_page).alias("later_pages"),
            F.sum(when(is_listed(), col("size")).otherwise(0)).alias("idea_count"),
        )
    )


def _last_page_candidate(page: Column, full: bool) -> Column:
    return struct(page.alias("page"), lit(full).alias("full"))
