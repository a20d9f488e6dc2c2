"""Publish the standard reports as a single resumable batch."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fundtally.errors import JobError
from fundtally.plans.reports.assignment import assign_challenges
from fundtally.plans.reports.baseline import innovation_baseline
from fundtally.plans.reports.criteria import criteria_score
from fundtally.plans.reports.funded import (
    CHALLENGE_SETTING_TITLE,
    challenge_specific_funded,
    fund_stats_funded,
)
from fundtally.plans.reports.health import HEALTH_INPUTS, health_check
from fundtally.plans.reports.stages import fund_stats
from fundtally.plans.reports.top_proposals import proposals_score
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sources.tables import Source, read_table

MAX_CONCURRENT_REPORTS = 4


class Report(NamedTuple):
    """A report's job function, its input tables and the publication options it accepts."""

    job: Callable[..., DataFrame]
    inputs: Sequence[str]
    options: Sequence[str] = ()


REPORTS = {
    "innovation_baseline": Report(
        innovation_baseline, ("challenge_map", "campaigns", "ideas"), ["strict"]
    ),
    "health_check": Report(health_check, HEALTH_INPUTS, ["strict"]),
    "assign_challenges": Report(
        assign_challenges, ("entities", "proposal_catalog", "challenge_map")
    ),
    "criteria_score": Report(criteria_score, ("assessments", "withdrawals")),
    "proposals_score": Report(proposals_score, ("proposals", "withdrawals")),
    "challenge_specific_funded": Report(
        challenge_specific_funded, ("proposals", "voting_results")
    ),
    "fund_stats_funded": Report(
        fund_stats_funded, ("proposals", "voting_results"), ["setting_title"]
    ),
    "fund_stats": Report(fund_stats, ("campaign_groups",), ["strict"]),
}


def publish_all_reports(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    reports: Sequence[str] = tuple(REPORTS),
    setting_title: str = CHALLENGE_SETTING_TITLE,
    strict: bool = False,
) -> DataFrame:
    """Publish the named reports (all eight by default) and return the row count of each.

    All inputs are validated before anything is written. Each report is written to a subfolder named
    after it. An output folder holds a single publication: rerunning with the same folder skips
    completed reports and reruns the rest.
    """
    unknown_reports = sorted(set(reports) - set(REPORTS))
    if unknown_reports or not reports:
        raise JobError(
            f"Unknown reports: {unknown_reports}. Choose at least one of: {', '.join(REPORTS)}."
        )
    required_tables = sorted(
        {table for name in reports for table in REPORTS[name].inputs}
    )
    tables = {table: read_table(spark, source, table) for table in required_tables}
    output_folder = OutputFolder(spark, output)
    options = {"setting_title": setting_title, "strict": strict}

    def publish_report(name: str) -> DataFrame:
        report = REPORTS[name]
        folder = output_folder.subfolder(name)
        if latest_version := folder.latest():
            result = latest_version.read(RESULT)
        else:
            result = report.job(
                spark,
                tables,
                folder.path,
                **{option: options[option] for option in report.options},
            )
        return result.agg(lit(name).alias("report"), count("*").alias("row_count"))

    # Run reports concurrently so that straggler tasks in one report do not leave the cluster idle.
    with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish_report), name)
            for name in dict.fromkeys(reports)
        ]
    return reduce(DataFrame.union, (future.result() for future in futures))
