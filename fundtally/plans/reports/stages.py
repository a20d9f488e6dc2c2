"""Stage counts for funds and campaigns. Each count comes from a single document, so no shuffle is needed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    concat,
    flatten,
    format_string,
    get,
    lit,
    when,
    zeroifnull,
)

from fundtally.errors import InputError, raise_if_not_empty
from fundtally.functions.stages import (
    ARCHIVE,
    ASSESS_QA,
    GOVERNANCE,
    INSIGHTS,
    get_stage_count,
    filter_stage_entries,
)
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder, Version
from fundtally.sinks.sheets import format_summary_lines
from fundtally.sources.tables import Source, read_table

# Labels for the exported summary lines.
FUND_LABELS = {
    "submissions": "Total submissions",
    "archived": "Total archived",
    "insights": "Total insights",
    "active": "Total active",
}

STAGE_COLUMNS = {
    "archived": ARCHIVE,
    "assess_qa": ASSESS_QA,
    "governance": GOVERNANCE,
    "insights": INSIGHTS,
}


def fund_stats(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    group_id: int | None = None,
    active_stage: str = ASSESS_QA,
    strict: bool = False,
) -> DataFrame:
    """Publish stage totals for the fund ``group_id``, or for all funds if it is omitted.

    Funds with an empty document are listed in ``failed_funds``. With ``strict``, they fail the job.
    """
    groups = read_table(spark, source, "campaign_groups").select("group_id", "response")
    if group_id is not None:
        groups = groups.filter(col("group_id") == group_id)
        if groups.isEmpty():
            raise InputError(f"The input 'campaign_groups' has no fund {group_id}.")
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(RESULT, aggregate_fund_stages(groups, active_stage))
        version.list_problems(
            "failed_funds",
            report.filter(col("submissions").isNull()).select("group_id"),
            strict,
        )
        export_fund_totals(version, report, headings=group_id is None)
    return report


def export_fund_totals(version: Version, report: DataFrame, headings: bool) -> None:
    """Write four summary lines per fund with non-null totals, preceded by the fund ID if ``headings`` is set."""
    heading = format_string("Fund %d\n", "group_id") if headings else lit("")
    lines = report.dropna(subset="submissions").select(
        concat(heading, format_summary_lines(FUND_LABELS))
    )
    lines.write.text(version.path(EXPORT))


def aggregate_fund_stages(
    groups: DataFrame, active_stage: str = ASSESS_QA
) -> DataFrame:
    """Replace each group's ``response`` array with four totals, which are null if the array is null or empty.

    Only the first element describes the fund. Unlike in the per-campaign metrics, counts for
    duplicate stage labels are summed.
    """
    entries = flatten(
        array_compact(get("response", 0)["campaigns"]["stage_statistics"])
    )

    def sum_stage_counts(label: str) -> Column:
        counts = filter_stage_entries(col("entries"), label)["idea_count"]
        total = aggregate(
            counts, lit(0).cast("bigint"), lambda acc, count: acc + zeroifnull(count)
        )
        return when(array_size("response") > 0, total)

    totals = groups.withColumn("entries", entries).withColumns(
        {
            "archived": sum_stage_counts(ARCHIVE),
            "insights": sum_stage_counts(INSIGHTS),
            "active": sum_stage_counts(active_stage),
        }
    )
    passthrough_cols = [column for column in groups.columns if column != "response"]
    return totals.withColumn("submissions", col("active") + col("archived")).select(
        *passthrough_cols, *FUND_LABELS
    )


def campaign_stage_counts(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Pivot each campaign's stage list into columns. With ``strict``, a missing stage fails the job."""
    counts = pivot_stage_counts(read_table(spark, source, "campaigns"))
    if strict:
        incomplete_campaigns = counts.filter(array_size("missing_labels") > 0).select(
            "campaign_id", "missing_labels"
        )
        raise_if_not_empty(incomplete_campaigns, "campaigns that lack a stage")
    return counts


def pivot_stage_counts(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's last listed count per stage, along with its missing and duplicate stage labels."""
    statistics = col("stage_statistics")

    def filter_labels_by_count(predicate: Callable[[Column], Column]) -> Column:
        labels = lit(list(STAGE_COLUMNS.values()))
        return F.filter(
            labels,
            lambda label: predicate(
                array_size(filter_stage_entries(statistics, label))
            ),
        )

    return campaigns.select(
        "campaign_id",
        *(
            get_stage_count(statistics, label).alias(column)
            for column, label in STAGE_COLUMNS.items()
        ),
        filter_labels_by_count(lambda count: count == 0).alias("missing_labels"),
        filter_labels_by_count(lambda count: count > 1).alias("repeated_labels"),
    )
