"""Data quality checks for the four input sheets: assessments, proposals, withdrawals and voting results."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from fundtally.functions.digests import sha256_digest
from fundtally.functions.ratings import CRITERIA, is_valid_rating, rating
from fundtally.functions.votes import has_valid_flags, is_approved, is_funded
from fundtally.operators.withdrawals import flag_withdrawn
from fundtally.sources.tables import Source, read_table


def input_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run a fixed set of data quality checks on the four sheets to assess whether they are fit for reporting."""
    counts = (
        count_failures(read_table(spark, source, name), name, checks)
        for name, checks in build_sheet_checks().items()
    )
    return reduce(DataFrame.union, counts)


def build_sheet_checks() -> dict[str, dict[str, Column]]:
    """Return each sheet's checks as conditions that are true for failing rows."""

    def build_rating_checks(*columns: str) -> dict[str, Column]:
        return {
            "null_id": col("proposal_id").isNull(),
            "null_challenge": col("challenge").isNull(),
            "missing_rating": reduce(
                or_, (rating(column).isNull() for column in columns)
            ),
            "off_scale": reduce(
                or_, (~is_valid_rating(rating(column)) for column in columns)
            ),
        }

    return {
        "assessments": build_rating_checks(*CRITERIA),
        "proposals": build_rating_checks("rating"),
        "withdrawals": {"null_id": col("proposal_id").isNull()},
        "voting_results": {
            "null_id": col("internal_id").isNull(),
            "unknown_flag": ~has_valid_flags(),
        },
    }


def count_failures(
    df: DataFrame, table_name: str, checks: dict[str, Column]
) -> DataFrame:
    """Count failures per check, and duplicates as ``repeated_row``, in a single scan. Notes are compared by hash."""
    hashed = (
        df.withColumn("note", sha256_digest("note")) if "note" in df.columns else df
    )
    grouped = hashed.groupBy(
        *(f"`{column.replace('`', '``')}`" for column in df.columns)
    )
    row_count = col("_copies")
    totals = grouped.agg(count("*").alias("_copies")).agg(
        F.sum(row_count).alias("rows_checked"),
        F.sum(row_count - 1).alias("repeated_row"),
        *(
            F.sum(when(condition, row_count)).alias(name)
            for name, condition in checks.items()
        ),
    )
    return (
        totals.fillna(0)
        .unpivot("rows_checked", None, "check_name", "rows_failed")
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "rows_checked",
            "rows_failed",
        )
    )


def vote_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """List the proposals with anomalous vote rows that distort the funding reports."""
    return find_vote_anomalies(
        read_table(spark, source, "voting_results"),
        read_table(spark, source, "withdrawals"),
    )


def find_vote_anomalies(votes: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return ids that are funded despite being withdrawn or unapproved, or have multiple rows, conflicting or not."""
    per_proposal = (
        votes.dropna(subset="internal_id")
        .groupBy(col("internal_id").alias("proposal_id"))
        .agg(
            count("*").alias("vote_rows"),
            count_if(is_funded()).alias("funded_rows"),
            bool_or(is_funded() & ~is_approved()).alias("funded_unapproved"),
            (~F.min("status").eqNullSafe(F.max("status"))).alias("conflicting"),
        )
    )
    flagged = flag_withdrawn(per_proposal, withdrawals).select(
        col("proposal_id").alias("internal_id"),
        "vote_rows",
        "funded_rows",
        (col("withdrawn") & (col("funded_rows") > 0)).alias("funded_withdrawn"),
        "funded_unapproved",
        "conflicting",
    )
    return flagged.filter(
        (col("vote_rows") > 1) | col("funded_withdrawn") | col("funded_unapproved")
    )
