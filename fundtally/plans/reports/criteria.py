"""Average assessor ratings per challenge, overall and by criterion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fundtally.functions.ratings import (
    CRITERIA,
    fixed_point_mean,
    rating,
    review_score,
    rounded_mean,
    to_fixed_point,
)
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.sinks.outputs import EXPORT, RESULT, Output, OutputFolder, publish_table
from fundtally.sinks.sheets import write_sheets
from fundtally.sources.tables import Source, read_table

# Row labels for the exported sheet.
CRITERIA_LABELS = {
    "avg_overall": "AVG Overall Score",
    "avg_overall_raw": "AVG Overall Score (raw assessments)",
    "avg_impact": "AVG Impact",
    "avg_feasibility": "AVG Feasibility",
    "avg_auditability": "AVG Auditability",
}

PROPOSAL_KEYS = ("proposal_id", "idea_title", "challenge")


def criteria_score(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish average overall and per-criterion ratings for each challenge, excluding withdrawn proposals."""
    averages = average_criteria(
        read_table(spark, source, "assessments"),
        read_table(spark, source, "withdrawals"),
    )
    with OutputFolder(spark, output).new_version() as version:
        report = version.write(RESULT, averages)
        write_sheets(report, version.path(EXPORT), CRITERIA_LABELS)
    return report


def average_criteria(
    assessments: DataFrame, withdrawals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute five averages, rounded to two decimals, grouped by ``group_cols`` and challenge.

    ``avg_overall`` weights proposals equally: it averages their rounded mean scores, and so excludes
    reviews with a null proposal ID or title. ``avg_overall_raw`` and the per-criterion averages weight
    reviews equally. Reviews are pre-aggregated by proposal, so all five averages need only one scan
    and heavily reviewed proposals do not skew the join with withdrawals.
    """
    measures = {"overall_raw": review_score()} | {
        criterion: rating(criterion) for criterion in CRITERIA
    }
    proposal_totals = (
        assessments.dropna(subset="challenge")
        .groupBy(*group_cols, *PROPOSAL_KEYS)
        .agg(
            *(
                F.sum(to_fixed_point(value)).alias(f"{name}_units")
                for name, value in measures.items()
            ),
            *(count(value).alias(f"{name}_count") for name, value in measures.items()),
        )
    )
    has_id_and_title = col("proposal_id").isNotNull() & col("idea_title").isNotNull()
    final_rating = when(
        has_id_and_title,
        fixed_point_mean(col("overall_raw_units"), col("overall_raw_count")),
    )
    return (
        drop_withdrawn(proposal_totals, withdrawals, group_cols)
        .groupBy(*group_cols, "challenge")
        .agg(
            rounded_mean(final_rating).alias("avg_overall"),
            *(
                fixed_point_mean(F.sum(f"{name}_units"), F.sum(f"{name}_count")).alias(
                    f"avg_{name}"
                )
                for name in measures
            ),
        )
    )


def valid_assessments(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the scored reviews of non-withdrawn proposals for downstream analysis."""
    assessments = read_table(spark, source, "assessments", "assessor_id")
    return publish_table(
        score_non_withdrawn_reviews(
            assessments, read_table(spark, source, "withdrawals")
        ),
        output,
    )


def score_non_withdrawn_reviews(
    assessments: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Return reviews of non-withdrawn proposals with an unrounded ``score`` and NaN ratings converted to null."""
    return drop_withdrawn(assessments, withdrawals).select(
        *PROPOSAL_KEYS,
        "assessor_id",
        *(rating(criterion).alias(criterion) for criterion in CRITERIA),
        review_score().alias("score"),
    )


def proposal_mean_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the per-proposal means used to compute ``avg_overall`` in the criteria report."""
    return compute_proposal_ratings(
        read_table(spark, source, "assessments"),
        read_table(spark, source, "withdrawals"),
    )


def compute_proposal_ratings(
    assessments: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Compute the rounded mean score of non-withdrawn proposals, grouped by proposal ID, title and challenge."""
    ratings = (
        assessments.dropna(subset=PROPOSAL_KEYS)
        .withColumn("score", review_score())
        .groupBy(*PROPOSAL_KEYS)
        .agg(
            count("*").alias("reviews"),
            count("score").alias("scored_reviews"),
            rounded_mean(col("score")).alias("final_rating"),
        )
    )
    return drop_withdrawn(ratings, withdrawals)
