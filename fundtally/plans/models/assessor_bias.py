"""Estimate proposal ratings corrected for assessor bias.

A score is modelled as the proposal's rating plus the assessor's bias. The two are fitted by
alternating least squares, each as the mean residual given the other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, zeroifnull

from fundtally.functions.ratings import MID_RATING, clamp_rating
from fundtally.operators.joins import lookup_join
from fundtally.operators.propagation import bundled
from fundtally.operators.reviews import PAIR_KEYS, compute_pair_scores
from fundtally.plans.models.evaluation import (
    METRICS,
    MODEL,
    assign_fold,
    compute_holdout_errors,
)
from fundtally.session import materialize, replace_materialized
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sources.tables import Source, read_table

# Shrinks each bias towards zero, as if the assessor had also given this many unbiased scores.
BIAS_PRIOR_WEIGHT = 2

ADJUSTMENT_ITERATIONS = 10
PREDICTION_ITERATIONS = 2
CHECKPOINT_INTERVAL = 2


def bias_adjusted_ratings(
    spark: SparkSession, source: Source, iterations: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Estimate the rating each proposal would have received from assessors of average strictness."""
    return adjust_ratings(
        compute_pair_scores(
            read_table(spark, source, "assessments", "assessor_id")
        ).dropna(),
        iterations,
    )


def adjust_ratings(
    pair_scores: DataFrame, iterations: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Return each proposal's raw mean score and its fitted rating, which may fall outside the rating scale."""
    pair_scores = materialize(pair_scores)
    raw = pair_scores.groupBy("proposal_id").agg(
        count("*").alias("assessor_count"), avg("score").alias("raw_rating")
    )
    ratings, _ = fit_ratings_and_biases(pair_scores, iterations)
    return raw.join(
        ratings.withColumnRenamed("rating", "adjusted_rating"), "proposal_id"
    )


def fit_ratings_and_biases(
    pair_scores: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit each proposal's ``rating`` and each assessor's ``bias``, with biases initialised to zero."""
    residual = col("score") - col("value")
    proposal_edges = pair_scores.select("proposal_id", "assessor_id", "score").toDF(
        "node", "neighbour", "score"
    )
    assessor_edges = pair_scores.select("assessor_id", "proposal_id", "score").toDF(
        "node", "neighbour", "score"
    )

    def average_messages(messages: DataFrame, prior_weight: int) -> DataFrame:
        return messages.select(
            "node",
            "degree",
            (col("total") / (col("degree") + prior_weight)).alias("value"),
        )

    with bundled(proposal_edges) as proposals, bundled(assessor_edges) as assessors:
        biases, checkpoint = assessors.degrees().withColumn("value", lit(0.0)), None
        for remaining in reversed(range(iterations)):
            ratings = average_messages(assessors.send(biases, residual), 0)
            biases = average_messages(
                proposals.send(ratings, residual), BIAS_PRIOR_WEIGHT
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                biases = checkpoint = (
                    replace_materialized(checkpoint, biases)
                    if checkpoint
                    else materialize(biases)
                )
        ratings = materialize(average_messages(assessors.send(biases, residual), 0))
    return ratings.drop("degree").toDF("proposal_id", "rating"), biases.drop(
        "degree"
    ).toDF("assessor_id", "bias")


def predict_assessor_rating(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Predict each assessor's score for each proposal they reviewed, including those they left unrated.

    Pairs whose two ids fall into the same fold are held out, and their error is published as ``metrics``.
    """
    scores = compute_pair_scores(
        read_table(spark, source, "assessments", "assessor_id")
    )
    pairs = materialize(scores).withColumn(
        "held_out", assign_fold("proposal_id") == assign_fold("assessor_id")
    )
    ratings, biases = fit_ratings_and_biases(
        pairs.filter(~col("held_out")).dropna(), PREDICTION_ITERATIONS
    )
    with OutputFolder(spark, output).new_version() as version:
        saved_model = version.write(f"{MODEL}/ratings", ratings), version.write(
            f"{MODEL}/biases", biases
        )
        predictions = version.write(
            RESULT,
            predict_scores(
                pairs.withColumnRenamed("score", "pair_score"), *saved_model
            ),
        )
        version.write(
            METRICS,
            compute_holdout_errors(
                predictions, col("pair_score"), col("predicted_score")
            ),
        )
    return predictions


def predict_scores(
    pairs: DataFrame, ratings: DataFrame, biases: DataFrame
) -> DataFrame:
    """Add ``predicted_score``. Unseen proposals default to the mean rating, and unseen assessors to zero bias."""
    mean_rating = ratings.agg(coalesce(avg("rating"), lit(MID_RATING))).scalar()
    predicted = clamp_rating(coalesce("rating", mean_rating) + zeroifnull("bias"))
    joined = lookup_join(
        lookup_join(pairs, ratings, PAIR_KEYS[0]), biases, PAIR_KEYS[1]
    )
    return joined.withColumn("predicted_score", predicted).drop("rating", "bias")
