"""Predict the funding probability of reviewed proposals from past voting results."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, log10, when, zeroifnull

from fundtally.functions.amounts import ask
from fundtally.functions.ratings import CRITERIA, MID_RATING, is_valid_rating, row_mean
from fundtally.operators.votes import get_funding_decisions
from fundtally.plans.models.evaluation import (
    METRICS,
    MODEL,
    fit_and_predict,
    assign_fold,
    compute_holdout_errors,
)
from fundtally.session import materialize
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sources.tables import Source, read_table

REGULARIZATION = 0.001
MAX_ITERATIONS = 50
TOLERANCE = 1e-5


def predict_funding(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Predict each reviewed proposal's funding probability by logistic regression on its reviews and requested amount.

    One fold of proposals is held out, and its error and area under the ROC curve are published as ``metrics``.
    """
    features = build_proposal_features(
        read_table(spark, source, "assessments"), read_table(spark, source, "ideas")
    )
    decisions = get_funding_decisions(read_table(spark, source, "voting_results"))
    proposals = materialize(
        features.join(decisions, "proposal_id", "left")
    ).withColumns(
        {
            "held_out": assign_fold("proposal_id") == 0,
            "label": col("funded").cast("double"),
        }
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    probability = vector_to_array(col("probability"))[1]
    with OutputFolder(spark, output).new_version() as version:
        estimates = fit_and_predict(
            estimator, proposals, version.path(MODEL), probability, neutral=0.5
        )
        columns = [
            "proposal_id",
            "funded",
            "held_out",
            col("estimate").alias("probability"),
        ]
        predictions = version.write(RESULT, estimates.select(columns))
        version.write(METRICS, _evaluate_predictions(predictions))
    return predictions


def build_proposal_features(assessments: DataFrame, ideas: DataFrame) -> DataFrame:
    """Build each reviewed proposal's ``features`` from its mean ratings, scored review count and requested amount."""
    valid_ratings = {
        name: when(is_valid_rating(col(name)), col(name)) for name in CRITERIA
    }
    review_stats = (
        assessments.dropna(subset="proposal_id")
        .groupBy("proposal_id")
        .agg(
            count(row_mean(*valid_ratings.values())).alias("scored"),
            *(
                (avg(rating) - MID_RATING).alias(name)
                for name, rating in valid_ratings.items()
            ),
        )
    )
    asks = ideas.groupBy(col("idea_id").alias("proposal_id")).agg(
        F.max(ask(col("custom_fields"))).alias("ask")
    )

    centred_mean = zeroifnull(row_mean(*map(col, CRITERIA)))
    uncertainty = 1 / (col("scored") + 1)
    log_ask = log10("ask")
    features = array(
        *map(zeroifnull, CRITERIA),
        centred_mean * centred_mean,
        uncertainty,
        centred_mean * uncertainty,
        zeroifnull(log_ask),
        log_ask.isNull().cast("double"),
    )
    return review_stats.join(asks, "proposal_id", "left").select(
        "proposal_id", array_to_vector(features).alias("features")
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    label = col("funded").cast("double")
    holdout = (
        predictions.filter("held_out")
        .select("probability", label.alias("label"))
        .dropna()
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(holdout)
    errors = compute_holdout_errors(predictions, label, col("probability"))
    return errors.withColumn("area_under_roc", when(col("held_out_rows") > 0, auc))
