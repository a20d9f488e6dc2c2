"""Predict a review's score from the text of its note."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fundtally.functions.ratings import MID_RATING, clamp_rating, review_score
from fundtally.functions.words import words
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

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**16
REGULARIZATION = 0.01
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def predict_rating_from_note(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Predict each review's score from its note alone, to impute missing ratings and detect inconsistent ones.

    The model is a ridge regression on term frequencies. The reviews of one fold of proposals are
    held out, and their error is published as ``metrics``.
    """
    assessments = read_table(
        spark, source, "assessments", "assessor_id", "note", "submitted_at"
    )
    reviews_with_notes = assessments.filter(
        col("proposal_id").isNotNull() & (col("note") != "")
    ).select(
        "proposal_id",
        "assessor_id",
        "submitted_at",
        review_score().alias("score"),
        (assign_fold("proposal_id") == 0).alias("held_out"),
        "note",
    )
    label = when(col("score").isNotNull(), clamp_rating(col("score")))
    dataset = materialize(vectorize_notes(reviews_with_notes)).withColumn(
        "label", label
    )
    estimator = LinearRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    predicted_score = clamp_rating(col("prediction"))
    with OutputFolder(spark, output).new_version() as version:
        estimates = fit_and_predict(
            estimator, dataset, version.path(MODEL), predicted_score, neutral=MID_RATING
        )
        columns = [
            *reviews_with_notes.drop("note").columns,
            col("estimate").alias("predicted_score"),
        ]
        predictions = version.write(RESULT, estimates.select(columns))
        version.write(
            METRICS,
            compute_holdout_errors(predictions, col("score"), col("predicted_score")),
        )
    return predictions


def vectorize_notes(reviews: DataFrame) -> DataFrame:
    """Replace ``note`` with ``features``: hashed term frequencies, L1-normalised to remove the effect of length."""
    hashing_tf = HashingTF(
        inputCol="note", outputCol="word_counts", numFeatures=NUM_HASH_FEATURES
    )
    normalizer = Normalizer(inputCol="word_counts", outputCol="features", p=1.0)
    return normalizer.transform(
        hashing_tf.transform(reviews.withColumn("note", words("note")))
    ).drop("note", "word_counts")
