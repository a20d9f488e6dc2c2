"""Helpers for model training and holdout evaluation."""

import warnings

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, sqrt, var_pop, when

NUM_FOLDS = 5

MODEL = "model"
METRICS = "metrics"


def assign_fold(id_col: str) -> Column:
    """Return the fold for an id. Splitting by id keeps duplicate rows from leaking across the split."""
    return pmod(col(id_col), lit(NUM_FOLDS))


def fit_and_predict(
    estimator: Estimator, df: DataFrame, path: str, prediction: Column, neutral: float
) -> DataFrame:
    """Fit on rows that have a ``label`` and are not ``held_out``, save the model, and predict with the saved copy.

    Adds ``estimate`` to every row: the ``prediction`` expression evaluated on the model's output,
    or the ``neutral`` fallback value if the training set is empty.
    """
    training = df.filter(~col("held_out")).dropna(subset="label")
    if training.isEmpty():
        warnings.warn(
            f"There are no labelled rows to learn from, so every prediction is {neutral}.",
            stacklevel=2,
        )
        return df.withColumn("estimate", lit(neutral))
    model = estimator.fit(training)
    model.save(path)
    return type(model).load(path).transform(df).withColumn("estimate", prediction)


def compute_holdout_errors(
    predictions: DataFrame, actual: Column, predicted: Column
) -> DataFrame:
    """Return one row with the holdout MSE and RMSE of the model and of a baseline that predicts the training mean."""
    holdout_actual = when(col("held_out"), actual)
    training_mean = avg(when(~col("held_out"), actual))
    mse = predictions.agg(
        count(holdout_actual).alias("held_out_rows"),
        avg(F.pow(holdout_actual - predicted, 2)).alias("model_mse"),
        (var_pop(holdout_actual) + F.pow(avg(holdout_actual) - training_mean, 2)).alias(
            "baseline_mse"
        ),
    )
    return mse.withColumns(
        {"model_rmse": sqrt("model_mse"), "baseline_rmse": sqrt("baseline_mse")}
    )
