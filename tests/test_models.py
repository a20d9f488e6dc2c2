"""Tests for the models, covering held-out accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fundtally.functions.ratings import CRITERIA
from fundtally.operators import propagation
from fundtally.plans.models.assessor_bias import (
    bias_adjusted_ratings,
    predict_assessor_rating,
)
from fundtally.plans.models.evaluation import METRICS, MODEL
from fundtally.plans.models.funding import predict_funding
from fundtally.plans.models.notes import predict_rating_from_note
from fundtally.plans.models.segments import assessor_segments
from fundtally.plans.models.suggestions import suggest_challenge
from fundtally.sources.tables import read_table
from tests.support import assert_rows, day, get_latest_version, query_tables, table

REVIEW_KEY_COLUMNS = ["proposal_id", "assessor_id"]


def load_scored_reviews(data_dir) -> pd.DataFrame:
    reviews = pd.read_parquet(data_dir / "assessments.parquet").astype(
        dict.fromkeys(REVIEW_KEY_COLUMNS, "Int64")
    )
    return reviews.assign(score=reviews[list(CRITERIA)].mean(axis=1))


def verify_and_get_mse_ratio(
    spark, output_dir, predictions: pd.DataFrame, label_col: str, prediction_col: str
) -> float:
    """Verify the saved held-out MSEs and return the ratio of model MSE to training-mean baseline MSE."""
    labeled = predictions.dropna(subset=label_col).astype({label_col: float})
    held_out = labeled[labeled.held_out]
    model_mse = ((held_out[label_col] - held_out[prediction_col]) ** 2).mean()
    baseline_mse = (
        (held_out[label_col] - labeled[~labeled.held_out][label_col].mean()) ** 2
    ).mean()
    version = get_latest_version(spark, output_dir)
    assert version.has(MODEL)
    metrics_df = version.read(METRICS).select(
        "held_out_rows", "model_mse", "baseline_mse"
    )
    assert_rows(metrics_df, [(len(held_out), float(model_mse), float(baseline_mse))])
    return model_mse / baseline_mse


def replace_ratings(spark, data_dir, condition) -> dict:
    ratings = {name: when(condition, 1.0).otherwise(col(name)) for name in CRITERIA}
    return {
        "assessments": read_table(spark, data_dir, "assessments").withColumns(ratings)
    }


def test_bias_adjusted_ratings_match_pandas_reference(spark, dirty, monkeypatch):
    monkeypatch.setattr(propagation, "EDGES_PER_BUNDLE", 8)
    pairs = (
        load_scored_reviews(dirty)
        .groupby(REVIEW_KEY_COLUMNS)
        .score.mean()
        .dropna()
        .reset_index()
    )
    raw = rating = pairs.groupby("proposal_id").score.mean()
    for _ in range(10):
        residuals = (pairs.score - pairs.proposal_id.map(rating)).groupby(
            pairs.assessor_id
        )
        bias = residuals.sum() / (residuals.count() + 2)
        rating = (
            (pairs.score - pairs.assessor_id.map(bias))
            .groupby(pairs.proposal_id)
            .mean()
        )
    expected = zip(
        raw.index.tolist(),
        pairs.groupby("proposal_id").size().tolist(),
        raw.tolist(),
        rating.tolist(),
    )
    assert_rows(bias_adjusted_ratings(spark, dirty), expected)


def test_assessor_rating_model(spark, medium, tmp_path):
    result_df = predict_assessor_rating(spark, medium, tmp_path)
    predictions = result_df.toPandas()
    expected = load_scored_reviews(medium).groupby(REVIEW_KEY_COLUMNS).score.mean()
    np.testing.assert_allclose(
        predictions.set_index(REVIEW_KEY_COLUMNS).pair_score.sort_index(), expected
    )
    assert predictions.held_out.equals(
        predictions.proposal_id % 5 == predictions.assessor_id % 5
    )
    assert predictions.predicted_score.between(1, 5).all()
    assert (
        verify_and_get_mse_ratio(
            spark, tmp_path, predictions, "pair_score", "predicted_score"
        )
        ** 0.5
        < 0.75
    )

    modified_source = replace_ratings(
        spark, medium, expr("pmod(proposal_id - assessor_id, 5) = 0")
    )
    assert_rows(
        predict_assessor_rating(spark, modified_source).drop("pair_score"),
        result_df.drop("pair_score"),
    )


def test_unseen_assessors_and_proposals_fall_back_to_global_mean(spark):
    reviews_df = table(
        spark,
        "assessments",
        "proposal_id assessor_id impact",
        [(1, 2, 4.0), (-1, 4, 1.0), (7, 8, None)],
    )
    assert_rows(
        predict_assessor_rating(spark, {"assessments": reviews_df}),
        [(1, 2, 4.0, False, 4.0), (-1, 4, 1.0, True, 4.0), (7, 8, None, False, 4.0)],
    )


def test_note_model(spark, medium, tmp_path):
    result_df = predict_rating_from_note(spark, medium, tmp_path)
    predictions = result_df.toPandas()
    reviews = load_scored_reviews(medium).dropna(subset=["proposal_id", "note"])
    assert len(predictions) == (reviews.note != "").sum()
    assert predictions.held_out.equals(predictions.proposal_id % 5 == 0)
    assert predictions.predicted_score.between(1, 5).all()
    assert (
        verify_and_get_mse_ratio(
            spark, tmp_path, predictions, "score", "predicted_score"
        )
        ** 0.5
        < 0.75
    )

    modified_source = replace_ratings(spark, medium, col("proposal_id") % 5 == 0)
    assert_rows(
        predict_rating_from_note(spark, modified_source).drop("score"),
        result_df.drop("score"),
        tolerance=1e-6,
    )


def test_note_model_does_not_truncate_long_notes_and_scores_notes_without_tokens(spark):
    notes = [(1, 5.0, "superb"), (2, 1.0, "dreadful"), (3, 3.0, "plan")] * 5
    notes += [
        (5, None, "plan " * 9_000 + "superb " * 9_000),
        (10, None, "?!"),
        (15, None, "Superb."),
        (20, 2.0, ""),
    ]
    reviews_df = table(spark, "assessments", "proposal_id impact note", notes)
    predictions_df = predict_rating_from_note(spark, {"assessments": reviews_df})
    held_out_df = predictions_df.where("held_out").select(
        "proposal_id", "predicted_score"
    )
    assert_rows(held_out_df, [(5, 4.0), (10, 3.0), (15, 5.0)], tolerance=0.1)


def test_funding_model(spark, medium, tmp_path):
    result_df = predict_funding(spark, medium, tmp_path)
    labels_sql = """
        SELECT a.proposal_id, bool_or(status = 'FUNDED') FILTER (status IN ('FUNDED', 'NOT_FUNDED')),
               a.proposal_id % 5 = 0
        FROM assessments a LEFT JOIN voting_results ON internal_id = a.proposal_id
        WHERE a.proposal_id IS NOT NULL GROUP BY 1"""
    assert_rows(result_df.drop("probability"), query_tables(medium, labels_sql)[1])
    predictions = result_df.toPandas()
    assert predictions.probability.between(0, 1).all()
    assert (
        verify_and_get_mse_ratio(spark, tmp_path, predictions, "funded", "probability")
        < 0.92
    )
    assert (
        get_latest_version(spark, tmp_path).read(METRICS).first().area_under_roc > 0.7
    )

    source = {
        name: read_table(spark, medium, name)
        for name in ("assessments", "ideas", "voting_results")
    }
    source["voting_results"] = source["voting_results"].where("internal_id % 5 != 0")
    assert_rows(
        predict_funding(spark, source).drop("funded"),
        result_df.drop("funded"),
        tolerance=1e-6,
    )


def test_funding_model_with_single_class_or_no_labels(spark):
    reviews_df = table(
        spark, "assessments", "proposal_id impact", [(1, 2.0), (2, None), (5, 1e300)]
    )
    source = {"assessments": reviews_df, "ideas": table(spark, "ideas")}
    not_funded_df = table(
        spark, "voting_results", "internal_id status", [(1, "NOT_FUNDED")]
    )
    assert_rows(
        predict_funding(spark, source | {"voting_results": not_funded_df}).select(
            "probability"
        ),
        [(0.0,)] * 3,
    )
    with pytest.warns(UserWarning, match="no labelled rows"):
        fallback_df = predict_funding(
            spark, source | {"voting_results": table(spark, "voting_results")}
        )
    assert_rows(fallback_df.select("probability"), [(0.5,)] * 3)


def test_segments_are_compact_and_ordered_by_mean_score(spark, medium, tmp_path):
    segments = (
        assessor_segments(spark, medium, tmp_path).toPandas().sort_values("assessor_id")
    )
    scores = load_scored_reviews(medium).groupby("assessor_id").score
    points = segments[["mean_score", "score_sd"]].to_numpy()
    expected_features = pd.concat([scores.mean(), scores.std(ddof=0)], axis=1)
    np.testing.assert_allclose(
        points, expected_features[scores.count() >= 5], atol=1e-7
    )

    centroids = segments.groupby("segment")[["mean_score", "score_sd"]].mean()
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.mean_score.is_monotonic_increasing
    )
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == segments.segment).mean() >= 0.97
    assert (
        sq_distances[range(len(points)), segments.segment].sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    saved_df = (
        get_latest_version(spark, tmp_path)
        .read("centres")
        .select("segment", "mean_score", "score_sd", "assessors")
    )
    assert_rows(
        saved_df, centroids.assign(size=segments.groupby("segment").size()).itertuples()
    )


@pytest.mark.parametrize("reviews", [4, 5])
def test_segments_with_at_most_one_eligible_assessor(spark, reviews):
    source = {
        "assessments": table(
            spark, "assessments", "assessor_id impact", [(1, 2.0)] * reviews
        )
    }
    assert_rows(
        assessor_segments(spark, source), [(1, 5, 2.0, 0.0, 0)] if reviews == 5 else []
    )


def test_suggestions_cover_unmapped_proposals_and_beat_majority_class_baseline(
    spark, medium, tmp_path
):
    unmapped_sql = """
        SELECT DISTINCT proposal_id FROM assessments
        LEFT JOIN (SELECT id, first(category ORDER BY pos) AS category FROM proposal_catalog GROUP BY id) c
            ON c.id = proposal_id
        LEFT JOIN (SELECT id, first(title ORDER BY pos) AS title FROM challenge_map GROUP BY id) m ON m.id = category
        WHERE proposal_id IS NOT NULL AND title IS NULL"""
    suggestions_df = suggest_challenge(spark, medium, tmp_path)
    assert_rows(
        suggestions_df.select("proposal_id"), query_tables(medium, unmapped_sql)[1]
    )
    metrics = get_latest_version(spark, tmp_path).read(METRICS).first()
    assert metrics.typed_accuracy > 0.85
    assert metrics.accuracy > 3 * metrics.baseline_accuracy

    source = {
        name: read_table(spark, medium, name)
        for name in ("assessments", "proposal_catalog", "challenge_map")
    }
    source["assessments"] = source["assessments"].withColumn(
        "challenge", (F.hash("note") % 3).cast("string")
    )
    assert_rows(
        suggest_challenge(spark, source).drop("typed_challenge"),
        suggestions_df.drop("typed_challenge"),
    )


def test_suggestions_infer_theme_from_title_and_fund_from_submission_week(spark):
    themes = [
        ("well", "Spring Water", 1),
        ("seed", "Spring Farming", 1),
        ("well", "Autumn Water", 250),
    ]
    labeled = [
        (100 * n + i, n, word, days)
        for n, (word, _, days) in enumerate(themes)
        for i in range(20)
    ]
    reviews = [
        (proposal_id, f"A {word} for all", day(days))
        for proposal_id, _, word, days in labeled
    ]
    reviews += [
        (-1, "New WELL", day(250)),
        (-2, "seed bank", None),
        (-3, None, None),
        (None, "well", None),
    ]
    catalog = [(proposal_id, proposal_id, n) for proposal_id, n, *_ in labeled]
    titles = [(n, n, title) for n, (_, title, _) in enumerate(themes)]
    source = {
        "assessments": table(
            spark, "assessments", "proposal_id idea_title submitted_at", reviews
        ),
        "proposal_catalog": table(
            spark, "proposal_catalog", "pos id category", catalog
        ),
        "challenge_map": table(spark, "challenge_map", "pos id title", titles),
    }
    suggestions_df = suggest_challenge(spark, source).select(
        "proposal_id", "suggested_challenge"
    )
    assert_rows(
        suggestions_df, [(-1, "Autumn Water"), (-2, "Spring Farming"), (-3, None)]
    )
