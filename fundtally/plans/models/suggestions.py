"""Suggest a challenge for reviewed proposals that have no match in the catalog.

The model is a rule-based classifier trained on the matched proposals. Each feature, such as a word
in the proposal's title, maps to the challenge it most often co-occurs with, and the rules matching
a proposal then vote. With one rule per feature, the cost scales with the number of titles rather
than with titles times challenges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    date_trunc,
    expm1,
    inline,
    lit,
    log1p,
    struct,
    transform,
    when,
)

from fundtally.functions.words import words
from fundtally.operators.challenges import get_catalog_titles
from fundtally.operators.joins import lookup_join
from fundtally.plans.models.evaluation import METRICS, MODEL, assign_fold
from fundtally.plans.reports.assignment import read_placements
from fundtally.session import materialize
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sources.tables import Source, read_table

TITLE_WORD = "title_word"
TITLE_WORD_IN_WEEK = "title_word_in_week"

FEATURE_KEYS = ("kind", "clue")

# Pseudo-count of incorrect predictions added to each rule, which lowers the confidence of rare features.
CONFIDENCE_SMOOTHING = 3


def suggest_challenge(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Suggest a challenge for each reviewed proposal that the catalog and challenge map do not resolve to a title.

    ``suggested_challenge`` is predicted from the proposal's title and the week of its first review. It has
    a ``confidence`` from 0 to 1, and is null if no title word was seen in training. ``typed_challenge``,
    the challenge its assessors entered most often, is included for comparison but is not a feature.
    One fold of the matched proposals is held out. ``metrics`` reports the holdout accuracy of the model
    and of two baselines: the typed challenge and the majority class.
    """
    reviewed = summarize_reviewed_proposals(
        read_table(spark, source, "assessments", "submitted_at")
    )
    proposals = materialize(
        reviewed.join(
            get_catalog_titles(read_placements(spark, source)), "proposal_id", "left"
        )
    )
    is_training = col("challenge").isNotNull() & (assign_fold("proposal_id") != 0)
    with OutputFolder(spark, output).new_version() as version:
        rules = version.write(MODEL, learn_rules(proposals.filter(is_training)))
        suggestions = materialize(apply_rules(proposals.filter(~is_training), rules))
        version.write(
            METRICS,
            _evaluate_suggestions(
                suggestions.dropna(subset="challenge"), proposals.filter(is_training)
            ),
        )
        return version.write(
            RESULT, suggestions.filter(col("challenge").isNull()).drop("challenge")
        )


def summarize_reviewed_proposals(assessments: DataFrame) -> DataFrame:
    """Return each proposal's most frequent title and challenge across its reviews, and the week of its first review."""
    # Count titles and challenges separately so that the typed challenge cannot affect which title is selected.
    grouping_sets = [["proposal_id", "idea_title"], ["proposal_id", "challenge"]]
    value_counts = (
        assessments.dropna(subset="proposal_id")
        .groupingSets(grouping_sets, "proposal_id", "idea_title", "challenge")
        .agg(count("*").alias("reviews"), F.min("submitted_at").alias("submitted_at"))
    )
    return value_counts.groupBy("proposal_id").agg(
        _argmax("idea_title", col("reviews")).alias("idea_title"),
        _argmax("challenge", col("reviews")).alias("typed_challenge"),
        date_trunc("week", F.min("submitted_at")).cast("date").alias("week"),
    )


def learn_rules(training: DataFrame) -> DataFrame:
    """Return the most frequent ``challenge`` and its smoothed ``confidence`` for each feature in ``training``."""
    counts = (
        training.select("challenge", inline(_extract_features()))
        .groupBy(*FEATURE_KEYS, "challenge")
        .count()
    )
    return counts.groupBy(*FEATURE_KEYS).agg(
        _argmax("challenge", col("count")).alias("challenge"),
        (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def apply_rules(proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_challenge`` and its ``confidence``: the probability that any of its rules is right (noisy-OR)."""
    candidates = (
        lookup_join(
            proposals.select("proposal_id", inline(_extract_features())),
            rules,
            FEATURE_KEYS,
            "inner",
        ).groupBy("proposal_id", "challenge")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(F.round(-expm1(F.sum(log1p(-col("confidence")))), 12).alias("confidence"))
    )
    top_candidates = candidates.groupBy("proposal_id").agg(
        _argmax("challenge", col("confidence")).alias("suggested_challenge"),
        F.max("confidence").alias("confidence"),
    )
    return proposals.drop("week").join(top_candidates, "proposal_id", "left")


def _extract_features() -> Column:
    def build_feature(kind: str, text: Column) -> Column:
        return when(text != "", struct(lit(kind).alias("kind"), text.alias("clue")))

    # Themes recur across funds, so a word identifies the theme and the week identifies the fund.
    title_words = coalesce(array_distinct(words("idea_title")), array())
    week = col("week").cast("string")
    return array_compact(
        concat(
            transform(title_words, lambda word: build_feature(TITLE_WORD, word)),
            transform(
                title_words,
                lambda word: build_feature(
                    TITLE_WORD_IN_WEEK, concat(word, lit(" "), week)
                ),
            ),
        )
    )


def _argmax(column: str, score: Column) -> Column:
    """Aggregate to the non-null value of ``column`` with the highest ``score``, breaking ties by smallest value."""
    return F.min(
        when(score.isNotNull() & col(column).isNotNull(), struct(-score, column))
    )[column]


def _evaluate_suggestions(holdout: DataFrame, training: DataFrame) -> DataFrame:
    majority_class = (
        training.groupBy("challenge")
        .count()
        .agg(_argmax("challenge", col("count")))
        .scalar()
    )

    def accuracy(prediction_col: str) -> Column:
        return avg(col(prediction_col).eqNullSafe(col("challenge")).cast("double"))

    return holdout.withColumn("commonest", majority_class).agg(
        count("*").alias("held_out_rows"),
        accuracy("suggested_challenge").alias("accuracy"),
        accuracy("typed_challenge").alias("typed_accuracy"),
        accuracy("commonest").alias("baseline_accuracy"),
    )
