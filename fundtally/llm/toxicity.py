"""Toxicity scoring for documents, applied after obfuscated words have been restored.

The score is a noisy-OR over word and word-prefix features (cues): each feature present independently
makes a document toxic with its own probability. An insult therefore has the same weight in a long
document as in a short one. Features and probabilities are learnt from labelled documents, in any language.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from fundtally.llm.arrays import GOLDEN_GAMMA, value_counts
from fundtally.llm.documents import select_texts
from fundtally.llm.restoration import MAX_BROADCAST_NGRAMS, Restorer
from fundtally.llm.words import WordSpans, read_prefix_bytes, letters
from fundtally.llm.workers import to_list_array
from fundtally.session import materialize, release

MAX_TRAINING_DOCS = 20_000
PREFIX_BYTE_LENGTHS = (4, 5, 6, 8)
# Feature selection thresholds: the minimum odds ratio for toxicity, and the G statistic for p < 0.01.
MIN_ODDS_RATIO, MIN_G = 4, 6.6
# Discount on each feature's expected toxic count, which prunes features that only co-occur with stronger ones.
LEAST_DISCOUNT, DISCOUNT_SHARE = 0.5, 0.004
# Dampens explaining away between features, so that insults which tend to co-occur are all learnt.
FEATURE_COMPETITION = 0.3
TRAINING_ITERATIONS = 200
TOXICITY_THRESHOLD = 0.5
FILTER_BITS = 16


@dataclass(frozen=True)
class CueModel:
    """Noisy-OR model: sorted feature hashes (``cues``), their probabilities (``chances``) and a ``leak`` term."""

    cues: np.ndarray
    chances: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        doc_freqs: np.ndarray,
        incidence: np.ndarray,
        num_toxic: int,
        num_docs: int,
    ) -> "CueModel":
        """Fit by expectation maximisation on ``num_docs`` documents, ``num_toxic`` of which are toxic.

        ``doc_freqs`` is each feature's document frequency. ``incidence`` has two rows: zero-based indices
        of toxic documents, and the indices into ``features`` of the features those documents contain.
        """
        (doc_idx, feature_idx), discount = (
            incidence,
            LEAST_DISCOUNT + DISCOUNT_SHARE * num_toxic,
        )
        probs = np.bincount(feature_idx, minlength=len(features)) / (doc_freqs + 1)
        leak = (num_toxic + 0.1) / (num_docs + 1)
        for _ in range(TRAINING_ITERATIONS):
            log_inactive = np.log1p(-FEATURE_COMPETITION * probs)[feature_idx]
            others_inactive = (1 - leak) * np.exp(
                np.bincount(doc_idx, log_inactive)[doc_idx] - log_inactive
            )
            expected_counts = probs * np.bincount(
                feature_idx,
                1 / (1 - others_inactive * (1 - probs[feature_idx])),
                len(features),
            )
            leak_count = (
                leak
                / cls(features, probs, leak)._combine(doc_idx, feature_idx, num_toxic)
            ).sum()
            probs = np.maximum(expected_counts - discount, 0) / doc_freqs
            leak = (leak_count + 0.1) / (num_docs + 1)
        return cls(features[probs > 0], probs[probs > 0], leak)

    def score(self, restored: pa.Array) -> np.ndarray:
        """Return the probability that each of the ``restored`` texts is toxic."""
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        matches = []
        prefilter[self.cues >> 64 - FILTER_BITS] = True
        for rows, features in extract_features(restored):
            candidates = np.flatnonzero(
                prefilter.take(
                    (features.view(np.uint64) >> 64 - FILTER_BITS).view(np.int64)
                )
            )
            feature_idx = self.cues.searchsorted(features[candidates])
            matches.append(
                (rows[candidates] << 32 | feature_idx)[
                    self.cues.take(feature_idx, mode="clip") == features[candidates]
                ]
            )
        pairs, _ = value_counts(np.concatenate(matches))
        return self._combine(pairs >> 32, pairs & 0xFFFFFFFF, len(restored))

    def _combine(
        self, doc_idx: np.ndarray, feature_idx: np.ndarray, num_docs: int
    ) -> np.ndarray:
        return 1 - (1 - self.leak) * np.exp(
            np.bincount(doc_idx, np.log1p(-self.chances)[feature_idx], num_docs)
        )


def extract_features(restored: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes for whole words, then for each prefix length, including duplicates."""
    words = WordSpans(restored, letters)
    yield words.rows, words.hashes().view(np.int64)
    lengths, rows = words.ends - words.starts, words.rows
    prefixes = read_prefix_bytes(words.content, words.starts, lengths, 8)[:, 0]
    for length in PREFIX_BYTE_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        lengths, rows, prefixes = (
            values.take(long_enough) for values in (lengths, rows, prefixes)
        )
        yield rows, ((prefixes & (1 << 8 * length) - 1) * GOLDEN_GAMMA).view(np.int64)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    with_text: bool = False,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return each document's ``doc_id``, a ``score`` from 0 to 1, and a ``toxic`` flag.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of ``docs``. Null labels are ignored,
    and conflicting labels resolve to toxic. Features are learnt from at most ``max_training_docs``
    labelled documents, sampled by id hash; the character model is trained on all texts.
    ``max_broadcast_ngrams`` limits how much of that model is broadcast rather than joined, without affecting scores.
    A score depends only on the text, which ``with_text`` adds as ``restored``. Prose is decoded only where
    it looks obfuscated; an unbroken run such as base64 is decoded in full, which is a thousand times slower.

    A text with no features, including an empty or null one, scores the leak probability: the rate of toxicity
    that features do not explain. Without labels nothing is toxic. For other edge cases see :mod:`fundtally.llm`.
    """
    texts = select_texts(docs)
    with closing(Restorer.train(texts, max_broadcast_ngrams)) as restorer:
        examples = _sample_training_examples(texts, labels, max_training_docs)
        model = docs.sparkSession.sparkContext.broadcast(
            _train_model(examples, restorer)
        )

        def score_batch(batch: pa.RecordBatch, restored: pa.Array) -> dict:
            return {
                "doc_id": batch["doc_id"],
                "score": model.value.score(restored),
                "restored": restored,
            }

        schema = "doc_id long, score double" + (
            ", restored string" if with_text else ""
        )
        scores = materialize(restorer.map_restored(texts, score_batch, schema))
    model.destroy()
    return scores.withColumn("toxic", col("score") >= TOXICITY_THRESHOLD)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sample = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return texts.join(broadcast(sample), "doc_id")


def _train_model(examples: DataFrame, restorer: Restorer) -> CueModel:
    def featurize_batch(batch: pa.RecordBatch, restored: pa.Array) -> dict:
        rows, features = map(np.concatenate, zip(*extract_features(restored)))
        order = np.argsort(rows, kind="stable")
        feature_lists = to_list_array(
            features[order], rows[order].searchsorted(np.arange(len(batch) + 1))
        )
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "cues": feature_lists,
        }

    featurized = restorer.map_restored(
        examples, featurize_batch, "doc_id long, toxic boolean, cues array<long>"
    )
    featurized = materialize(featurized.withColumn("cues", array_distinct("cues")))
    num_toxic, num_docs = featurized.agg(count_if("toxic"), F.count("*")).first()
    occurrences = featurized.select("doc_id", "toxic", explode("cues").alias("cue"))
    counts = occurrences.groupBy("cue").agg(
        count_if("toxic").alias("toxic"), F.count("*").alias("total")
    )
    selected_features = counts.filter(
        _g_statistic(num_toxic, num_docs) >= MIN_G
    ).select("cue", "total")
    toxic_occurrences = (
        occurrences.filter("toxic").join(broadcast(selected_features), "cue").toArrow()
    )
    toxic_occurrences = toxic_occurrences.sort_by(
        [("cue", "ascending"), ("doc_id", "ascending")]
    )
    release(featurized)
    features, first_idx, feature_idx = np.unique(
        toxic_occurrences["cue"].to_numpy(), return_index=True, return_inverse=True
    )
    _, doc_idx = np.unique(toxic_occurrences["doc_id"].to_numpy(), return_inverse=True)
    return CueModel.fit(
        features,
        toxic_occurrences["total"].to_numpy()[first_idx],
        np.stack([doc_idx, feature_idx]),
        num_toxic,
        num_docs,
    )


def _g_statistic(num_toxic: int, num_docs: int) -> Column:
    """Compute the G statistic from a feature's ``toxic`` and ``total`` counts; null if its odds ratio is too low."""

    def x_log_x(count: Column | int) -> Column:
        return zeroifnull(lit(count) * log(lit(count)))

    present = (col("toxic"), col("total") - col("toxic"))
    absent = (num_toxic - present[0], num_docs - num_toxic - present[1])
    marginals = (col("total"), num_docs - col("total"), num_toxic, num_docs - num_toxic)
    g = 2 * (
        sum(map(x_log_x, (*present, *absent, num_docs))) - sum(map(x_log_x, marginals))
    )
    return when(present[0] * absent[1] >= MIN_ODDS_RATIO * present[1] * absent[0], g)
