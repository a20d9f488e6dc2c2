"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import itertools
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fundtally.llm import queries
from fundtally.llm.deobfuscation import Counts, key_of, build_lattice
from fundtally.llm.restoration import Restorer
from fundtally.llm.toxicity import CueModel, extract_features, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
)
from tests.support import read_table_rows

INSULTS = ("idiot", "stupid", "worthless")
CORPUS = [
    f"{generate_text(n, 40)} {INSULTS[n % 3] if n < 45 else ''} {generate_text(-n, 10)}"
    for n in range(200)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return Restorer.train(
        create_documents_df(spark, [*CORPUS, "s t u p i d " * 500])
    ).common.value


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("You 1D10T!", "you idiot!"),
        ("so s t u p i d, kalo", "so stupid, kalo"),
        ("i.d.i.o.t", "idiot"),
        ("stuuuuupid", "stupid"),
        ("stuupid", "stupid"),
        ("sttuuppid woorthless", "stupid worthless"),
        ("stu pid", "stupid"),
        ("st up id, worth - less", "stupid, worthless"),
        ("s  t  u  p  i  d", "stupid"),
        ("s\tt\u00a0u\np i d", "stupid"),
        ("s. t. u. p. i. d", "stupid"),
        ("worthless.  stupid\tidiot", "worthless.  stupid\tidiot"),
        ("w0rthl3$$ w-o-r-t-h-l-e-sssss", "worthless worthless"),
        ("st*pid !diot", "stupid idiot"),
        ("Kalo 1337 2.5 mire$$$ tas!! 😀", "kalo 1337 2.5 mire$$$ tas!! 😀"),
        ("", ""),
    ],
)
def test_restores_only_obfuscated_words(model, disguised, restored):
    assert model.restore(pa.array(["ka", disguised, ""])).to_pylist() == [
        "ka",
        restored,
        "",
    ]


def test_does_not_merge_fragments_across_texts(model):
    texts = ["stu", "pid", *"idiot"]
    assert model.restore(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize(
    "stretch", ["1d10t", "k 4 l 0 m", "b3ll.l0", "r*n|7as", "vuuu_p0"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def compute_path_cost(path) -> float:
        return (
            sum(channel_cost for _, channel_cost in path)
            + model.step(" ", "".join(text for text, _ in path) + " ")[0]
        )

    best_path = min(itertools.product(*build_lattice(stretch)), key=compute_path_cost)
    assert (
        model.best_reading(stretch).split()
        == "".join(text for text, _ in best_path).split()
    )


def test_ngram_counts_do_not_collide_across_unicode_scripts(model):
    unseen_word = "".join(chr(ord(letter) + 0x5000) for letter in "stupid")
    assert model.step(" ", unseen_word)[0] > 2 * model.step(" ", "stupid")[0]


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_count_lookups_match_dict(size):
    rng = random.Random(size)
    keys = [0, 2**64 - 1, *range(1, 300), *(rng.getrandbits(64) for _ in range(9_699))]
    reference_counts = {key: rng.randint(1, 99) for key in keys[:size]}
    counts = Counts(
        np.array(list(reference_counts), np.uint64),
        np.array(list(reference_counts.values())),
    )
    expected = [reference_counts.get(key, 0) for key in keys]
    assert [counts[key] for key in keys] == expected
    assert (
        counts.take(np.array(keys, np.uint64).reshape(2, -1)).ravel().tolist()
        == expected
    )


def test_high_cardinality_ngram_counts_are_exact_and_broadcast_stays_small(spark):
    # Use random characters so that nearly every n-gram is unique.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 700_000)))
    restorer = Restorer.train(create_documents_df(spark, [text]))
    seen_ngrams = [text[start : start + 2 + start % 4] for start in range(300)]
    ngrams = [*seen_ngrams, *(ngram[::-1] for ngram in seen_ngrams)]
    keys = (
        np.array([key_of(ngram) for ngram in ngrams], np.uint64).view(np.int64).tolist()
    )
    counts = dict(restorer.counts.filter(f"key IN {tuple(keys)}").collect())
    assert [counts.get(key, 0) for key in keys] == [
        text.count(ngram) for ngram in ngrams
    ]
    assert (
        restorer.counts.count() > 2_500_000
        and len(restorer.common.value.common) < 20_000
    )


def test_restored_text_and_scores_are_independent_of_broadcast_limit(spark):
    rng = random.Random(6)
    noise = [""] * 12 + [" ", "  ", ".", "-", "***", "1", "3", "!", "$", "aa"]
    obfuscated_texts = [
        "".join(
            letter + rng.choice(noise) for letter in f"{generate_text(n, 12)} stupid"
        )
        for n in range(60)
    ]
    docs_df = create_documents_df(
        spark, [*CORPUS, *obfuscated_texts, "stu pid", "stuupid", None]
    )
    labels_df = create_labels_df(spark, [(n, int(n < 45)) for n in range(200)])
    baseline = index_by_key(score_toxicity(docs_df, labels_df, with_text=True))
    assert baseline[260].restored == baseline[261].restored == "stupid"
    for broadcast_limit in (300, 0):
        assert (
            index_by_key(
                score_toxicity(
                    docs_df,
                    labels_df,
                    with_text=True,
                    max_broadcast_ngrams=broadcast_limit,
                )
            )
            == baseline
        )


def test_decodes_very_long_token_with_low_peak_memory(model):
    assert model.restore(pa.array(["stup1d" * 170_000])).to_pylist() == [
        "stupid" * 170_000
    ]
    tracemalloc.start()
    model.best_reading("stup1d" * 6_000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1_000_000


def test_score_is_noisy_or_of_distinct_features():
    word_features, prefix_features, *_ = (
        features for _, features in extract_features(pa.array(["stupid"]))
    )
    features = np.concatenate(
        [word_features, prefix_features, next(extract_features(pa.array(["ka"])))[1]]
    )
    cue_model = CueModel(
        np.sort(features), np.array([0.9, 0.5, 0.1])[features.argsort()], leak=0.02
    )
    texts = [*CORPUS[:60], "", "stupid stupid", "stupor", "stu"]

    def compute_reference_score(text: str) -> float:
        probabilities = {r"\bstupid\b": 0.9, r"\bstup": 0.5, r"\bka\b": 0.1}
        return 1 - 0.98 * math.prod(
            1 - probability
            for pattern, probability in probabilities.items()
            if re.search(pattern, text)
        )

    assert cue_model.score(pa.array(texts)).tolist() == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_detects_obfuscated_insults_including_at_end_of_long_text(spark):
    unseen_texts = {
        1000: "ka 1d10t",
        1001: "S T U P I D",
        1002: f"{LONG_TEXT} w0rthlessss",
        1003: LONG_TEXT,
        1004: None,
    }
    label_rows = [
        *((n, int(n < 45)) for n in range(200)),
        (0, 0),
        (1003, None),
        (None, 1),
        (5000, 1),
    ]
    docs_df = create_documents_df(spark, dict(enumerate(CORPUS)) | unseen_texts)
    scores = index_by_key(
        score_toxicity(
            docs_df,
            create_labels_df(spark, label_rows),
            max_training_docs=150,
            with_text=True,
        )
    )
    assert {doc_id for doc_id, row in scores.items() if row.toxic} == {
        *range(45),
        1000,
        1001,
        1002,
    }
    assert scores[1000].restored == "ka idiot"


def test_learns_rare_insult_despite_thousands_of_stronger_features(spark):
    common_toxic_text = " ".join(
        map("".join, itertools.permutations("bcdfghjklmnpqrs", 3))
    )
    texts = [
        *[common_toxic_text] * 20,
        *["wazoq"] * 4,
        *(generate_text(n, 10) for n in range(100)),
    ]
    labels_df = create_labels_df(spark, [(n, int(n < 24)) for n in range(len(texts))])
    scores = index_by_key(
        score_toxicity(create_documents_df(spark, [*texts, "you wazoq"]), labels_df)
    )
    assert {doc_id for doc_id, row in scores.items() if row.toxic} >= {
        *range(20, 24),
        len(texts),
    }
    assert not any(scores[n].toxic for n in range(24, len(texts)))


def test_held_out_accuracy_without_label_leakage(spark, medium, monkeypatch):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium, "labels")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]

    def score_with_leakage_check(docs, labels):
        assert labels.filter(col("doc_id").isin(held_out_ids)).isEmpty()
        return score_toxicity(docs, labels)

    monkeypatch.setattr(queries, "score_toxicity", score_with_leakage_check)
    scores = index_by_key(queries.toxicity_scores(spark, medium))
    assert [doc_id for doc_id in true_labels if scores[doc_id].held_out] == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    assert sum(
        scores[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids
    ) >= 0.95 * len(held_out_ids)


def test_edge_case_rows_without_labels(spark, odd_docs):
    scores = index_by_key(score_toxicity(odd_docs, create_labels_df(spark, [])))
    assert {doc_id: row.toxic for doc_id, row in scores.items()} == dict.fromkeys(
        EDGE_CASE_TEXTS, False
    )


def test_empty_input(spark, no_docs):
    assert score_toxicity(no_docs, create_labels_df(spark, [(1, 1)])).collect() == []
