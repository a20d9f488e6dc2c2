import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from fundtally.llm import exact_dedup
from fundtally.llm.exact_dedup import Snapshot, find_exact_duplicates, deduplicate_batch
from fundtally.llm.fuse_filter import FuseFilter
from fundtally.llm.queries import exact_copies
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_matches_sql, assert_rows


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_digest[hashlib.sha256(text.encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 7, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.arange(count, dtype=np.int64)
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(-np.arange(1, 200_000)).sum() < 20
    assert count < 100_000 or 8 * fuse_filter.slots.nbytes < 19 * count


def test_sample_matches_brute_force(spark, medium, sample_texts):
    result_df = exact_copies(spark, medium)
    assert_rows(result_df, brute_force_dedup(sample_texts))
    assert_matches_sql(result_df, exact_copies, medium)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEY_DIGITS", 1)
    texts = dict(
        enumerate(
            [
                "a",
                "A",
                "a ",
                "é",
                "é",
                *(f"text {n % 130}" for n in range(200)),
                *["hot"] * 90,
            ]
        )
    )
    assert_rows(
        find_exact_duplicates(create_documents_df(spark, texts), batches=3),
        brute_force_dedup(texts),
    )


def test_reloaded_snapshot_deduplicates_later_batch(spark, tmp_path, monkeypatch):
    first_batch_df = create_documents_df(spark, {1: "old", 2: "old", 3: "other"})
    Snapshot.freeze(first_batch_df, deduplicate_batch(first_batch_df), str(tmp_path))
    snapshot = Snapshot.open(spark, str(tmp_path))
    matches_df = deduplicate_batch(
        create_documents_df(spark, {7: "old", 8: "new", 9: "new"}), [snapshot]
    ).drop("text_sha256")
    assert_rows(matches_df, [(7, 2, True), (8, 9, False), (9, 9, False)])

    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 50)
    unseen_keys_df = spark.range(100, 600).select(
        col("id").alias("doc_id"), col("id").alias("key")
    )
    assert_rows(
        snapshot.screen(unseen_keys_df.unionByName(snapshot.texts.drop("text"))),
        [(2,), (3,)],
    )


def test_edge_case_rows(odd_docs):
    assert_rows(find_exact_duplicates(odd_docs), brute_force_dedup(EDGE_CASE_TEXTS))


def test_empty_input(no_docs):
    assert_rows(find_exact_duplicates(no_docs), [])
