import itertools
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from fundtally.llm import witnesses
from fundtally.llm.sieves import prefilter_by_hash
from tests.llm.support import create_jvm_df, generate_text
from tests.support import assert_rows


def distance(left: str, right: str) -> int:
    right_code_points = np.array(list(map(ord, right)), int)
    offsets = np.arange(len(right) + 1)
    dp_row = offsets
    for i, code_point in enumerate(map(ord, left), 1):
        dp_row = np.append(
            i,
            np.minimum(dp_row[:-1] + (right_code_points != code_point), dp_row[1:] + 1),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return int(dp_row[-1])


def is_similar(
    left: str, right: str, max_edits: int, max_edit_percent: int = 5
) -> bool:
    max_distance = max(max_edits, max(len(left), len(right)) * max_edit_percent // 100)
    return (
        abs(len(left) - len(right)) <= max_distance
        and distance(left, right) <= max_distance
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "e", "é", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def create_lines_df(spark, lines: list[str]):
    return create_jvm_df(
        spark,
        [(n, n, line) for n, line in enumerate(lines)],
        "line_id long, place long, line string",
    )


def brute_force_dedup(
    texts: dict[int, str], max_edits: int, min_length: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        kept_lines = []
        num_lines = 0
        num_exact_duplicates = 0
        num_near_duplicates = 0
        for line in text.split("\n"):
            should_keep = not line.strip(" \t\v\f\r")
            num_lines += not should_keep
            num_exact_duplicates += not should_keep and line in seen
            if not should_keep and line not in seen:
                candidates = (
                    earlier
                    for earlier in seen
                    if min(len(earlier), len(line)) >= min_length
                )
                should_keep = not any(
                    is_similar(line, earlier, max_edits) for earlier in candidates
                )
                num_near_duplicates += not should_keep
                seen.add(line)
            kept_lines += [line] * should_keep
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                num_lines,
                num_exact_duplicates,
                num_near_duplicates,
            )
        )
    return results


def test_templated_lines_need_about_one_verification_each(spark, monkeypatch):
    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    original_verify = witnesses._verify
    pair_counts = []
    monkeypatch.setattr(witnesses, "_verify", spy_verify)
    lines = [
        f"{generate_text(8, 7)} record {n:05} {generate_text(9, 7)}"
        for n in range(20_000)
    ]
    assert (
        witnesses.find_earlier_matches(create_lines_df(spark, lines), 2, 20, 5).count()
        == 19_999
    )
    assert sum(pair_counts) < 21_000


def test_repetitive_lines_appear_once_per_bucket(spark, monkeypatch):
    def spy_verify_in_rounds(entries_df, *args):
        counts.append(entries_df.count())
        return original_verify_in_rounds(entries_df, *args)

    original_verify_in_rounds = witnesses._verify_in_rounds
    counts = []
    monkeypatch.setattr(witnesses, "_verify_in_rounds", spy_verify_in_rounds)
    lines = ["Be " * 1_000, "Be " * 990, "Be " * 1_100, "Be " * 1_120]
    assert_rows(
        witnesses.find_earlier_matches(create_lines_df(spark, lines), 2, 20, 5),
        [(1, 0, 30), (3, 2, 60)],
    )
    assert counts[0] < 300


@pytest.fixture
def entry_counts(monkeypatch) -> list[int]:
    """Record the number of bucket entries passed to each ``_verify_in_rounds`` call."""

    def spy_verify_in_rounds(entries_df, *args):
        counts.append(entries_df.count())
        return original_verify_in_rounds(entries_df, *args)

    original_verify_in_rounds = witnesses._verify_in_rounds
    counts = []
    monkeypatch.setattr(witnesses, "_verify_in_rounds", spy_verify_in_rounds)
    return counts


def test_lines_sharing_many_segments_are_paired_once(
    spark, entry_counts, written_plans
):
    lines = [generate_text(n, 300) + suffix for n in range(20) for suffix in "ab"]
    matches_df = witnesses.find_earlier_matches(create_lines_df(spark, lines), 2, 20, 5)
    assert_rows(matches_df, [(n + 1, n, 1) for n in range(0, len(lines), 2)])
    assert entry_counts[0] <= 3 * len(lines)
    assert not any("lambdafunction" in plan for plan in written_plans)


SMALL_PACK_OVERRIDES = {
    "witnesses.FEW": 3,
    "witnesses.WIDENING": 8,
    "witnesses.CHARACTERS_PER_PACK": 1_000,
}


@pytest.mark.parametrize(
    "sizes",
    [{}, SMALL_PACK_OVERRIDES | {"segments.CROWD": 1, "segments.SAMPLE_STEP": 1}],
)
def test_batched_search_of_large_bucket_finds_all_similar_lines(
    spark, monkeypatch, sizes
):
    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    original_verify = witnesses._verify
    pair_counts = []
    monkeypatch.setattr(witnesses, "_verify", spy_verify)
    for name, value in sizes.items():
        monkeypatch.setattr(f"fundtally.llm.{name}", value)
    # Deliberately corrupted copies of a synthetic line; only some are within the edit distance threshold of each other.
    rng = random.Random(4)
    base_line = generate_text(10, 40)[:130]
    lines = list(
        dict.fromkeys(
            apply_random_edits(base_line, rng.randint(3, 8), rng) for _ in range(120)
        )
    )
    expected = [
        n
        for n, line in enumerate(lines)
        if any(is_similar(line, earlier, 2) for earlier in lines[:n])
    ]
    assert 20 < len(expected) < len(lines) - 20
    matches = witnesses.find_earlier_matches(
        create_lines_df(spark, lines), 2, 20, 5
    ).collect()
    assert sorted(row.place for row in matches) == expected
    assert all(
        row.distance == distance(lines[row.place], lines[row.witness])
        for row in matches
    )
    assert len(pair_counts) == 1 and pair_counts[0] < witnesses.FEW * len(lines)


def test_hash_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(60_000).withColumn("hash", xxhash64("id"))
    lookup_df = hashes_df.filter("id < 20000").union(hashes_df.filter("id < 1000"))
    passed_ids = {
        row.id
        for row in prefilter_by_hash(
            hashes_df, lookup_df, "hash", 21_000, col("id") < 10_000
        ).collect()
    }
    assert passed_ids >= {*range(1_000), *range(10_000, 20_000)}
    assert (
        len(passed_ids & {*range(1_000, 10_000)}) < 4_500
        and len(passed_ids & {*range(20_000, 60_000)}) < 800
    )
