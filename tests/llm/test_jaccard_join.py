import random
import string
from collections import Counter, defaultdict

import pytest

from fundtally.llm.jaccard_join import _expand_group_pairs, find_near_duplicates
from fundtally.llm.queries import near_duplicates
from tests.event_log import logged_work
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_jvm_df,
    generate_text,
    split_words,
)
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, assert_rows, settings

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    texts: dict[int, str], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets, inverted_index, components = {}, defaultdict(list), {}
    for doc_id, text in texts.items():
        words = split_words(text.translate(ASCII_LOWERCASE_MAP))
        shingles = shingle_sets[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        component = {doc_id}
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                component |= components[other_id]
        components |= dict.fromkeys(component, component)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so that many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 150).split()
    texts = [
        rng.choices(vocabulary, k=length) for length in (2, 5, 12, 25, 40, 40, 60, 90)
    ]
    for _ in range(600):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def test_sample_matches_brute_force(spark, medium, sample_texts):
    result_df = near_duplicates(spark, medium)
    assert_rows(result_df, brute_force_clusters(sample_texts, 4, 85))
    assert_matches_sql(result_df, near_duplicates, medium)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 90)])
def test_chained_near_duplicates_and_threshold_pairs_match_brute_force(
    spark, width, percent
):
    base_words = [f"w{n}" for n in range(99 + width)]
    boundary_texts = [
        " ".join(base_words),
        " ".join(base_words[100 - percent :]).upper(),
        " ".join(base_words[: percent + width - 2]),
    ]
    texts = dict(
        enumerate(
            [*boundary_texts, "É a", "é a", "é\tA", *generate_near_duplicates(width)]
        )
    )
    expected = brute_force_clusters(texts, width, percent)
    assert [component_id for *_, component_id in expected[:6]] == [0, 0, 2, 3, 4, 4]
    assert 50 < len({component_id for *_, component_id in expected}) < 450
    assert_rows(
        find_near_duplicates(create_documents_df(spark, texts), width, percent / 100),
        expected,
    )


def test_expanding_large_group_pair_avoids_task_skew(spark, tmp_path):
    members_df = spark.range(4_000).selectExpr(
        "id % 2 AS group", "id % 2 AS star", "id AS set_id"
    )
    group_pairs_df = create_jvm_df(
        spark,
        [(0, 0, 1, 1)],
        "one_group long, one_star long, other_group long, other_star long",
    )
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "16"}
    ), logged_work(spark, tmp_path) as metrics:
        totals = (
            _expand_group_pairs(group_pairs_df, members_df)
            .selectExpr("count(*)", "sum(one_id * other_id)")
            .collect()
        )
    assert totals == [(2_000**2, sum(range(0, 4_000, 2)) * sum(range(1, 4_000, 2)))]
    assert metrics.largest_share(2_000**2) < 0.3


def test_edge_case_rows(odd_docs):
    assert_rows(
        find_near_duplicates(odd_docs), brute_force_clusters(EDGE_CASE_TEXTS, 5, 80)
    )


def test_empty_input(no_docs):
    assert_rows(find_near_duplicates(no_docs), [])
