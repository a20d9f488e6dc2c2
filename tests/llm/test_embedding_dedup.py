import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fundtally.llm.crowds import NO_CLUSTER, Crowds
from fundtally.llm.embedding_dedup import find_similar_embeddings
from fundtally.llm.multi_index import MultiIndex
from fundtally.llm.queries import similar_embeddings
from fundtally.llm.vectors import normalise_rows
from tests.event_log import logged_work
from tests.llm.support import index_by_key, create_jvm_df
from tests.support import LARGE_TABLE_CONF, assert_rows, read_table_rows, settings

COLUMNS = "vec_id long, embedding array<double>, label int"


def generate_unit_vectors(count: int, seed: int = 0) -> np.ndarray:
    return normalise_rows(np.random.default_rng(seed).standard_normal((count, 32)))


def perturb_to_cosine(vectors: np.ndarray, cosine: float, seed: int = 1) -> np.ndarray:
    noise = generate_unit_vectors(len(vectors), seed)
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_jvm_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), COLUMNS
    )


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = np.arange(len(vectors))
    while (
        (updated_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    rows = enumerate(zip(adjacency.sum(axis=1).tolist(), component_ids.tolist()))
    return [
        (vec_id, num_matches - 1, component_id, vec_id == component_id)
        for vec_id, (num_matches, component_id) in rows
    ]


def test_traversal_visits_all_cells_in_distance_order():
    index = MultiIndex.fit(generate_unit_vectors(500), 36, 0.93, 0.9)
    queries = generate_unit_vectors(50, seed=5)
    centroids = np.array(
        [np.concatenate(codewords) for codewords in itertools.product(*index.codebooks)]
    )
    distances = np.linalg.norm(queries[:, None] - centroids, axis=2)
    assert (
        np.column_stack(list(index.traverse(queries))).tolist()
        == distances.argsort(axis=1).tolist()
    )


def test_higher_target_recall_probes_more_cells_within_bound():
    low_recall_index, high_recall_index = (
        MultiIndex.fit(generate_unit_vectors(4_000), 4_096, 0.93, target)
        for target in (0.9, 0.98)
    )
    assert low_recall_index.recall >= 0.9 and high_recall_index.recall >= 0.98
    assert (
        low_recall_index.visits
        < high_recall_index.visits
        < high_recall_index.cells / 20
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    originals = generate_unit_vectors(2_000)
    vectors = np.vstack(
        [
            originals,
            perturb_to_cosine(originals[:1_500], 0.9301),
            perturb_to_cosine(originals[1_500:], 0.9299),
        ]
    )
    labels = np.zeros(len(vectors), int)
    rows_by_id = index_by_key(
        find_similar_embeddings(create_embeddings_df(spark, vectors, labels)), "vec_id"
    )
    expected = brute_force_dedup(vectors, labels)
    assert all(
        rows_by_id[vec_id].n_links <= n_links for vec_id, n_links, *_ in expected
    )
    assert sum(row.n_links for row in rows_by_id.values()) >= 0.95 * sum(
        n_links for _, n_links, *_ in expected
    )


def test_dense_cluster_is_counted_in_tiles_without_materializing_pairs(spark, tmp_path):
    centroid = generate_unit_vectors(1, seed=9)
    cluster = perturb_to_cosine(centroid.repeat(900, axis=0), 0.9995)
    chain = np.zeros((12, 32))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(12) / 4), np.sin(np.arange(12) / 4)
    vectors = np.vstack(
        [generate_unit_vectors(300), cluster, centroid.repeat(600, axis=0), 3 * chain]
    )
    labels = (np.arange(len(vectors)) % 100 == 99).astype(int)
    with settings(spark, LARGE_TABLE_CONF), logged_work(spark, tmp_path) as metrics:
        embeddings_df = create_embeddings_df(spark, vectors, labels)
        result_df = find_similar_embeddings(
            embeddings_df, within=["label"], target_recall=1, tile_rows=200
        )
    assert_rows(result_df, brute_force_dedup(vectors, labels))
    assert max(map(sum, metrics.made.values())) < 900 * 900 / 10


def generate_overlapping_clusters() -> np.ndarray:
    """Generate two partially linked dense clusters, peripheral vectors at varying distances from the first, and noise."""
    centroid = generate_unit_vectors(1, seed=9)
    nearby_centroid = perturb_to_cosine(centroid, 0.94, seed=2)
    clusters = [
        perturb_to_cosine(centroid.repeat(700, axis=0), 0.99),
        perturb_to_cosine(nearby_centroid.repeat(300, axis=0), 0.995, seed=3),
    ]
    peripheral_vectors = [
        perturb_to_cosine(
            centroid.repeat(10, axis=0), 0.99 - step / 300, seed=20 + step
        )
        for step in range(30)
    ]
    return np.random.default_rng(0).permutation(
        np.vstack([*clusters, *peripheral_vectors, generate_unit_vectors(300)])
    )


def test_all_pairs_within_dense_cluster_meet_threshold():
    vectors = generate_overlapping_clusters()
    cluster_ids = Crowds.find(vectors, 0.93).of(vectors)
    same_cluster = (cluster_ids[:, None] == cluster_ids) & (cluster_ids != NO_CLUSTER)
    assert (cluster_ids != NO_CLUSTER).sum() > 900 and (vectors @ vectors.T)[
        same_cluster
    ].min() >= 0.93
    assert not len(Crowds.find(generate_unit_vectors(500), 0.93).centres)


def test_links_between_clusters_and_peripheral_vectors_are_counted_once(spark):
    vectors = generate_overlapping_clusters()
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    result_df = find_similar_embeddings(
        create_embeddings_df(spark, vectors, labels),
        within=["label"],
        target_recall=1,
        tile_rows=200,
    )
    assert_rows(result_df, brute_force_dedup(vectors, labels))


def test_shuffle_volume_is_linear_in_cluster_size(spark, tmp_path):
    cluster_size = 10_000
    vectors = np.vstack(
        [
            perturb_to_cosine(
                generate_unit_vectors(1, seed=9).repeat(cluster_size, axis=0), 0.99
            ),
            generate_unit_vectors(500),
        ]
    )
    with logged_work(spark, tmp_path) as metrics:
        result_df = find_similar_embeddings(
            create_embeddings_df(spark, vectors, np.zeros(len(vectors), int)),
            tile_rows=200,
        )
    assert_rows(
        result_df.filter("n_links > 0").groupBy("n_links", "component_id").count(),
        [(cluster_size - 1, 0, cluster_size)],
    )
    assert metrics.shuffled < 30 * cluster_size


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (-3, [1e-300, 1e-300], 1),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], 2),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (7, [1.0] * 3_000, 1),
        (8, [2.0] * 3_000, 1),
        (9, [-1.0, -1.0], 1),
        (9, [-2.0, 5.0], 1),
    ]
    embeddings_df = create_jvm_df(spark, rows, COLUMNS).withColumns(
        {c: lit("own") for c in ("block", "vector", "kept")}
    )
    expected = [
        (-3, 2, -3, True),
        (1, 2, -3, False),
        (2, 2, -3, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 9, *range(100, 112))]
    assert_rows(find_similar_embeddings(embeddings_df, within=["label"]), expected)


def test_empty_input_and_invalid_threshold(spark):
    assert_rows(find_similar_embeddings(create_jvm_df(spark, [], COLUMNS)), [])
    with pytest.raises(ValueError, match="threshold"):
        find_similar_embeddings(create_jvm_df(spark, [], COLUMNS), threshold=1.5)


def test_query_matches_brute_force(spark, small):
    rows = sorted(read_table_rows(small, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(
        np.array([row["embedding"] for row in rows]),
        np.array([row["label"] for row in rows]),
    )
    vec_ids = [row["vec_id"] for row in rows]
    expected = [
        (vec_ids[row_index], n_links, vec_ids[component_index], is_kept)
        for row_index, n_links, component_index, is_kept in expected
    ]
    assert_rows(similar_embeddings(spark, small), expected)
