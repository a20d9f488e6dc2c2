import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fundtally.llm.qdwh import eigendecompose, polar_factor
from fundtally.llm.whitening import Moments, Whitening
from tests.llm.support import index_by_key, create_jvm_df

SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "steep": np.logspace(0, -14, 40),
    "repeated": np.repeat([3.0, 2.0, 0.0], 7),
    "nearly equal": 1 + np.arange(12) * 1e-13,
    "of both signs": np.arange(-4.0, 5.0),
    "huge": np.arange(1, 6) * 1e200,
    "single": np.array([2.0]),
    "zero": np.zeros(3),
}


def generate_orthogonal_matrix(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size))).Q


def create_embeddings_df(spark, vectors, element_type="double"):
    return create_jvm_df(
        spark, enumerate(vectors), f"vec_id long, embedding array<{element_type}>"
    )


def test_polar_factor_matches_svd_reference():
    left = generate_orthogonal_matrix(20)
    right = generate_orthogonal_matrix(20)[::-1]
    assert polar_factor(left * np.logspace(0, -5, 20) @ right) == pytest.approx(
        left @ right, abs=1e-10
    )


@pytest.mark.parametrize("turned", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigendecomposition_is_accurate_to_double_precision(name, turned):
    spectrum = SPECTRA[name]
    basis = (
        generate_orthogonal_matrix(len(spectrum)) if turned else np.eye(len(spectrum))
    )
    matrix = basis * spectrum @ basis.T
    tolerance = 1e-13 * np.abs(spectrum).max()
    eigenvalues, eigenvectors = eigendecompose(matrix)
    assert eigenvalues == pytest.approx(np.sort(spectrum)[::-1], rel=0, abs=tolerance)
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, rel=0, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(spectrum)), abs=1e-13
    )


def test_whitening_matches_reference_pca_with_large_mean_offset(spark):
    samples = (
        np.random.default_rng(1).standard_normal((400, 12))
        * np.arange(1, 13)
        @ generate_orthogonal_matrix(12)
    )
    matrix = np.floor(8 * samples).astype(np.int64) + 10**9
    embeddings_df = create_embeddings_df(spark, matrix.tolist(), "long")
    model = Whitening.fit(embeddings_df, max_components=5)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(matrix - 10**9, rowvar=False, bias=True))
    )
    assert model.moments.sums.tolist() == matrix.sum(axis=0).tolist()
    assert model.explained == pytest.approx(
        eigenvalues[:5] / eigenvalues.sum(), rel=1e-10
    )
    expected = (
        (matrix - matrix.mean(axis=0)) @ eigenvectors[:, :5] / np.sqrt(eigenvalues[:5])
    )
    whitened = np.array(
        [
            row.whitened
            for _, row in sorted(
                index_by_key(model.apply(embeddings_df), "vec_id").items()
            )
        ]
    )
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-7
    )
    assert Moments.of(model.apply(embeddings_df), "whitened").identity_error < 1e-10


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_vectors = [
        [2.0, 0.0, 0.1],
        [-2.0, 0.0, 0.1],
        [0.0, 2.0, 0.1],
        [0.0, -2.0, 0.1],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
        [1.0],
        [1.0] * 5_000,
    ]
    embeddings_df = create_embeddings_df(
        spark, valid_vectors * 2 + invalid_vectors, "float"
    )
    embeddings_df = embeddings_df.withColumns(
        {name: lit("own") for name in ("vector", "length", "whitened")}
    )
    model = Whitening.fit(embeddings_df)
    assert (model.moments.count, model.explained.tolist()) == (
        8,
        pytest.approx([0.5, 0.5]),
    )
    results = index_by_key(model.apply(embeddings_df), "vec_id")
    assert {
        vec_id: (row.vector, math.hypot(*row.whitened))
        for vec_id, row in results.items()
    } == {vec_id: ("own", pytest.approx(math.sqrt(2))) for vec_id in range(8)}


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    assert [
        row.whitened
        for row in Whitening.fit(embeddings_df).apply(embeddings_df).collect()
    ] == [[] for vector in vectors if vector]
