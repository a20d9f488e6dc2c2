"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The inverted multi-index").

Each vector is split into two subvectors with separate codebooks, and each pair of codewords defines a
cell. Two codebooks of a thousand codewords therefore give a million cells, which can be traversed in
order of distance from a query while evaluating only a few of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from fundtally.llm.vectors import normalise_rows

KMEANS_ITERATIONS = 10
SAMPLES_PER_CODEWORD = 16
# Number of sample vectors used as queries to calibrate how many cells a search must probe.
CALIBRATION_QUERIES = 2_000
BATCH_ROWS = 256


@dataclass(frozen=True)
class MultiIndex:
    """Two subvector ``codebooks``, the number of cells probed per search (``visits``), and the measured ``recall``."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1
    recall: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, threshold: float, target_recall: float
    ) -> "MultiIndex":
        """Train an index of about ``num_cells`` cells that reaches ``target_recall`` at cosine similarity ``threshold``.

        The target must be met on two sets of pairs: those found in ``sample`` by brute force, and
        synthetic worst-case pairs made by rotating its vectors by exactly the threshold angle.
        """
        rng = np.random.default_rng(0)
        num_codewords = max(
            min(math.isqrt(num_cells), len(sample) // SAMPLES_PER_CODEWORD), 1
        )
        index = cls(
            tuple(
                _fit_kmeans(subvectors, num_codewords, rng)
                for subvectors in _split_subvectors(sample)
            )
        )
        queries = sample[np.arange(CALIBRATION_QUERIES) % len(sample)]
        pair_sets = [
            (queries, _rotate_to_cosine(queries, sample, threshold, rng)),
            _find_farthest_neighbours(queries, sample, threshold),
        ]
        recall_curves = (
            index._recall_by_visits(*pairs) for pairs in pair_sets if len(pairs[0])
        )
        recalls = enumerate(map(min, zip(*recall_curves)), 1)
        visits, recall = next(
            (visits, recall) for visits, recall in recalls if recall >= target_recall
        )
        return replace(index, visits=visits, recall=recall)

    @property
    def width(self) -> int:
        """The dimensionality of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def cells(self) -> int:
        """The number of cells. Cells that share their first codeword have consecutive ids."""
        return len(self.codebooks[0]) ** 2

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first, starting with the cell that contains it."""
        return np.column_stack(list(islice(self.traverse(vectors), self.visits)))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's nearest cell, then its second nearest, and so on, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The
        next cell is the nearest one that either extends a prefix or starts a new row.
        """
        distances = [
            _codeword_distances(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]
        row_codewords, column_codewords = (
            dist.argsort(axis=1, kind="stable") for dist in distances
        )
        row_costs, column_costs = (np.sort(dist, axis=1) for dist in distances)
        column_costs = np.column_stack([column_costs, np.full(len(vectors), np.inf)])
        frontier = row_costs + column_costs[:, :1]
        next_columns = np.zeros(row_costs.shape, np.int64)
        vector_ids = np.arange(len(vectors))
        num_codewords = len(self.codebooks[0])
        for num_visited in range(self.cells):
            rows = frontier[:, : num_visited + 1].argmin(axis=1)
            columns = next_columns[vector_ids, rows]
            yield row_codewords[vector_ids, rows] * num_codewords + column_codewords[
                vector_ids, columns
            ]
            next_columns[vector_ids, rows] = columns + 1
            frontier[vector_ids, rows] = (
                row_costs[vector_ids, rows] + column_costs[vector_ids, columns + 1]
            )

    def _recall_by_visits(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> Iterator[float]:
        target_cells = next(self.traverse(neighbours))
        found = np.zeros(len(queries), bool)
        for cells in self.traverse(queries):
            found |= cells == target_cells
            yield float(found.mean())


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, [vectors.shape[1] // 2])


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, omitting the point's squared norm, which does not affect ranking."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(BATCH_ROWS, len(rows), BATCH_ROWS))


def _fit_kmeans(
    points: np.ndarray, num_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.permutation(len(points))[:num_codewords]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _codeword_distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(codebook)
        cluster_sizes = np.bincount(assignments, minlength=num_codewords)[:, None]
        np.add.at(sums, assignments, points)
        codebook = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), codebook
        )
    return codebook


def _rotate_to_cosine(
    vectors: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given ``cosine`` similarity with its original, along a direction in which ``sample`` varies."""
    sample_a, sample_b = sample[rng.integers(len(sample), size=(2, len(vectors)))]
    directions = sample_a - sample_b + 1e-6 * rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _find_farthest_neighbours(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``queries`` that have a neighbour in ``sample`` within the threshold, and each one's farthest such neighbour."""
    similarities = (batch @ sample.T for batch in _split_into_batches(queries))
    neighbours = sample[
        np.concatenate(
            [
                np.where(scores >= threshold, scores, 2 - scores).argmin(axis=1)
                for scores in similarities
            ]
        )
    ]
    has_neighbour = (neighbours != queries).any(axis=1)
    return queries[has_neighbour], neighbours[has_neighbour]
