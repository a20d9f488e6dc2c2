"""Detect dense clusters ("crowds") of unit vectors in which every pair meets the similarity threshold.

Two vectors within half the threshold angle of a centre are within the full angle of each other. The
edges inside a cluster can therefore be counted from its size, avoiding a quadratic pairwise comparison.
"""

import math
from dataclasses import dataclass

import numpy as np

from fundtally.llm.vectors import normalise_rows

NO_CLUSTER = -1
# Number of sample vectors tried as cluster seeds, and the minimum number of sample vectors per cluster.
TRIALS, LEAST_MEMBERS = 1_000, 32
# Prevents rounding errors from admitting a pair that is just below the similarity threshold.
FLOAT_TOLERANCE = 1e-9
BATCH_ROWS = 2_048


@dataclass(frozen=True)
class Crowds:
    """Dense cluster ``centres``. A member's cosine similarity to its centre exceeds ``reach``."""

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> "Crowds":
        """Find the clusters in a shuffled ``sample``. Members of undetected clusters are compared pairwise as usual."""
        min_cosine = math.sqrt((1 + threshold) / 2) + FLOAT_TOLERANCE
        unassigned = np.ones(len(sample), bool)
        centres = []
        for row, seed in enumerate(sample[:TRIALS]):
            if (
                not unassigned[row]
                or len(neighbours := sample[unassigned & (sample @ seed >= threshold)])
                < LEAST_MEMBERS
            ):
                continue
            # The mean covers a wider cluster than the seed does, unless it falls between two clusters.
            candidates = normalise_rows(np.stack([neighbours.mean(axis=0), seed]))
            members = unassigned & (candidates @ sample.T > min_cosine)
            best = members.sum(axis=1).argmax()
            if members[best].sum() >= LEAST_MEMBERS:
                centres.append(candidates[best])
                unassigned &= ~members[best]
        return cls(np.reshape(centres, (len(centres), sample.shape[1])), min_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster id of each unit vector, or ``NO_CLUSTER``."""
        batches = np.split(vectors, range(BATCH_ROWS, len(vectors), BATCH_ROWS))
        batch_scores = (
            np.column_stack([np.full(len(batch), self.reach), batch @ self.centres.T])
            for batch in batches
        )
        return (
            np.concatenate([scores.argmax(axis=1) for scores in batch_scores])
            + NO_CLUSTER
        )

    def thin(self, sample: np.ndarray) -> np.ndarray:
        """Replace each cluster in ``sample`` with its centre, so that an index wastes no cells splitting it."""
        return np.vstack([sample[self.of(sample) == NO_CLUSTER], self.centres])
