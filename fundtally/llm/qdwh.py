"""Symmetric eigendecomposition by spectral divide and conquer.

The orthogonal polar factor of ``A - shift * I`` is its matrix sign function, which gives the projector
onto the eigenvectors with eigenvalues above the shift. The projector's range and null space are both
invariant subspaces, and are split recursively until each holds one eigenvalue (Nakatsukasa and Higham,
"Stable and efficient spectral divide and conquer algorithms for the symmetric eigenvalue decomposition").
"""

import math
from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Six iterations are enough for any matrix that is not singular to working precision.
MAX_ITERATIONS = 12
# Below this weight an iteration is well conditioned, so a linear solve can replace the QR decomposition.
WELL_CONDITIONED_THRESHOLD = 100
MAX_SHIFTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square ``matrix`` by QR-based dynamically weighted Halley iteration (QDWH)."""
    identity = np.eye(len(matrix))
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    for _ in range(MAX_ITERATIONS):
        a, b, c = _halley_weights(lower_bound)
        if c > WELL_CONDITIONED_THRESHOLD:
            q1, q2 = np.split(
                np.linalg.qr(np.vstack([math.sqrt(c) * factor, identity])).Q, 2
            )
            quotient = q1 @ q2.T / math.sqrt(c)
        else:
            quotient = np.linalg.solve(identity + c * factor.T @ factor, factor.T).T
        factor, previous = b / c * factor + (a - b / c) * quotient, factor
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
        if 1 - lower_bound < 10 * EPSILON and np.linalg.norm(
            factor - previous
        ) < np.cbrt(EPSILON):
            break
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights for which x (a + b x^2) / (1 + c x^2) maps the interval [``lower_bound``, 1] closest to 1."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    a = math.sqrt(1 + gamma) + math.sqrt(
        2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * math.sqrt(1 + gamma))
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric ``matrix`` in descending order, and its unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    scaled = matrix / scale
    tolerance = 10 * math.sqrt(size) * EPSILON * np.linalg.norm(scaled)
    eigenvectors = _compute_eigenvectors(scaled, tolerance, np.random.default_rng(0))
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(size)]
    )
    eigenvalues = (eigenvectors * (matrix @ eigenvectors)).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def _compute_eigenvectors(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    identity = np.eye(len(block))
    centred = (block + block.T) / 2 - block.trace() / len(block) * identity
    if np.linalg.norm(centred) <= tolerance:
        return identity
    for shift in _generate_shifts(centred, rng):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        upper_basis, lower_basis = _range_and_complement(projector, rng)
        if (
            upper_basis.size
            and lower_basis.size
            and np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance
        ):
            eigenvector_blocks = (
                basis @ _compute_eigenvectors(basis.T @ centred @ basis, tolerance, rng)
                for basis in (upper_basis, lower_basis)
            )
            return np.hstack(list(eigenvector_blocks))
    raise np.linalg.LinAlgError("No shift splits the spectrum.")


def _generate_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield candidate shifts for splitting the spectrum, with jitter to avoid hitting an eigenvalue exactly.

    The first is the median of the diagonal, which tends to bisect the spectrum. The fallbacks are close
    enough to the mean eigenvalue, zero, that they are guaranteed to have eigenvalues on both sides.
    """
    max_jitter = np.linalg.norm(centred) / (2 * len(centred))
    yield np.median(centred.diagonal()) + rng.uniform(-max_jitter, max_jitter)
    yield from rng.uniform(-max_jitter, max_jitter, MAX_SHIFTS)


def _range_and_complement(
    projector: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    rank = round(projector.trace())
    basis = rng.standard_normal(projector.shape)
    for _ in range(2):
        basis = np.linalg.qr(projector @ basis[:, :rank], "complete").Q
    return np.hsplit(basis, [rank])
