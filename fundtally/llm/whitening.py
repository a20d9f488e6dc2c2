"""PCA whitening: projecting embeddings onto their principal components and scaling each to unit variance.

Spark aggregates the mean and then the centred outer products. The result is a square matrix sized by the vector
dimension, regardless of row count. It is decomposed by :mod:`fundtally.llm.qdwh`, and the projection is broadcast.

All rows are used, including duplicates, unless the vector is null or empty, has a null or non-finite
element, or differs from the most common dimension. Such rows are excluded from both the fit and the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, posexplode

from fundtally.llm.qdwh import EPSILON, eigendecompose
from fundtally.llm.vectors import most_common_dimension, is_finite, to_matrix
from fundtally.llm.workers import prepare_workers, to_list_array


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``sums`` (exact for integers) and population ``covariance`` of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> "Moments":
        """Compute the moments of the valid vectors in ``column``, centring first so an offset loses no precision."""
        vectors = df.select(col(column).alias("vector")).filter(
            is_finite(col("vector"))
        )
        dim = most_common_dimension(vectors, col("vector"))
        if not dim:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        vectors = vectors.filter(array_size("vector") == dim)
        by_position = vectors.select(
            posexplode("vector").alias("place", "entry")
        ).groupBy("place")
        totals = sorted(
            by_position.agg(
                F.sum("entry").alias("sum"), F.count("*").alias("vectors")
            ).collect()
        )
        count = totals[0].vectors
        sums = np.array([total.sum for total in totals])
        products = _compute_scatter_matrix(vectors, sums / count) / count
        # Also subtract the residual mean left by rounding error.
        return cls(
            count,
            sums,
            products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]),
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.sums / max(self.count, 1)

    @property
    def identity_error(self) -> float:
        """The whitening error: the maximum absolute difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors, each with a 1 appended. Tasks emit only the upper triangle."""
    prepare_workers(vectors.sparkSession)
    size = len(mean) + 1

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_sum = np.zeros((size, size))
        for batch in batches:
            centred = np.column_stack(
                [to_matrix(batch["vector"], len(mean)) - mean, np.ones(len(batch))]
            )
            partition_sum += centred.T @ centred
        rows, columns = np.triu_indices(size)
        yield pa.record_batch(
            {"row": rows, "column": columns, "product": partition_sum[rows, columns]}
        )

    partial_sums = vectors.mapInArrow(
        sum_outer_products, "row long, column long, product double"
    )
    rows, columns, totals = (
        values.to_numpy()
        for values in partial_sums.groupBy("row", "column").sum("product").toArrow()
    )
    scatter = np.zeros((size, size))
    scatter[rows, columns] = scatter[columns, rows] = totals
    return scatter


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: the ``moments``, the top principal ``components`` as unit columns, and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", max_components: int | None = None
    ) -> "Whitening":
        """Fit on the vectors in ``column``, keeping up to ``max_components`` in descending order of variance.

        Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct
        vectors yield no components. For equal variances, the choice of orthonormal basis is arbitrary.
        """
        moments = Moments.of(df, column)
        variances, components = eigendecompose(moments.covariance)
        tolerance = (
            len(variances) * EPSILON * variances.max(initial=0)
            + np.square(EPSILON * moments.mean).sum()
        )
        selected = np.flatnonzero(variances > tolerance)[:max_components]
        return cls(moments, variances[selected], components[:, selected])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(
        self, df: DataFrame, column: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Return the valid rows of ``df`` with the whitened vector added as ``output_col``, replacing it if present."""
        prepare_workers(df.sparkSession)
        projection = df.sparkSession.sparkContext.broadcast(
            self.components / np.sqrt(self.variances)
        )
        mean = self.moments.mean

        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (to_matrix(vectors, len(mean)) - mean) @ projection.value
            return to_list_array(
                whitened.ravel(), np.arange(len(vectors) + 1) * whitened.shape[1]
            )

        valid_df = df.filter(is_finite(col(column)) & (array_size(column) == len(mean)))
        return valid_df.withColumn(
            output_col, arrow_udf(whiten, "array<double>")(column)
        )
