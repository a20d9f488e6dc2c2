"""Helpers for embedding vectors, as Spark columns and as NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    count,
    exists,
    isnull,
    lit,
    struct,
)


def is_finite(vector: Column) -> Column:
    """Check that ``vector`` is non-empty and has no null, infinite or NaN elements."""
    # Spark orders NaN above infinity.
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_bounded & ~exists(vector, isnull), lit(False))


def most_common_dimension(df: DataFrame, vector: Column) -> int:
    """Return the most common vector length, preferring the largest on ties, or 0 if there are no vectors."""
    length_counts = df.groupBy(array_size(vector).alias("length")).agg(
        count("*").alias("vectors")
    )
    return (
        length_counts.agg(F.max(struct("vectors", "length"))["length"]).first()[0] or 0
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert non-null ``vectors`` to rows of doubles, truncated or zero-padded to length ``dim``."""
    truncated = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(truncated).to_numpy()[:, None]] = (
        pc.list_flatten(truncated).to_numpy()
    )
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale the rows of ``matrix`` to unit L2 norm, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
