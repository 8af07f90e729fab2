"""Validation, padding and normalization of embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, coalesce, exists, greatest, lit

from tidewire.llm.arrays import flatten_lists


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null, NaN or infinite component."""
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_finite_nonzero = (max_abs > 0) & (max_abs < float("inf"))
    return coalesce(
        is_finite_nonzero & ~exists(vector, lambda component: component.isNull()),
        lit(False),
    )


def padded(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, zero-padded to ``dimensions``."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def normalize_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize valid vectors. Return a zero-padded float64 matrix of unit rows and the original norms."""
    matrix = padded(vectors, dimensions)
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    matrix = np.ldexp(matrix, -exponents[:, None])
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / norms[:, None], np.ldexp(norms, exponents)
