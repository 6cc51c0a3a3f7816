"""Embedding columns: which vectors can be compared, and how they become matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(name: str) -> Column:
    """Whether a vector has a direction: it is not null or zero, and no component is null or non-finite."""
    # NaN sorts above infinity.
    finite = f"array_max({name}) < double('inf') AND array_min({name}) > double('-inf')"
    whole = f"NOT array_contains({name}, float('nan')) IS NULL"
    return F.expr(
        f"coalesce({finite} AND {whole} AND (array_max({name}) != 0 OR array_min({name}) != 0), false)"
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One or more usable vectors of one length, as rows of doubles."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def compute_norms_and_unit_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each row, and the row scaled to length 1, without overflow or underflow on the way."""
    largest = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / largest
    lengths = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (largest * lengths).ravel(), scaled / lengths
