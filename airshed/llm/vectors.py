"""Embedding validation, matrix conversion and exact cosine similarity for the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from airshed.llm.arrays import flatten_lists, list_sizes

_ELEMENTS_PER_BATCH = 1 << 19


def is_valid_embedding(embedding_col: str = "embedding") -> Column:
    """Return false for null, empty or zero vectors, and those with a null or non-finite element."""
    all_finite = forall(embedding_col, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(embedding_col, lambda x: x != 0), lit(False))


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of the same dimension to a float64 matrix, one per row.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents its
    squared norm from overflowing or underflowing.
    """
    matrix = flatten_lists(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def split_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Split rows into groups by ``embedding`` dimension."""
    dimensions = list_sizes(rows["embedding"])
    return (rows.filter(dimensions == dimension) for dimension in np.unique(dimensions))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity for each ``left[i]``, ``right[j]`` pair, independent of batching."""
    dot_products = np.empty(len(i))
    batch_size = 1 + _ELEMENTS_PER_BATCH // left.shape[1]
    for offset in range(0, len(i), batch_size):
        batch = slice(offset, offset + batch_size)
        dot_products[batch] = (left[i[batch]] * right[j[batch]]).sum(axis=1)
    return dot_products / (
        np.linalg.norm(left, axis=1)[i] * np.linalg.norm(right, axis=1)[j]
    )
