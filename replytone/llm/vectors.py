"""Vectors of whole numbers, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Stands for a pair that has no score; no score is as low.
NO_SCORE = np.iinfo(np.int64).min


def quantised(vectors: DataFrame, id_col: str, vector_col: str, *kept: str) -> DataFrame:
    """``id``, ``v`` and the ``kept`` columns; ``v`` is each component times 256, rounded down.

    Vectors that are null or hold null or non-finite components are left out, and so are rows
    without an id. Components that exceed 64 bits count as the nearest number that doesn't.
    """
    usable = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    top = float(1 << 63)

    def whole(x):
        x = x.cast("double") * SCALE
        return F.when(x >= top, F.lit((1 << 63) - 1)).when(x < -top, F.lit(1 - (1 << 63))).otherwise(F.floor(x))

    return vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, whole).alias("v"), *kept)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as rows of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1 if len(column) else 0)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``left`` with each row of ``right``.

    Products beyond 64 bits count as the nearest number within.
    """
    a, b = left.astype(np.float64), right.astype(np.float64)
    sizes = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
    if not sizes.size or sizes.max() < 1 << 52:  # every sum on the way is exact, too
        return (a @ b.T).astype(np.int64)
    scores = left @ right.T
    limit = np.iinfo(np.int64).max
    for i, j in np.argwhere(sizes >= 1 << 62):
        exact = sum(x * y for x, y in zip(left[i].tolist(), right[j].tolist(), strict=True))
        scores[i, j] = max(-limit, min(limit, exact))
    return scores


def best_of_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, equal ones by the smaller id."""
    if not scores.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kth = max(0, scores.shape[1] - k)
    least = np.partition(scores, kth, axis=1)[:, kth]
    row, at = np.nonzero((scores >= least[:, None]) & (scores != NO_SCORE))
    order = np.lexsort([ids[at], -scores[row, at], row])
    row, at = row[order], at[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], at[first]
