"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``node`` (hash of the vector) of the rows that have a direction.

    Left out: vectors that are null, empty or zero, or hold a null or a non-finite component.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), v.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0)).withColumn("node", F.xxhash64("vector")))


def sample_directions(rows: DataFrame, most: int) -> np.ndarray:
    """Unit vectors of at most ``most`` rows, an even sample by hash, of the commonest length."""
    found = [np.array(r.vector) for r in rows.orderBy("node").select("vector").limit(most).collect()]
    if not found:
        return np.zeros((0, 1))
    sizes, counts = np.unique([len(v) for v in found], return_counts=True)
    return unit(np.stack([v for v in found if len(v) == sizes[counts.argmax()]]))


def unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """List column of equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
