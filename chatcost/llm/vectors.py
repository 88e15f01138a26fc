"""Embeddings as whole numbers, for operators whose results must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # components up to this size keep squared distances within 64 bits


def whole_vectors(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """vec_id, the kept columns and v, the components as floor(scale * x).

    Rows without an id, null vectors and those with a null or non-finite component are left out. Of rows that share a vec_id, the one with the
    largest kept values and vector stays. A component over 2^27 after scaling raises an error: its results don't fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double") * scale) <= LARGEST, F.floor(x.cast("double") * scale)).otherwise(
        F.raise_error(F.lit(f"an embedding has a component over {LARGEST // scale} in size; scale the vectors down")).cast("long")).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(*keep, whole.alias("v")).alias("row"))
    return rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of a matrix, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, in floating point where that is exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
