"""Vectors as whole numbers, so that sums and distances are exact and equal on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are held within this bound either side of zero; a squared distance over 64 of them then fits 64 bits.
BOUND = 1 << 27


def is_finite(vector: str, width: int) -> Column:
    """True for vectors of exactly ``width`` components, none of them null, NaN or infinite."""
    bad = F.exists(F.col(vector).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == width) & ~bad, F.lit(False))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def scaled(vectors: np.ndarray, factor: int) -> np.ndarray:
    """floor(factor * x) of every component x, within BOUND."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors.astype(np.float64) * factor), -BOUND, BOUND).astype(np.int64)


def first_vectors(vectors: DataFrame, vector: str, order: Column, count: int, width: int) -> np.ndarray:
    """The ``count`` vectors that come first in an order; equal places are filled by the smaller vector."""
    rows = vectors.select(F.col(vector).cast("array<double>").alias("v"), order.alias("place")).orderBy(
        F.asc_nulls_last("place"), "v").limit(count).collect()
    return np.array([r["v"] for r in rows], np.float64).reshape(-1, width)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), kind))
