"""Vectors of whole numbers: exact arithmetic that gives the same result on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector without null, NaN or infinite components; null vectors fail."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))


def scaled_floor(vector: str, scale: int, limit: int) -> Column:
    """floor(scale * x) of each component, as an array of ints.  Values beyond ``limit`` count as it."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(limit))), F.lit(-float(limit))))
    return F.transform(vector, lambda x: whole(x).cast("int"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row of 64-bit integers for each vector; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.astype(np.int64).reshape(len(lengths), width)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), width), np.int64)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x`` with those of ``y``, as 64-bit integers.

    Sums below 2**53 are exact in floating point too, which is faster.
    """
    most = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * x.shape[1]
    if most < 2**53:
        return (x.astype(np.float64) @ y.astype(np.float64).T).astype(np.int64)
    return x @ y.T
