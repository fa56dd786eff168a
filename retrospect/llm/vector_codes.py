"""Vector compression: short codes that name the nearest entry of a learned codebook for each part of a vector.

Everything is integer arithmetic, so codes and codebooks do not depend on the number of tasks or the order of rows.

The nearest entry is found in the Walsh-Hadamard domain.  The transform multiplies every squared distance by the same number
and gathers what neighbouring components share in the first coefficients.  Squared differences are added up
in that order, and an entry is dropped once its sum exceeds the whole distance of an entry already measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retrospect.llm.integer_vectors import is_finite, matrix, scaled_floor

ROWS_AT_ONCE = 1024


def _butterflies(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, whose length is a power of two."""
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        half *= 2
    return x


def walsh_transform(x: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of each row, filled up with zeros, with coefficients by ascending number of sign changes."""
    n = 1 << max(0, x.shape[1] - 1).bit_length()
    waves = _butterflies(np.eye(n, dtype=np.int64))
    changes = (waves[:, 1:] != waves[:, :-1]).sum(axis=1)
    return _butterflies(np.pad(x, ((0, 0), (0, n - x.shape[1]))))[:, np.argsort(changes)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (the first of equally near ones) and its squared distance."""
    a, b = walsh_transform(parts), walsh_transform(entries)
    n = a.shape[1]
    head = max(1, n // 2)
    found, squares = np.empty(len(a), np.int64), np.empty(len(a), np.int64)
    for first in range(0, len(a), ROWS_AT_ONCE):
        x = a[first : first + ROWS_AT_ONCE]
        sums = np.zeros((len(x), len(b)), np.int64)
        for c in range(head):
            step = x[:, c, None] - b[:, c]
            sums += step * step
        whole = ((x - b[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= whole[:, None])
        sums = sums[row, entry]
        for c in range(head, n):
            step = x[row, c] - b[entry, c]
            sums += step * step
            left = sums <= whole[row]
            row, entry, sums = row[left], entry[left], sums[left]
        starts = np.searchsorted(row, np.arange(len(x)))
        least = np.minimum.reduceat(sums, starts)
        best = np.flatnonzero(sums == least[row])
        best = best[np.searchsorted(row[best], np.arange(len(x)))]
        found[first : first + len(x)] = entry[best]
        squares[first : first + len(x)] = least // n
    return found, squares


@dataclass
class Codebooks:
    """Entries by part, number and position; ``width`` is the length of a vector."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector, one entry number for each part, and its squared distance from what the code stands for."""
        cut = vectors.reshape(len(vectors), *self.entries.shape[::2])
        found = [nearest_entries(cut[:, p], book) for p, book in enumerate(self.entries)]
        return np.stack([f for f, _ in found], axis=1), sum(s for _, s in found)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), self.width)

    def sha256(self) -> str:
        """Digest of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _sums(shared):
    """Number and componentwise sum of the parts that each entry is nearest to: one row for each entry and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: Codebooks = shared.value
        parts, entries, size = books.entries.shape
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"), books.width)
            slots = books.encode(vectors)[0] + np.arange(parts) * entries
            np.add.at(sums, slots.ravel(), vectors.reshape(-1, size))
            counts += np.bincount(slots.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        offsets = pa.array(np.arange(len(used) + 1) * size, pa.int32())
        totals = pa.ListArray.from_arrays(offsets, pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), totals], names=["slot", "n", "sums"])

    return run


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = shared.value.encode(matrix(batch.column("vector"), shared.value.width))
            offsets = pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32())
            codes = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), codes, pa.array(error)], names=["id", "label", "codes", "error"])

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, Codebooks]:
    """(``id``, ``label``, ``codes``, ``error``) for each vector, and the codebooks that decode the codes.

    Components become floor(scale * x).  Vectors are cut into ``parts`` equal parts, each with a codebook of its own,
    which starts as that part of the ``entries`` vectors with the smallest ids.  In each of ``rounds``, every entry moves to the floored mean of
    the parts nearest to it; an entry that is nearest to none stays.  ``error`` is the squared distance that is left.

    Vectors that are null or hold a null or non-finite component are left out.  Shorter vectors end in zeros, as all do
    if the length is no multiple of ``parts``.  With fewer vectors than ``entries`` the codebooks are as short; no vectors give no rows.  Repeated rows each count
    and each return.  Rows without an id come last when codebooks are started.  Scaled components are limited to a size at which all
    sums fit 64 bits (65,536 before scaling, for parts of 16).
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(vector_col))
    size = -(-(usable.agg(F.max(F.size(vector_col))).first()[0] or 1) // parts) or 1
    limit = (1 << 30) // (1 << (size - 1).bit_length())
    rows = usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled_floor(vector_col, scale, limit).alias("vector")).checkpoint()
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    start = matrix(first["vector"], parts * size).reshape(-1, parts, size).transpose(1, 0, 2)
    books = Codebooks(np.ascontiguousarray(start))
    for _ in range(rounds if len(first) else 0):
        shared = spark.sparkContext.broadcast(books)
        sums = rows.select("vector").mapInArrow(_sums(shared), "slot long, n long, sums array<long>")
        # At most one row for each entry comes back.
        moved = sums.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).toArrow()
        new = books.entries.copy()
        new.reshape(-1, size)[moved["slot"].to_numpy()] = matrix(moved["sums"], size) // moved["n"].to_numpy()[:, None]
        books = Codebooks(new)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, codes array<int>, error long"
    return rows.mapInArrow(_encode(spark.sparkContext.broadcast(books)), schema), books
