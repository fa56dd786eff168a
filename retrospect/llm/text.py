"""Array views of text columns, shared by the corpus operators.

A block is a run of rows whose UTF-8 bytes lie in one array.  Words are found
and hashed for the whole block at once; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Words are runs of anything but ASCII white space.
PLAIN_WORD = np.array([b not in SPACES for b in range(256)])
# Words are runs of digits, lower-case letters and non-ASCII bytes.
NORMAL_WORD = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rolling polynomial (Rabin-Karp) hashes, modulo 2**64, of values[start:end].

    Starts and ends ascend.  Work goes piece by piece, so temporary arrays stay
    small however long the input is.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        piece = values[base : ends[last - 1]]
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return out


@dataclass
class Words:
    """Words of a block: byte range, and the row each belongs to."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes_of_bytes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.offsets) - 1)


def span_hashes_of_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        codes = _BYTE_CODES[data[base : ends[last - 1]]]
        out[first:last] = span_hashes(codes, starts[first:last] - base, ends[first:last] - base)
        first = last
    return out


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes within each row."""
    inside = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets[:-1]] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets[1:]] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, starts, ends, rows)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0 or column.null_count == len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole rows of about ``limit`` bytes; a longer row is a run of its own."""
    data, offsets = column_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def window_hashes(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``length`` words that lies in one row."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.rows[: len(hashes) - length + 1] == words.rows[length - 1 :])
    return at, span_hashes(hashes, at, at + length)


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:-1]) > 0


def cut_words(words: Words, gone: np.ndarray) -> pa.Array:
    """The text of each row without the words marked ``gone`` and the separators after them."""
    row_ends = words.offsets[words.rows + 1]
    next_starts = np.append(words.starts[1:], 0)
    same_row = np.append(words.rows[1:] == words.rows[:-1], False)
    after = np.where(same_row, next_starts, row_ends)
    steps = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(steps, words.starts[gone], 1)
    np.add.at(steps, after[gone], -1)
    kept = np.cumsum(steps[:-1]) == 0
    sums = np.concatenate([[0], np.cumsum(kept)])
    data = words.data if kept.all() else words.data[kept]
    return pa.LargeStringArray.from_buffers(len(words.offsets) - 1, pa.py_buffer(sums[words.offsets]), pa.py_buffer(np.ascontiguousarray(data)))
