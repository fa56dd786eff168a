"""Benchmark decontamination: find the benchmark passages that documents contain.

The windows of the benchmark go to every task as a sorted table of hashes.
Documents are scanned with no shuffle; every hit is compared word by word
before it counts.  A benchmark larger than ``part_bytes`` is dealt into parts
of about that size.  Each part has tasks of its own that scan all documents, so a
task holds one part however large the benchmark is, and what the parts find is put together by document.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retrospect.llm.frames import add_columns
from retrospect.llm.text import LOWER, NORMAL_WORD, blocks, column_bytes, find_words, window_hashes


class BenchmarkWindows:
    """Different windows of benchmark items by length: sorted hashes, the words of each, and the list of its items."""

    def __init__(self, ids: list[str | None], texts: pa.Array, length: int):
        data, offsets = column_bytes(texts)
        data = LOWER[data]
        words = find_words(data, offsets, NORMAL_WORD)
        self.tokens = [data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
        # Windows of one passage share one list of items, so a document looks at it once.
        self.lists = [frozenset([i] if i is not None else []) for i in ids]
        shared: dict[frozenset, int] = {}
        hashes, counts = words.hashes(), words.counts()
        firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.by_length = {}
        for n in sorted({min(int(c), length) for c in counts if c}):
            at, h = window_hashes(words, hashes, n)
            # A window shorter than ``length`` is a whole item.
            whole = np.ones(len(at), bool) if n == length else (counts[words.rows[at]] == n) & (firsts[words.rows[at]] == at)
            at, h = at[whole], h[whole]
            order = np.argsort(h, kind="stable")  # items stay in their order
            at, h, rows = at[order], h[order], words.rows[at[order]]
            start = np.flatnonzero(np.append(True, h[1:] != h[:-1])[: len(h)])
            end = np.append(start[1:], len(h))
            lists = rows[start].copy()
            for i in np.flatnonzero(rows[start] != rows[end - 1]):
                items = frozenset(ids[r] for r in rows[start[i] : end[i]].tolist() if ids[r] is not None)
                if items not in shared:
                    shared[items] = len(self.lists)
                    self.lists.append(items)
                lists[i] = shared[items]
            self.by_length[n] = h[start], at[start], lists


def _scan(shared):
    """Number of words, places of those in benchmark passages, and items of these for each text."""

    def run(texts: pa.Array) -> list[pa.Array]:
        windows: BenchmarkWindows = shared.value
        counts, hits, items = [], [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for first, last, data, offsets in blocks(texts):
            data = LOWER[data]
            words = find_words(data, offsets, NORMAL_WORD)
            counts.append(words.counts())
            word_hashes = words.hashes()
            row_starts = np.searchsorted(words.rows, np.arange(last - first))
            places: dict[int, set[int]] = {}
            found: dict[int, set[int]] = {}
            for n, (known, known_at, lists) in windows.by_length.items():
                at, h = window_hashes(words, word_hashes, n)
                low = np.minimum(np.searchsorted(known, h), len(known) - 1)
                hit = np.flatnonzero(known[low] == h)
                for a, i in zip(at[hit].tolist(), low[hit].tolist()):
                    b = known_at[i]
                    if windows.tokens[b : b + n] == [data[s:e].tobytes() for s, e in zip(words.starts[a : a + n], words.ends[a : a + n])]:
                        row = int(words.rows[a])
                        places.setdefault(row, set()).update(range(a - row_starts[row], a - row_starts[row] + n))
                        found.setdefault(row, set()).add(int(lists[i]))
            for row, inside in places.items():
                hits[first + row] = sorted(inside)
                items[first + row] = sorted(frozenset().union(*[windows.lists[k] for k in found[row]]))
        n_words = np.concatenate([np.zeros(0, np.int64), *counts])
        return [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return run


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, text_col: str = "text", keep: list[str] | None = None,
    item_col: str = "item_id", item_text_col: str = "text", part_bytes: int = 8 << 20,
) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    A-Z count as a-z; words are runs of digits, letters and non-ASCII
    characters.  A passage is ``length`` consecutive words of an item, or the
    whole item if it has fewer.  Appends to the columns ``keep`` (all by
    default): ``n_words`` and ``n_hit`` (longs), ``items`` (sorted ids, as strings, of
    the items with passages in the document); these replace columns of the same name.

    Null and empty texts have no words.  Items without words match nothing; the
    words that an item with a null id matches count, its id does not.  Repeated
    items and rows change nothing.  With an empty benchmark nothing is hit.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items")]
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / part_bytes) or 1
    hits, found = "places of hits", "items found"
    added = {"n_words": T.LongType(), hits: T.ArrayType(T.IntegerType()), found: T.ArrayType(T.StringType())}

    def scan(rows: DataFrame, part: int, keep: list[str]) -> DataFrame:
        some = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(BenchmarkWindows(some["id"].to_pylist(), some["text"], length))
        return add_columns(rows, [text_col], added, _scan(shared), keep)

    if parts == 1:
        done = scan(docs, 0, keep)
    else:
        row = "row of scan"
        rows = docs.select(*[f"`{c}`" for c in dict.fromkeys([*keep, text_col])]).withColumn(row, F.monotonically_increasing_id()).checkpoint()
        each = [scan(rows, part, [row]) for part in range(parts)]
        # The first part tells the number of words; of the others only hits matter.
        every = functools.reduce(DataFrame.union, [each[0], *[e.where(F.size(hits) > 0) for e in each[1:]]])
        together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        summed = every.groupBy(F.col(row).alias("scanned")).agg(F.max("n_words").alias("n_words"), together(hits), together(found))
        done = rows.select(*[f"`{c}`" for c in keep], row).join(summed, F.col(row) == F.col("scanned"))
    return done.select(*[f"`{c}`" for c in keep], "n_words", F.size(hits).cast("long").alias("n_hit"), F.col(found).alias("items"))
