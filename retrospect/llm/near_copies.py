"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

1. Equal texts are folded into one, by two 64-bit hashes of their words.
2. A signature keeps, for each register, the shingle that arrives there first.
   Arrivals of a shingle form a Poisson process whose rate is its weight, so two
   signatures agree in a register with the probability Jaccard similarity.  A
   shingle is dropped once its next arrival comes after all registers are taken.
   With equal weights that similarity is the Jaccard similarity of the sets, which step 4
   verifies.  Texts that repeat shingles get a second signature, weighted by their counts.
3. Documents that agree in a whole band of registers are candidates.  Each links to
   the smallest document of its band, which keeps the number of links
   linear, and connected candidates form a cluster.
4. Within a cluster shingle sets are compared exactly.  Large clusters are cut into
   blocks, and every two blocks meet in some task, so that no task holds a whole cluster and no
   pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retrospect.llm.connected import components, spread
from retrospect.llm.frames import parts_for
from retrospect.llm.text import LOWER, NORMAL_WORD, Words, blocks, find_words, mix, span_hashes, window_hashes

BANDS, BAND = 20, 5


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct run of ``length`` words; a shorter text is one shingle."""
    hashes = words.hashes()
    at, found = window_hashes(words, hashes, length)
    counts = words.counts()
    first = np.searchsorted(words.rows, np.arange(len(counts)))
    short = np.flatnonzero((counts > 0) & (counts < length))
    rows = np.concatenate([words.rows[at], short])
    found = np.concatenate([found, span_hashes(hashes, first[short], first[short] + counts[short])])
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))) if len(rows) else np.zeros(0, np.int64)
    return rows[heads], found[heads], np.diff(np.append(heads, len(rows)))


def signatures(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The first shingle to arrive at each register of each of ``n`` rows."""
    times, owner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    active, clock, turn = np.arange(len(rows)), np.zeros(len(rows)), 0
    while len(active):
        turn += 1
        draw = mix(shingles[active] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        clock = clock - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2**53) / weights[active]
        place = rows[active] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, place, clock)
        won = times[place] == clock
        owner[place[won]] = shingles[active[won]]
        last = times.reshape(n, registers).max(axis=1)
        going = clock < last[rows[active]]
        active, clock = active[going], clock[going]
    return owner.reshape(n, registers)


def _bands(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the bands of each of ``n`` rows."""
    found = signatures(rows, shingles, weights, n, BANDS * BAND)
    ends = np.arange(BAND, found.size + 1, BAND)
    return mix(span_hashes(found.ravel(), ends - BAND, ends) + np.tile(np.arange(BANDS, dtype=np.uint64), n)).reshape(n, BANDS)


def _prints(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column(1)):
                words = find_words(LOWER[data], offsets, NORMAL_WORD)
                counts = words.counts()
                kept = np.flatnonzero(counts)
                hashes = words.hashes()
                starts = np.searchsorted(words.rows, kept)
                whole = [span_hashes(h, starts, starts + counts[kept]).view(np.int64) for h in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
                rows, shingles, times = _shingles(words, length)
                # Where nothing repeats, both signatures are the same.
                repeating = np.unique(rows[times > 1])
                again = np.isin(rows, repeating)
                weighted = _bands(np.searchsorted(repeating, rows[again]), shingles[again], 1 + np.log(times[again]), len(repeating))
                owners = np.concatenate([kept, repeating])
                order = np.argsort(owners, kind="stable")
                bands = np.concatenate([_bands(rows, shingles, np.ones(len(rows)), last - first)[kept], weighted])[order]
                ends = BANDS * np.append(np.searchsorted(owners[order], kept), len(owners))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first).take(pa.array(kept)), *map(pa.array, whole),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                ], names=["id", "low", "high", "bands"])

    return run


def _shingle_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column(1)):
                rows, shingles, _ = _shingles(find_words(LOWER[data], offsets, NORMAL_WORD), length)
                ends = np.searchsorted(rows, np.arange(last - first + 1)) * 8
                sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(shingles)])
                cut = lambda c: batch.column(c).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([cut(0), cut(2), sets.cast(pa.binary())], names=["id", "cells", "shingles"])

    return run


def _verify(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cell", "ascending"), ("id", "ascending")])
        cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        links = []
        for a, b in zip(starts, np.append(starts[1:], len(cells))):
            sizes = np.array([len(s) for s in sets[a:b]])
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            numbers = np.unique(np.concatenate(sets[a:b]), return_inverse=True)[1]
            marked = np.zeros(numbers.max() + 1, bool)

            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                own = numbers[offsets[i] : offsets[i + 1]]
                rest = rest[np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i])]
                if not len(rest):
                    return rest
                marked[own] = True
                n = sizes[rest]
                ends = np.cumsum(n)
                shared = np.add.reduceat(marked[numbers[np.repeat(offsets[rest] - ends + n, n) + np.arange(ends[-1])]], ends - n, dtype=np.int64)
                marked[own] = False
                return rest[shared >= threshold * (n + sizes[i] - shared)]

            links.append((ids[a:b], ids[a:b][spread(b - a, similar)]))
        left, right = map(np.concatenate, zip(*links))
        return pa.table({"id": left, "to": right}).filter(pa.array(left != right))

    return run


def group_near_copies(docs: DataFrame, threshold: float = 0.8, length: int = 5, id_col: str = "doc_id", text_col: str = "text", block: int = 500) -> DataFrame:
    """(id, ``class_id``) for each document: the smallest id that near copies lead to, its own if it has none.

    Two documents are near copies if their sets of runs of ``length`` words have a
    Jaccard similarity of ``threshold`` or more; A-Z count as a-z and punctuation does not
    count.  At a similarity of 0.8 banding misses 4 pairs in 10,000, at 0.9 fewer than one in a million.

    Texts that are null or without words are in classes of their own.  Ids are unique integers; rows
    with a null id are left out.  Repeated rows get equal results.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    prints = texts.mapInArrow(_prints(length), "id long, low long, high long, bands array<long>").checkpoint()
    folded = prints.groupBy("low", "high").agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    banded = folded.select("first", F.explode(F.array_distinct("bands")).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first").alias("hub"), F.count("*").alias("n")).where("n > 1").select(F.col("band").alias("of"), "hub")
    clusters = components(banded.join(hubs, F.col("band") == F.col("of")).select("first", "hub")).checkpoint()
    # Blocks grow with the square root of the cluster, up to a size that one task can hold.
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n")).select(
        F.col("component").alias("of"), F.greatest(F.ceil(F.sqrt(F.col("n") / block)), F.ceil(F.col("n") / (40 * block))).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("own")))
    cells = clusters.join(sizes, F.col("component") == F.col("of")).withColumn("own", own).select(
        F.col("id").alias("member"), F.transform(others, lambda other: F.xxhash64("component", F.least("own", other), F.greatest("own", other))).alias("cells"))
    sets = texts.join(cells, F.col("id") == F.col("member")).select("id", "text", "cells").mapInArrow(_shingle_sets(length), "id long, cells array<long>, shingles binary")
    dealt = sets.select("id", "shingles", F.explode("cells").alias("cell")).withColumn("part", F.pmod("cell", F.lit(parts_for(spark))))
    links = dealt.groupBy("part").applyInArrow(_verify(threshold), "id long, to long")
    classes = components(links).select(F.col("id").alias("member"), "component")
    known = folded.select(F.col("low").alias("l"), F.col("high").alias("h"), "first").join(classes, F.col("first") == F.col("member"), "left").select(
        "l", "h", F.coalesce("component", "first").alias("class"))
    grouped = prints.select("id", "low", "high").join(known, (F.col("low") == F.col("l")) & (F.col("high") == F.col("h"))).select(F.col("id").alias("member"), "class")
    return texts.select("id").join(grouped.distinct(), F.col("id") == F.col("member"), "left").select(F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"))
