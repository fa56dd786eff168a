"""Removal of passages that an earlier document already has.

Every window of ``length`` consecutive words gets a rolling (Rabin-Karp) hash.
Spark gathers equal hashes and finds the smallest document of each; every later
document loses the words that such windows cover, so neighbouring windows merge
into the longest intervals.

Hashes travel packed, thousands to a row, together with the places they come
from.  Before the shuffle each block of documents keeps one document for each
hash, so a passage that a third of all documents share costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retrospect.llm.frames import parts_for, plain_names, widened
from retrospect.llm.text import PLAIN_WORD, blocks, covered, cut_words, find_words, window_hashes

BLOCK = 4 << 20


def _pack(docs: np.ndarray, places: np.ndarray) -> bytes:
    """Document ids and word positions as compressed differences."""
    parts = np.diff(docs, prepend=0).tobytes() + np.diff(places.astype(np.int32), prepend=np.int32(0)).tobytes()
    return zstandard.compress(parts, 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = zstandard.decompress(packed)
    n = len(raw) // 12
    return np.cumsum(np.frombuffer(raw, np.int64, n)), np.cumsum(np.frombuffer(raw, np.int32, n, 8 * n), dtype=np.int32)


def _slices(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part number with the rows that have it, in their order."""
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part, kind="stable")
    sorted_parts = part[order]
    starts = np.flatnonzero(np.diff(sorted_parts, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(part)]):
        yield int(sorted_parts[a]), order[a:b]


def _hash_windows(length: int, parts: int):
    names = ["part", "hashes", "places"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in blocks(batch.column(1), BLOCK):
                words = find_words(data, offsets, PLAIN_WORD)
                at, hashes = window_hashes(words, words.hashes(), length)
                if not len(at):
                    continue
                docs = ids[first:last][words.rows[at]]
                places = at - np.searchsorted(words.rows, words.rows[at])
                # Rows ascend by id, so the first of equal hashes has the smallest.
                order = np.argsort(hashes, kind="stable")
                heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
                smallest = np.empty(len(order), np.int64)
                smallest[order] = np.repeat(docs[order[heads]], np.diff(heads, append=len(order)))
                sent = np.flatnonzero(docs == smallest)
                known = np.flatnonzero(docs != smallest)
                rows = [(p, hashes[sent[k]].tobytes(), _pack(docs[sent[k]], places[sent[k]]))
                        for p, k in _slices((hashes[sent] % np.uint64(parts)).astype(np.int64))]
                if len(known):
                    rows.append((int(ids[first] % parts), None, _pack(docs[known], places[known])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=names)

    return run


def _later_places(groups: int):
    """Of one part of the hashes, the places whose window starts in a smaller document too, by group of documents."""

    def run(table: pa.Table) -> pa.Table:
        found, hashes, docs, places = [], [], [], []
        for h, packed in zip(table["hashes"].to_pylist(), table["places"].to_pylist()):
            d, p = _unpack(packed)
            if h is None:
                found.append((d, p))
            else:
                hashes.append(np.frombuffer(h, np.uint64))
                docs.append(d)
                places.append(p)
        if hashes:
            hashes, docs, places = map(np.concatenate, (hashes, docs, places))
            order = np.argsort(hashes)
            heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
            docs, places = docs[order], places[order]
            smallest = np.repeat(np.minimum.reduceat(docs, heads), np.diff(heads, append=len(docs)))
            later = docs > smallest
            found.append((docs[later], places[later]))
        docs, places = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        rows = [(p, _pack(docs[k], places[k])) for p, k in _slices(docs % groups)]
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "places": pa.array([r[1] for r in rows], pa.binary())})

    return run


def _cut(length: int, id_at: int, text_at: int, stay: list[int], names: list[str]):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        texts, ids = docs[f"c{text_at}"], docs[f"c{id_at}"]
        keys = ids.fill_null(-1).to_numpy()
        gone = [_unpack(x) for x in found["places"].to_pylist()]
        gone_docs, places = (np.concatenate(x) for x in zip(*gone)) if gone else (np.zeros(0, np.int64), np.zeros(0, np.int32))
        order = np.argsort(gone_docs, kind="stable")
        gone_docs, places = gone_docs[order], places[order]
        counts, removed, kept = [], [], []
        for first, last, data, offsets in blocks(texts):
            words = find_words(data, offsets, PLAIN_WORD)
            row_starts = np.searchsorted(words.rows, np.arange(last - first))
            a, b = (np.searchsorted(gone_docs, keys[first:last], side) for side in ("left", "right"))
            n = b - a
            picked = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
            starts = np.repeat(row_starts, n) + places[picked]
            cut = covered(len(words.starts), starts, length)
            counts.append(words.counts())
            removed.append(np.bincount(words.rows[cut], minlength=last - first))
            kept.append(cut_words(words, cut).cast(pa.string()))
        text = pa.chunked_array(kept, pa.string()) if kept else pa.chunked_array([[]], pa.string())
        text = pa.compute.if_else(texts.is_null(), pa.scalar(None, pa.string()), text)
        made = {text_at: text}
        numbers = [pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64)) for x in (counts, removed)]
        return pa.table([*[made.get(i, docs[f"c{i}"]) for i in stay], *numbers], names=names)

    return run


def remove_repeats(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words covered by windows that a document with a smaller id has too.

    Words are runs of anything but ASCII white space, compared as they are, and
    windows are judged on the input.  Repeats inside one document stay.  Texts
    with nothing to remove come back unchanged.  Appends ``n_words`` and
    ``n_removed`` (longs), which replace columns of the same name.

    Null and empty texts have no words and stay as they are.  Rows with a null
    id are returned unchanged.  Ids are integers and unique; repeated rows get
    equal results.  An empty table gives an empty table.
    """
    parts, groups = parts_for(docs.sparkSession), parts_for(docs.sparkSession, 1)
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    stay, schema = widened(docs, {"n_words": T.LongType(), "n_removed": T.LongType()})
    plain = plain_names(docs)
    ids = F.col(f"c{id_at}").cast("long")
    windows = plain.select(ids.alias("id"), f"c{text_at}").where("id is not null").mapInArrow(
        _hash_windows(length, parts), "part int, hashes binary, places binary")
    found = windows.groupBy("part").applyInArrow(_later_places(groups), "part int, places binary")
    dealt = plain.withColumn("part", F.coalesce(F.pmod(ids, F.lit(groups)), F.lit(-1)).cast("int"))
    cut = dealt.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(_cut(length, id_at, text_at, stay, schema.names), schema)
    return cut.toDF(*[docs.columns[i] for i in stay], "n_words", "n_removed")
