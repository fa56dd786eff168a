"""Language identification from character n-grams.

A document's features are its character pairs and triples, hashed, weighted by
their share of the text and by inverse document frequency.  Frequencies come from
all training documents; the classifier itself is fitted on a bounded sample, the
same number of documents of each language where there are enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retrospect.llm import linear
from retrospect.llm.frames import add_columns
from retrospect.llm.text import blocks

BITS = 17
SCALE = 30.0


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each row, pairs and triples in turn at each character, and where rows start in them.

    Beyond the end of its row a pair or triple has zeros.
    """
    # The dotted capital I is the one letter whose lower case has two characters, and that of sigma depends on what follows.
    text = data.tobytes().decode("utf-8", "replace").replace("\u0130", "i").replace("\u03a3", "\u03c3").lower()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    heads = np.cumsum((data & 0xC0) != 0x80)
    at = np.concatenate([[0], heads])[offsets]
    second, third = (np.append(points[k:], np.zeros(min(k, len(points)), np.uint32)) for k in (1, 2))
    ends = at[1:][at[1:] > 0]
    second[ends - 1] = third[ends - 1] = 0
    third[np.maximum(ends - 2, 0)] = 0
    pairs = points * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77)
    triples = pairs * np.uint32(0xC2B2AE3D) + third * np.uint32(0x27D4EB2F)
    both = np.empty((len(points), 2), np.uint32)
    both[:, 0] = (pairs ^ (pairs >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
    both[:, 1] = (triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
    return both.ravel(), 2 * at


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have each feature, in slices that Spark can add up."""
    counts, place, n = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        for first, last, data, offsets in blocks(batch.column(0)):
            features, at = ngrams(data, offsets)
            n += last - first
            for a, b in zip(at[:-1], at[1:]):
                f, order = features[a:b], np.arange(b - a)
                place[f] = order
                counts[f[place[f] == order]] += 1  # the last occurrence of each
    if n:
        slices = np.append(counts, np.resize(n, 1 << 10)).reshape(-1, 1 << 10)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array([s.tobytes() for s in slices], pa.binary())], names=["slice", "counts"])


def _add_slices(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 10, np.int64)
    for batch in batches:
        for counts in batch.column("counts").to_pylist():
            total += np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["slice", "counts"])


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, added up by themselves so that other rows leave no rounding error."""
    sums = np.add.reduceat(np.append(values, np.float32(0)).astype(np.float64), at[:-1])
    return np.where(np.diff(at) > 0, sums, 0.0)


@dataclass
class LanguageModel:
    languages: list[str]
    linear: linear.LinearModel
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        best, sure = [], []
        for _, _, data, offsets in blocks(texts):
            features, at = ngrams(data, offsets)
            # One language at a time keeps the arrays small.
            sums = np.stack([_sums(w[features], at) for w in self.weights], axis=1)
            scores = self.linear.offsets + sums / np.maximum(np.diff(at), 1)[:, None]
            p = self.linear.probabilities(scores)
            best.append(p.argmax(axis=1))
            sure.append(p.max(axis=1))
        names = np.array(self.languages, object)
        best = np.concatenate([np.zeros(0, np.int64), *best])
        return [pa.array(names[best], pa.string()), pa.array(np.concatenate([np.zeros(0), *sure]), pa.float64())]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 6000) -> LanguageModel | None:
    """Learn from all rows with a language: document frequencies from all texts, weights from about ``sample`` of them.

    A fifth of the sample is kept from training and sets the temperature.
    Returns None when no row has both a text and a language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    slices = rows.select("text").mapInArrow(_document_counts, "slice int, counts binary").groupBy("slice").applyInArrow(_add_slices, "slice int, counts binary")
    found = np.frombuffer(b"".join(r.counts for r in sorted(slices.collect(), key=lambda r: r.slice)), np.int64)
    inverse = np.log((1 + found[1 << BITS]) / (1 + found[: 1 << BITS])) + 1
    limit = 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(limit * sample / len(languages) / counts[lang]) + 1)])
    picked = rows.where(F.pmod(F.xxhash64("id", "lang"), F.lit(limit)) < share[F.col("lang")]).select("id", "lang", "text").toArrow()
    # In an order of its own, as rows arrive in that of files and tasks.
    picked = picked.sort_by([("id", "ascending"), ("lang", "ascending"), ("text", "ascending")])
    examples = []
    for _, _, data, offsets in blocks(picked["text"]):
        features, at = ngrams(data, offsets)
        for a, b in zip(at[:-1], at[1:]):
            f, n = np.unique(features[a:b], return_counts=True)
            examples.append((f, SCALE * n / max(b - a, 1) * inverse[f]))
    classes = np.array([languages.index(x) for x in picked["lang"].to_pylist()], np.int64)
    kept = np.arange(len(classes)) % 5 == 4
    model = linear.fit([examples[i] for i in np.flatnonzero(~kept)], classes[~kept], len(languages), 1 << BITS)
    linear.calibrate(model, model.scores([examples[i] for i in np.flatnonzero(kept)]), classes[kept])
    return LanguageModel(languages, model, np.ascontiguousarray((SCALE * inverse[:, None] * model.weights).T.astype(np.float32)))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Appends ``lang_pred`` and ``score`` (0 to 1), replacing columns of the same name.

    ``und`` with score 0 stands for a text that is null or has no letter, and for every text when there is no model.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    unknown = ~F.coalesce(F.col("has a letter"), F.lit(False))
    read = docs.withColumn("has a letter", F.col(text_col).rlike(r"\p{L}"))
    if model is None:
        return read.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": T.StringType(), "score": T.DoubleType()}
    made = add_columns(read, [text_col], added, lambda texts: shared.value.predict(texts), [*keep, "has a letter"])
    return made.select(*keep, *[F.when(unknown, other).otherwise(F.col(c)).alias(c) for c, other in (("lang_pred", "und"), ("score", 0.0))])


def is_held_out(id_col: str | Column = "doc_id") -> Column:
    """A fixed quarter of the documents, by checksum of the id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
