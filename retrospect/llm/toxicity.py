"""Toxicity scores from a chain of classifiers.

Categories are predicted one after the other, each by a linear model on the
distinct words of a text and the probabilities of the categories before it.  In training those
probabilities come from models that have not seen the row, so that a later
model learns how far to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retrospect.llm import linear
from retrospect.llm.frames import add_columns
from retrospect.llm.text import LOWER, NORMAL_WORD, blocks, find_words

BITS = 20


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of each distinct word of a row, in order of rows."""
    words = find_words(LOWER[data], offsets, NORMAL_WORD)
    both = np.unique(words.rows.astype(np.int64) << BITS | (words.hashes() >> np.uint64(64 - BITS)).astype(np.int64))
    return both >> BITS, both & (1 << BITS) - 1


@dataclass
class Chain:
    categories: list[str]
    words: list[np.ndarray]
    before: list[np.ndarray]
    offsets: list[float]

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        out = [np.zeros((0, len(self.categories)))]
        for first, last, data, offsets in blocks(texts):
            rows, features = word_features(data, offsets)
            p = np.zeros((last - first, len(self.categories)))
            for k, weights in enumerate(self.words):
                score = np.bincount(rows, weights[features], last - first) + p[:, :k] @ self.before[k] + self.offsets[k]
                p[:, k] = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
            out.append(p)
        return [pa.array(c) for c in np.concatenate(out).T]


def train(
    docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_col: str = "doc_id", text_col: str = "text", sample: int = 6000, folds: int = 2,
) -> Chain | None:
    """Fit one model per category, in order, on about ``sample`` labelled documents.

    Half of the sample, where there are enough, has the last category, so that
    rare words of it are learned; probabilities are those among such documents.
    ``categories`` names booleans over the columns of ``labels``; rows where one is null
    are left out.  Returns None when nothing is labelled.
    """
    known = labels.select(F.col(id_col).alias("of"), *[c.alias(f"c{i}") for i, c in enumerate(categories.values())]).dropna()
    last = f"c{len(categories) - 1}"
    counts = {r[last]: r["count"] for r in known.groupBy(last).count().collect()}
    if not counts:
        return None
    share = {k: 1_000_000 * sample / 2 / n + 1 for k, n in counts.items()}
    picked = known.where(F.pmod(F.xxhash64("of"), F.lit(1_000_000)) < F.when(F.col(last), share.get(True, 0.0)).otherwise(share.get(False, 0.0)))
    # The sample is bounded, so sending it to all tasks is safe however many labels there are.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(picked), F.col("id") == F.col("of")).drop("of").toArrow().sort_by("id")
    if not len(rows):
        return None
    examples = []
    for first, last, data, offsets in blocks(rows["text"]):
        at, features = word_features(data, offsets)
        examples += np.split(features, np.searchsorted(at, np.arange(1, last - first)))
    width, fold = 1 << BITS, np.arange(len(examples)) % folds
    before = np.zeros((len(examples), 0))
    chain = Chain(list(categories), [], [], [])
    fit = lambda some, y: linear.fit([some[i] for i in range(len(some))], y, 2, width + len(categories), passes=2, rate=0.3, absolute=1.0)
    for k in range(len(categories)):
        y = rows[f"c{k}"].to_numpy().astype(np.int64)
        full = [(np.append(f, width + np.arange(k)), np.append(np.ones(len(f)), before[i])) for i, f in enumerate(examples)]
        model = fit(full, y)
        gap = (model.weights[:, 1] - model.weights[:, 0]).astype(np.float64)
        chain.words.append(gap[:width].astype(np.float32))
        chain.before.append(gap[width : width + k])
        chain.offsets.append(float(model.offsets[1] - model.offsets[0]))
        if k + 1 < len(categories):
            unseen = np.zeros(len(examples))
            for j in range(folds):
                train_on, rest = np.flatnonzero(fold != j), np.flatnonzero(fold == j)
                if len(train_on) and len(rest):
                    part = fit([full[i] for i in train_on], y[train_on])
                    unseen[rest] = linear.softmax(part.scores([full[i] for i in rest]))[:, 1]
            before = np.column_stack([before, unseen])
    return chain


def score(docs: DataFrame, chain: Chain | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Appends the probability of each category, replacing columns of the same name.

    Null and empty texts get the probabilities of a text without words.  Without a chain ``docs`` come back as they are.
    """
    if chain is None:
        return docs if keep is None else docs.select(*keep)
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    return add_columns(docs, [text_col], {c: T.DoubleType() for c in chain.categories}, lambda texts: shared.value.predict(texts), keep)
