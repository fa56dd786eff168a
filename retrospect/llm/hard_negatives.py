"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels that score almost as high.

A score is the inner product of two vectors of whole numbers.  Every row stores its angles to a few reference directions.
By the triangle inequality on the sphere they enclose its angle to an anchor, and with both lengths its score.
Rows lie in windows of similar angles; a window is scored only where these bounds overlap the scores that an anchor still looks for.

Anchors and rows are dealt into blocks, and each block of anchors meets each block of rows in a task of its own, so no task depends on
the size of a label.  Only the few best rows of each anchor leave a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retrospect.llm.integer_vectors import is_finite, matrix, products, scaled_floor

WINDOW = 256
NOTHING = -(1 << 62)
#: Error of a stored angle, in radians; more than single precision and the arc cosine near 0 can add up to.
SLACK = 1e-5


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))


def _angles(shared):
    """Adds each vector's angles to the reference directions."""

    def run(batches):
        for batch in batches:
            references = shared.value
            x = matrix(batch.column("vector"), references.shape[1]).astype(np.float64)
            # A vector of zeros, which has no direction, counts as at a right angle to all others.
            scale = np.maximum(_lengths(x)[:, None] * _lengths(references), 1e-300)
            angles = np.arccos(np.clip(x @ references.T / scale, -1, 1)).astype(np.float32)
            offsets = pa.array(np.arange(len(x) + 1) * angles.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(angles.ravel()))], names=[*batch.schema.names, "angles"])

    return run


def _floats(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


@dataclass
class Rows:
    """Rows of a block in windows of one label and similar angles; within a window by ascending id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    angles: tuple[np.ndarray, np.ndarray]
    lengths: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, labels: np.ndarray, width: int) -> Rows:
        ids, vectors, angles = table["id"].to_numpy(), matrix(table["vector"], width), _floats(table["angles"])
        order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), labels))
        first = np.append(True, np.diff(labels[order]) != 0)
        within = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        window = np.cumsum(first | (within % WINDOW == 0)) - 1
        order = order[np.lexsort((ids[order], window))]
        starts = np.searchsorted(window, np.arange(window[-1] + 1))
        span = lambda x: (np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts))
        return cls(ids[order], labels[order], vectors[order], starts, np.append(starts[1:], len(order)), span(angles[order]), span(_lengths(vectors[order])))

    def bounds(self, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor can have in each window."""
        least, most = np.zeros((len(angles), len(self.starts))), np.full((len(angles), len(self.starts)), np.pi)
        for own, low, high in zip(angles.T[:, :, None], self.angles[0].T, self.angles[1].T):
            least = np.maximum(least, np.maximum(own - high, low - own) - SLACK)
            most = np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low) + SLACK)
        shortest, longest = (lengths[:, None] * n for n in self.lengths)
        highest, lowest = np.cos(least), np.cos(np.maximum(most, least))
        slack = 1 + 1e-9 * longest
        return np.where(lowest < 0, longest, shortest) * lowest - slack, np.where(highest > 0, longest, shortest) * highest + slack


def _common(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """The labels of both tables as numbers, and the length of the longest vector."""
    labels = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).combine_chunks().dictionary_encode()
    labels = (labels.combine_chunks() if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
    return labels[: len(left)], labels[len(left) :], width


def _first(groups: list[np.ndarray], scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` of each group by descending score, then ascending id."""
    order = np.lexsort((ids, -scores, *groups[::-1]))
    new = np.append(True, np.any([np.diff(g[order]) != 0 for g in groups], axis=0))[: len(order)]
    at = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[at < n]


def _positives(n: int):
    """The ``n`` best rows of the same label for each anchor of a block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            own, labels, width = _common(anchors, rows)
            ids, x, table = anchors["id"].to_numpy(), matrix(anchors["vector"], width), Rows.of(rows, labels, width)
            _, highest = table.bounds(_floats(anchors["angles"]), _lengths(x))
            best = np.full((len(ids), n), NOTHING)
            for w in np.argsort(-highest.max(axis=0), kind="stable"):
                window = slice(table.starts[w], table.ends[w])
                asking = np.flatnonzero((own == table.labels[window.start]) & (highest[:, w] >= best[:, 0]))
                scores = products(x[asking], table.vectors[window])
                scores[ids[asking][:, None] == table.ids[window]] = NOTHING
                best[asking] = np.sort(np.concatenate([best[asking], scores], axis=1), axis=1)[:, -n:]
                a, r = np.nonzero((scores >= best[asking, 0][:, None]) & (scores > NOTHING))
                some = _first([a], scores[a, r], table.ids[window][r], n)
                found.append((asking[a[some]], scores[a[some], r[some]], table.ids[window][r[some]]))
        a, score, other = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        some = _first([a], score, other, n)
        return pa.table({"anchor": ids[a[some]] if len(some) else a, "id": other[some], "score": score[some]})

    return run


def _negatives(n: int, percent: int):
    """The ``n`` best rows of other labels for each anchor of a block and each of its positives."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            own, labels, width = _common(anchors, rows)
            x, table = matrix(anchors["vector"], width), Rows.of(rows, labels, width)
            limits = matrix(anchors["scores"])
            # Scores from ``floors`` to ``limits`` count; a positive with a negative score has no such range.
            limits[np.arange(limits.shape[1]) >= pc.list_value_length(anchors["scores"]).to_numpy()[:, None]] = -1
            floors = np.where(limits < 0, 0, -(-limits * percent // 100))
            lowest, highest = table.bounds(_floats(anchors["angles"]), _lengths(x))
            for w, (start, end) in enumerate(zip(table.starts, table.ends)):
                overlaps = ((highest[:, w, None] >= floors) & (lowest[:, w, None] <= limits)).any(axis=1)
                asking = np.flatnonzero((own != table.labels[start]) & overlaps)
                scores = products(x[asking], table.vectors[start:end])
                a, r = np.nonzero((scores >= floors[asking].min(axis=1)[:, None]) & (scores <= limits[asking].max(axis=1)[:, None]))
                score, other, a = scores[a, r], table.ids[start:end][r], asking[a]
                for k in range(limits.shape[1]):
                    fits = np.flatnonzero((score <= limits[a, k]) & (score >= floors[a, k]))
                    fits = fits[_first([a[fits]], score[fits], other[fits], n)]
                    found.append((a[fits], np.full(len(fits), k), score[fits], other[fits]))
        a, k, score, other = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        some = _first([a, k], score, other, n)
        anchor = anchors["id"].to_numpy()[a[some]] if len(some) else a
        return pa.table({"anchor": anchor, "positive": k[some].astype(np.int32), "id": other[some], "score": score[some]})

    return run


def _best(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, references: int = 16,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", anchor_block: int = 2_000, row_block: int = 8_000,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    Components become floor(scale * x).  The positives of an anchor are the ``positives`` other rows of its label with the highest
    scores.  For each, the ``negatives`` highest-scoring rows of other labels follow whose score is at least ``percent`` per cent of the
    positive's and no higher than it; equal scores go by ascending id.  Fewer are returned where there are fewer.

    Rows without an id or a label, and vectors that are null or hold a null or non-finite component, take no part.  Ids are
    unique integers.  Shorter vectors count as if they ended in zeros.  Scaled components are limited to a size at which scores fit 64 bits.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(vector_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    width, count, asked = usable.agg(F.max(F.size(vector_col)), F.count("*"), F.count_if(anchor)).first()
    limit = min(int((2**61 / max(1, width or 0)) ** 0.5), 2**31 - 1)
    whole = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled_floor(vector_col, scale, limit).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asks"))
    directions = matrix(whole.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(references).toArrow()["vector"], width or 1)
    shared = spark.sparkContext.broadcast(directions if len(directions) else np.zeros((1, width or 1)))
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    rows = whole.mapInArrow(_angles(shared), f"{names}, angles array<float>").checkpoint()

    row_blocks, anchor_blocks = -(-count // row_block) or 1, -(-asked // anchor_block) or 1
    block = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("id", "label", "vector", "angles", block(1, row_blocks).alias("r"), every(anchor_blocks).alias("a"))
    asking = rows.where("asks").select("id", "label", "vector", "angles")
    # New column identities, as anchors and rows come from one table.
    meet = lambda asking: asking.toDF(*[f"c{i}" for i in range(len(asking.columns))]).toDF(*asking.columns).select("*", block(2, anchor_blocks).alias("a"), every(row_blocks).alias("r")).groupBy("a", "r").cogroup(dealt.groupBy("a", "r"))

    near = _best(meet(asking).applyInArrow(_positives(positives), "anchor long, id long, score long"), ["anchor"], positives)
    # A short list for each anchor, best first.
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")).checkpoint()
    asking = asking.join(near, F.col("id") == F.col("anchor")).select("id", "label", "vector", "angles", F.col("near.score").alias("scores"))
    far = _best(meet(asking).applyInArrow(_negatives(negatives, percent), "anchor long, positive int, id long, score long"), ["anchor", "positive"], negatives)
    known = near.select(F.col("anchor").alias("anchor_id"), F.posexplode("near").alias("place", "found"))
    return far.join(known, (F.col("anchor") == F.col("anchor_id")) & (F.col("positive") == F.col("place"))).select(
        "anchor_id", F.col("found.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("found.score").alias("positive_score"), F.col("score").alias("negative_score"))
