from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retrospect.llm import hard_negatives
from retrospect.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, score int, r int"


def by_hand(rows, anchors, positives, negatives, percent, scale):
    """The same lists from all scores."""
    x = np.floor(scale * np.array([v for _, v, _ in rows])).astype(int)
    found = set()
    for a, (anchor, _, label) in enumerate(rows):
        if anchor not in anchors:
            continue
        ranked = sorted(((-int(x[a] @ x[b]), i, other) for b, (i, _, other) in enumerate(rows) if i != anchor))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and percent * -score <= 100 * -r[0] <= 100 * -score]
            found |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equal_to_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "WINDOW", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    vectors = np.round(centres[rng.integers(0, 5, 300)] + spread * rng.normal(size=(300, 6)), 1) * rng.choice([0.2, 1, 3], (300, 1))
    vectors[40:70] = vectors[20]  # a large group of ties
    rows = [(i, v.tolist(), "abc"[rng.integers(0, 3)]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*r, None, 1) for r in rows], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 4, 3, 70, 16, references=4, anchor_block=12, row_block=70)
    assert found.count() == found.distinct().count()
    assert {tuple(r) for r in found.collect()} == by_hand(rows, range(0, 300, 10), 4, 3, 70, 16)


def test_windows_out_of_reach_are_not_scored(spark, monkeypatch):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 8, 2000)
    x = np.round(100 * (4 * np.eye(8)[label] + 0.1 * rng.normal(size=(2000, 8)))).astype(np.int64)
    unit = np.eye(8) * 100
    angles = np.arccos(x @ unit.T / (np.linalg.norm(x, axis=1)[:, None] * 100))
    order = np.argsort(label, kind="stable")
    import pyarrow as pa

    table = pa.table({"id": np.arange(2000), "vector": pa.array(x[order].tolist()), "angles": pa.array(angles[order].tolist())})
    rows = hard_negatives.Rows.of(table, label[order], 8)
    low, high = rows.bounds(angles[:50], np.linalg.norm(x[:50], axis=1))
    scores = x[:50] @ rows.vectors.T
    for w, (a, b) in enumerate(zip(rows.starts, rows.ends)):
        assert (scores[:, a:b] >= low[:, w, None]).all() and (scores[:, a:b] <= high[:, w, None]).all()
    best = scores.max(axis=1, keepdims=True)
    assert (high < 0.8 * best).mean() > 0.8


def test_odd_rows(spark):
    nan = float("nan")
    rows = [
        (0, [1.0, 0.0], "a"), (1, [1.0], "a"), (2, [1.0, 0.0, 0.0], "b"), (3, None, "b"), (4, [nan, 1.0], "b"), (5, [1.0, None], "b"),
        (6, [1.0, 0.0], None), (None, [1.0, 0.0], "b"), (7, [0.0, 0.0], "b"), (8, [-1.0, 0.0], "c"), (9, [-1.0, 0.0], "d"), (10, [1.0, 0.0], "c"),
    ]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id").isin(0, 3, 8), scale=10)
    # The only other "c" scores below zero, which no negative can match.
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 2, 100, 100), (0, 1, 2, 10, 100, 100)]
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0
