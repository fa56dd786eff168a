"""Links between vectors against brute force."""

from __future__ import annotations

import numpy as np

from retrospect.llm.near_vectors import link_near_vectors
from tests.llm.test_near_copies import direct


def test_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        centre = rng.normal(size=12)
        for _ in range(int(rng.integers(1, 12))):
            rows.append((centre + rng.normal(size=12) * rng.choice([0.02, 0.08, 0.15])) * rng.uniform(0.1, 50))
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 2)) for i, v in enumerate(rows)]
    n = len(rows)
    rows += [(n + k, rows[3][1], 1) for k in range(5)]
    odd = [(n + 10, None, 1), (n + 11, [0.0] * 12, 1), (n + 12, [float("nan")] + [1.0] * 11, 1), (n + 13, [None] + [1.0] * 11, 1),
           (n + 14, rows[3][1], None), (n + 15, [float("inf")] * 12, 1), (n + 16, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(4)
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    ids = [r[0] for r in rows]
    wanted = direct(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))])
    wanted = {i: (int(k), wanted[i]) for i, k in zip(ids, linked.sum(1))} | {r[0]: (0, r[0]) for r in odd}
    for settings in ({}, {"list_rows": 20, "block": 7}):
        assert {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(frame, **settings).collect()} == wanted


def test_vectors_of_several_lengths(spark):
    # Lengths 2, 3 and 5; those of one length and label link, whichever length is the most common.
    rng = np.random.default_rng(6)
    rows, wanted = [], {}
    for width, groups in ((3, 1), (5, 40), (2, 1)):
        for _ in range(groups):
            first, centre = len(rows), rng.normal(size=width)
            for k in range(3):
                rows.append((first + k, (centre * (k + 1) + 1e-4 * k).tolist(), first))
                wanted[first + k] = (2, first)
    rows += [(1000, [1.0, 0.0], 7), (1001, [1.0, 0.0, 0.0], 7)]
    wanted |= {1000: (0, 1000), 1001: (0, 1001)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    for settings in ({}, {"sample": 1}, {"list_rows": 20, "block": 2}):
        assert {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(frame, **settings).collect()} == wanted


def test_nothing_to_link(spark):
    frame = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in link_near_vectors(frame).collect()] == [(1, 0, 1)]
    assert link_near_vectors(frame.limit(0)).count() == 0
