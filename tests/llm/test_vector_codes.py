from __future__ import annotations

import numpy as np

from retrospect.llm.vector_codes import compress_vectors, nearest_entries, walsh_transform

SCHEMA = "vec_id long, embedding array<double>, label int, codes string, error string"


def by_hand(vectors: list[list[float]], parts: int, entries: int, rounds: int, scale: int):
    """The same codebooks by comparing every part with every entry."""
    x = np.floor(scale * np.array(vectors)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: [((x[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
    for _ in range(rounds):
        for p, d in enumerate(nearest()):
            for e in range(books.shape[1]):
                own = x[d.argmin(axis=1) == e, p]
                books[p, e] = own.sum(axis=0) // len(own) if len(own) else books[p, e]
    d = nearest()
    return np.stack([q.argmin(axis=1) for q in d], axis=1).tolist(), sum(q.min(axis=1) for q in d).tolist(), books


def test_codes_equal_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(400, 24)), 2)
    vectors[50:90] = vectors[10]  # many copies, so that entries tie or go unused
    rows = [(i, v.tolist(), i % 3, "own", "own") for i, v in enumerate(vectors)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=30, rounds=3, scale=64)
    codes, error, entries = by_hand(vectors.tolist(), 4, 30, 3, 64)
    found = sorted(coded.collect())
    assert [r.codes for r in found] == codes and [r.error for r in found] == error
    assert (books.entries == entries).all()
    left = np.floor(64 * vectors) - books.decode(np.array(codes))
    assert (left**2).sum(axis=1).tolist() == error


def test_entries_are_found_for_parts_of_any_length():
    rng = np.random.default_rng(2)
    for width in (1, 3, 8, 13):
        parts, entries = rng.integers(-9, 9, (200, width)), rng.integers(-9, 9, (40, width))
        d = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, squares = nearest_entries(parts, entries)
        assert (found == d.argmin(axis=1)).all() and (squares == d.min(axis=1)).all()
    assert walsh_transform(np.array([[1, 1, 1, 1], [1, 1, -1, -1]])).tolist() == [[4, 0, 0, 0], [0, 4, 0, 0]]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 2.0], 1), (2, None, 1), (3, [nan, 0.0], 1), (4, [1.0, None], None), (5, [-inf, 1.0], 2), (6, [], None), (7, [1.0], None),
        (8, [1e300, 0.0], 2), (8, [1e300, 0.0], 2), (None, [1.0, 2.0, 3.0], None),
    ]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    coded, books = compress_vectors(frame, parts=2, entries=3)
    assert sorted((r.id or 0) for r in coded.collect()) == [0, 1, 6, 7, 8, 8]
    assert books.entries.shape == (2, 3, 2)
    none, _ = compress_vectors(frame.where("vec_id = 2"))
    assert none.count() == 0
