"""Source mix: targets against a direct loop, copies against the targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from retrospect.llm.mixing import balance, mix_sources


def targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in free}
        full |= {s: most * sizes[s] for s in over}
        left -= sum(full[s] for s in over)
        free -= over
    return full


def test_targets_and_copies(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(0, 40), rnd.choice(["a", "a", "a", "b", "é", "tiny", None])) for i in range(1500)]
    rows = [r for r in rows if r[2] != "tiny" or r[0] < 150] + [(9000, None, "a"), (9001, "", "empty"), (9002, "x  y", "a"), (9003, "x  y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as cell")
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    wanted, taken = targets(sizes, (5, 2, 1), 3), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - wanted[s]) <= 41 for s in sizes), (taken, wanted)
    key = lambda r: (r.doc_id, r.copies)
    assert sorted(mix_sources(docs.repartition(7)).collect(), key=key) == sorted(got, key=key)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_rates_solve_the_dual(spark):
    """Overlapping groups: the rates equal those of Newton's method with the whole Hessian."""
    rng = np.random.default_rng(2)
    size = rng.integers(50, 500, (4, 3))
    size[1, 2] = 0
    # Targets that some rates meet.
    met = size * np.exp(rng.normal(size=(4, 1)) + rng.normal(size=(1, 3)))
    rows, columns = met.sum(1), met.sum(0)
    a = np.array([[*np.eye(4)[i], *np.eye(3)[j]] for i in range(4) for j in range(3)])
    x = np.zeros(7)
    for _ in range(200):
        mass = size.ravel() * np.exp(a @ x)
        x += 0.5 * np.linalg.lstsq((a.T * mass) @ a, np.concatenate([rows, columns]) - a.T @ mass, rcond=None)[0]
    wanted = np.exp(a @ x).reshape(4, 3)
    name = [None, "b", "c", "d"]
    mixed = spark.createDataFrame([((name[i], j), int(size[i, j])) for i in range(4) for j in range(3)], "groups struct<g0:string,g1:int>, size long")
    targets = [spark.createDataFrame(list(zip(name, map(float, rows))), "group string, target double"),
               spark.createDataFrame(list(zip(range(3), map(float, columns))), "group int, target double")]
    for r in balance(mixed, targets).collect():
        i, j = name.index(r.groups.g0), r.groups.g1
        assert abs(r.rate - wanted[i, j]) < 1e-6 * wanted[i, j] if size[i, j] else r.rate == 0


def test_languages_keep_their_share(spark):
    rnd = random.Random(3)
    # Source "a" is mostly French, "b" mostly English; both are mixed to other sizes.
    rows = [(i, "w " * rnd.randint(1, 20), s, "fr" if rnd.random() < (0.6 if s == "a" else 0.4) else "en") for i, s in enumerate(rnd.choices("ab", k=3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    copies = {r.doc_id: r.copies for r in mix_sources(docs, steady=["lang"]).collect()}
    words, taken = Counter(), Counter()
    for i, text, source, lang in rows:
        words[lang] += len(text.split())
        taken[lang] += copies[i] * len(text.split())
        taken[source] += copies[i] * len(text.split())
    total = sum(words.values())
    assert abs(taken["fr"] - words["fr"]) <= 60 and abs(taken["en"] - words["en"]) <= 60
    assert abs(taken["a"] - total * 5 / 7) <= 60 and abs(taken["b"] - total * 2 / 7) <= 60
