"""Near copies and components against direct searches."""

from __future__ import annotations

import random
import re

import numpy as np

from retrospect.llm.connected import components
from retrospect.llm.near_copies import group_near_copies, signatures


def direct(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rnd = random.Random(4)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    wanted = direct({n for e in edges for n in e}, edges)
    assert got == {n: c for n, c in wanted.items() if n in got} and all(wanted[n] == n for n in wanted if n not in got)


def test_registers_agree_with_probability_jaccard():
    x, y = np.array([1, 2, 3, 4], np.uint64), np.array([3, 4, 5], np.uint64)
    wx, wy = np.array([1.0, 2, 1, 3]), np.array([2.0, 1, 1])
    a, b = (signatures(np.zeros(len(e), np.int64), e * np.uint64(977), w, 1, 20000)[0] for e, w in ((x, wx), (y, wy)))
    p, q = dict(zip(x.tolist(), wx)), dict(zip(y.tolist(), wy))
    exact = sum(1 / sum(max(p.get(j, 0) / p[i], q.get(j, 0) / q[i]) for j in p.keys() | q.keys()) for i in p.keys() & q.keys())
    assert abs((a == b).mean() - exact) < 0.02


def test_groups_equal_direct_search(spark):
    rnd = random.Random(8)
    texts = []
    for _ in range(25):
        base = [f"w{rnd.randint(0, 5000)}" for _ in range(rnd.choice([3, 30, 120]))]
        for _ in range(rnd.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 60))):
                copy[rnd.randrange(len(copy))] = "Changed"
            texts.append(rnd.choice([" ", ", "]).join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "..."), (903, "one two"), (904, "One, two!")]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as first").repartition(5)
    for block in (500, 2):
        assert {r.doc_id: r.class_id for r in group_near_copies(docs, block=block).collect()} == direct(sets, links)


def test_copies_with_a_repeated_footer(spark):
    # 66 runs of five words are shared, the footer adds 16: a similarity of 0.805.
    rows = []
    for i in range(60):
        text, footer = " ".join(f"w{i}x{k}" for k in range(70)), " ".join(f"f{i}x{k}" for k in range(12))
        rows += [(2 * i, text), (2 * i + 1, text + f" {footer}" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in group_near_copies(docs).collect()} == {i: i - i % 2 for i, _ in rows}


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
