"""Benchmark passages in documents: the operator against a direct search."""

from __future__ import annotations

import random
import re

import pytest

from retrospect.llm import contamination
from retrospect.llm.contamination import find_contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, length):
    out = {}
    for doc, text in docs:
        w, hit, named = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(length, len(p))
            wanted = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in wanted:
                    hit.update(range(k, k + n))
                    named |= {str(item)} - {"None"}
        out[doc] = (len(w), len(hit), sorted(named))
    return out


@pytest.mark.parametrize("part_bytes", [8 << 20, 60])
def test_equals_direct_search(spark, part_bytes):
    rnd = random.Random(5)
    vocabulary = ["A", "b", "É", "d9", "x"]
    text = lambda low, high: rnd.choice([" ", "-", ". "]).join(rnd.choices(vocabulary, k=rnd.randint(low, high)))
    items = [(i, text(0, 9)) for i in range(8)] + [(3, "b a x"), (None, "q r s t"), (20, None), (21, "..."), (22, "x")][:4]
    docs = [(i, text(0, 60)) for i in range(40)] + [(50, None), (51, ""), (52, "Q! r s T u"), (53, "b " * 5000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "0 as hits", "1 as items")
    got = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), 5, part_bytes=part_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == brute(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, "a b", 2, 0, [])]
    assert find_contamination(docs.limit(0), items).count() == 0


def test_each_task_holds_one_part_of_a_large_benchmark(spark):
    items = spark.createDataFrame([(str(i), " ".join(f"w{i}x{k}" for k in range(30))) for i in range(40)], "item_id string, text string")
    docs = spark.createDataFrame([(i, " ".join(f"w{j}x{k}" for j in (i, i + 1) for k in range(5, 25))) for i in range(0, 50, 5)] * 2, "doc_id long, text string")
    whole, parted = (contamination.find_contamination(docs, items, part_bytes=b) for b in (1 << 20, 1000))
    assert sorted(whole.collect()) == sorted(parted.collect()) and parted.where("size(items) = 2").count() == 16
    plan = parted._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan if "MapInArrow" in line]
    assert len(depth) > 3 and max(depth) - min(depth) <= 3  # side by side, not one above the other


def test_a_passage_that_many_items_share_is_looked_at_once():
    import time

    import pyarrow as pa

    intro, took = " ".join(f"intro{k}" for k in range(200)), []
    for n in (100, 4000):
        windows = contamination.BenchmarkWindows([str(i) for i in range(n)], pa.array([f"{intro} own{i}" for i in range(n)]), 10)
        assert len(windows.lists) <= n + 2
        shared = type("Shared", (), {"value": windows})
        start = time.process_time()
        _, hits, items = contamination._scan(shared)(pa.array([intro] * 20))
        took.append(time.process_time() - start)
        assert len(hits[0]) == 200 and len(items[0]) == n
    assert took[1] < 20 * took[0]
