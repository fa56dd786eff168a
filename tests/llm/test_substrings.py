"""Repeated passages: the operator against a direct search through all windows."""

from __future__ import annotations

import random
import re

from retrospect.llm.substrings import remove_repeats


def brute(rows, length):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - length + 1):
            first.setdefault(tuple(split[i][k : k + length]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < i:
                gone.update(range(k, k + length))
        out[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


def test_equals_direct_search(spark):
    rnd = random.Random(3)
    passages = [" ".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(6)]
    rows = [(i, rnd.choice([" ", "\n", " \t"]).join(rnd.choices([*passages, "x", "é", "y z"], k=rnd.randint(0, 12)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, rows[5][1]), (73, "a " * 3000), (74, "a " * 2000), (-5, rows[9][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as part", "'s' as n_words").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in remove_repeats(docs, 4).collect()}
    assert got == brute(rows, 4)


def test_untouched_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, " one\n two "), (None, "one two"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.text, r.n_removed) for r in remove_repeats(docs, 2).collect()} == {(1, " one\n two ", 0), (None, "one two", 0), (2, None, 0)}
    empty = remove_repeats(docs.limit(0))
    assert empty.columns == ["doc_id", "text", "n_words", "n_removed"] and empty.count() == 0
