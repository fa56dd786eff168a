"""The jobs over a folder of tables: every digest against a plain computation over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retrospect.llm import queries as Q


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def windows(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def covered(words, n, wanted):
    return {k for i, w in enumerate(windows(words, n)) if wanted(w) for k in range(i, i + n)}


def test_repeated_passages(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for w in windows(words[i], 13):
            first.setdefault(w, i)
    wanted = {}
    for i, w in words.items():
        gone = covered(w, 13, lambda window: first[window] < i)
        wanted[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert rows(Q.repeated_passages(spark, folder)) == wanted


def test_benchmark_leaks(spark, folder, texts):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = find(r.text)
        for window in windows(w, 10) if len(w) >= 10 else [tuple(w)] if w else []:
            items[window].add(str(r.item_id))
    lengths = {len(w) for w in items}
    wanted = {}
    for i, t in texts.items():
        w = find(t)
        hit = set().union(*[covered(w, n, items.__contains__) for n in lengths])
        found = sorted(set().union(*[items[x] for n in lengths for x in windows(w, n) if x in items]))
        wanted[i] = (len(w), len(hit), len(found), sha(",".join(found)), bool(hit))
    assert rows(Q.benchmark_leaks(spark, folder)) == wanted


def test_source_mix(spark, folder, texts):
    got = Q.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    taken, largest, target = Counter(), Counter(), {}
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    for r in got:
        s = source[r.doc_id]
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s], largest[s], target[s] = taken[s] + r.taken, max(largest[s], r["size"]), r.target
    assert all(abs(taken[s] - target[s]) <= largest[s] + 1 for s in target)


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first, wanted = {}, {}
    for i in sorted(pages):
        of = first.setdefault(pages[i], i) if len(pages[i]) >= 100 else i
        wanted[i] = (len(pages[i]), hashlib.sha256(pages[i]).hexdigest(), "response" if of == i else "revisit", None if of == i else of, None)
    assert rows(Q.page_archives(spark, folder)) == wanted


def test_near_vector_links(spark, folder):
    table = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    usable = [t for t in table if t[1] and t[2] is not None and None not in t[1] and np.isfinite(t[1]).all() and np.any(t[1])]
    x = np.array([t[1] for t in usable], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([t[2] for t in usable])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    ids = np.array([t[0] for t in usable])
    component = ids.copy()
    while True:
        least = np.where(linked, component, component.max()).min(axis=1)
        if (least == component).all():
            break
        component = least
    wanted = {i: (0, i, True) for i, *_ in table}
    wanted |= {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
    assert rows(Q.near_vector_links(spark, folder)) == wanted


def test_near_copies_keep_the_smallest_id(spark, folder, texts):
    got = rows(Q.near_copy_classes(spark, folder))
    members = defaultdict(list)
    for i, (of, kept) in got.items():
        members[of].append(i)
        assert kept == (i == of)
    assert set(got) == set(texts) and all(min(m) == of for of, m in members.items())
    same = defaultdict(set)
    for i, t in texts.items():
        if re.search("[A-Za-z]", t):
            same[t].add(got[i][0])
    assert all(len(classes) == 1 for classes in same.values())


def test_document_tokens(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a folder of tokenizers")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    count = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert rows(Q.document_tokens(spark, folder)) == {i: (len(t.encode()), count[i], count[i] > 512) for i, t in texts.items()}
