"""Language identification: held-out accuracy on small made-up languages, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from retrospect.llm import language

SYLLABLES = {"aa": "ka lo mi tu", "bb": "sch ein keit ü", "cc": "ция про ста не"}


def rows(n):
    # Sentences made up for the test from a few syllables per language.
    rnd = random.Random(2)
    word = lambda lang: "".join(rnd.choices(SYLLABLES[lang].split(), k=rnd.randint(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rnd.randint(3, 60))), lang) for i in range(n) for lang in [rnd.choice(list(SYLLABLES))]]


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.createDataFrame([*rows(900), (2000, None, "aa"), (2001, "", "aa"), (2002, "12 !?", "bb"), (2003, "kalomi tulo", None)], "doc_id long, text string, lang string")
    docs = docs.withColumn("held_out", language.is_held_out()).selectExpr("*", "1 as score")
    model = language.train(docs.where("not held_out"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held = [r for i, r in got.items() if r.held_out and i < 2000]
    assert len(held) > 150 and sum(r.lang == r.lang_pred for r in held) / len(held) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (2000, 2001, 2002, 2003)] == ["und", "und", "und", "aa"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    assert [(r.lang_pred, r.score) for r in language.identify(docs, None).collect()] == [("und", 0.0)]


def test_features_do_not_depend_on_neighbouring_rows():
    def features(texts):
        parts = [t.encode() for t in texts]
        found, at = language.ngrams(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
        return [found[a:b].tolist() for a, b in zip(at[:-1], at[1:])]

    # A dotted capital I, whose lower case is longer, after a text in capitals.
    assert features(["ABC.", "İX."])[0] == features(["abc."])[0]
    texts = ["", "a", "", "bc", "ΟΔΟΣ", "x", "Def", ""]
    assert features(texts) == [features([t])[0] for t in texts]
    assert [len(f) for f in features(["ABC.", "İX."])] == [8, 6]


def test_answers_do_not_depend_on_files(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    found = []
    for parts in (1, 7):
        dealt = docs.repartition(parts, "text") if parts > 1 else docs.coalesce(1)
        found.append(sorted(tuple(r) for r in language.identify(dealt, language.train(dealt), keep=["doc_id"]).collect()))
    assert found[0] == found[1]
