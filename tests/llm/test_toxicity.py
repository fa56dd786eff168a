"""Toxicity chain: accuracy on rows it has not seen, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retrospect.llm import toxicity


def test_chain_finds_unseen_toxic_rows(spark):
    # Texts and labels made up for the test: "grr" makes a text rude, and rude texts with "zap" are threats.
    rnd = random.Random(6)
    docs, labels = [], []
    for i in range(1500):
        rude, threat = rnd.random() < 0.3, rnd.random() < 0.5
        words = [f"w{rnd.randint(0, 400)}" for _ in range(rnd.randint(3, 80))] + ["Grr!"] * rude + ["zap"] * threat
        rnd.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(rude), int(rude and threat) if i % 50 else None))
    docs += [(5000, None), (5001, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as rude")
    known = spark.createDataFrame(labels, "doc_id long, r int, t int")
    chain = toxicity.train(frame, known.where("doc_id < 1000"), {"rude": F.col("r") == 1, "threat": F.col("t") == 1})
    got = {r.doc_id: r for r in toxicity.score(frame, chain).collect()}
    assert len(got) == len(docs) and got[5000].threat == got[5001].threat < 0.5
    unseen = [(got[i], r, t) for i, r, t in labels if i >= 1000 and t is not None]
    assert sum((g.rude >= 0.5) == r for g, r, _ in unseen) / len(unseen) > 0.97
    assert sum((g.threat >= 0.5) == t for g, _, t in unseen) / len(unseen) > 0.9


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, t int")
    assert toxicity.train(docs, labels, {"t": F.col("t") == 1}) is None
    assert toxicity.score(docs, None).collect() == docs.collect()
