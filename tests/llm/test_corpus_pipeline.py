"""The stages of the corpus pipeline on tables with repeated rows and missing ids."""

from __future__ import annotations

import corpus_pipeline


def words(name, n=40):
    return " ".join(f"{name}{k}" for k in range(n))


def prepare(spark, folder, rows):
    """What the pipeline returns for ``rows`` of one source, with no labels and no benchmark."""
    docs = spark.createDataFrame([(i, t, "web", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    made = corpus_pipeline.run(spark, str(folder))
    assert made.columns == [*docs.columns, "copies"]
    return sorted(((r.doc_id, " ".join(r.text.split()), r.copies) for r in made.collect()), key=str)


def test_repeated_rows_count_once(spark, tmp_path):
    a, b, c = map(words, "abc")
    # Id 1 has two texts, and 2 repeats one of them.
    rows = [(1, a)] * 4 + [(1, b), (2, a), (3, c), (3, c)]
    assert prepare(spark, tmp_path, rows) == [(1, a, 1), (1, b, 1), (3, c, 1)]


def test_rows_without_an_id_stay(spark, tmp_path):
    a, b, c, d, e = map(words, "abcde")
    # The last one ends in a passage of a document that has an id.
    rows = [(None, a), (None, a), (None, b), (None, c), (5, c), (7, d), (None, f"{e} {words('d', 15)}")]
    assert prepare(spark, tmp_path, rows) == [(5, c, 1), (7, d, 1), (None, a, 1), (None, b, 1), (None, e, 1)]


def test_columns_of_any_name_come_back(spark, tmp_path):
    names = ["toxic", "low_quality", "n_words", "n_removed", "n_hit", "items", "taken", "size", "class_id", "member", "row", "target"]
    rows = [(i, words(f"w{i}-"), "web", 9, *[f"{n} {i}" for n in names], "old") for i in range(6)]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names) + ", copies string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    made = corpus_pipeline.run(spark, str(tmp_path))
    assert made.columns == ["doc_id", "text", "source", "n_chars", *names, "copies"]
    assert sorted(tuple(r[n] for n in ("doc_id", *names, "copies")) for r in made.collect()) == [(r[0], *r[4:-1], 1) for r in rows]


def test_no_documents(spark, tmp_path):
    assert prepare(spark, tmp_path, []) == []
