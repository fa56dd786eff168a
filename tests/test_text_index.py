"""Searches by index return what a scan returns, and open only the files of one first character."""

from __future__ import annotations

import random
import uuid

import pytest

from retrospect.sources.text_index import PART, TextIndex
from retrospect.sources.versions import VersionedTable


@pytest.fixture()
def table(spark):
    return VersionedTable(spark, f"retrospect_test.searched_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_equals_contains(spark, table):
    rnd = random.Random(4)
    # Made-up names, some with repeated, wide, combined and special characters.
    names = ["".join(rnd.choices("王李浩宇aA%_\\'. 𠮷é", k=rnd.randint(0, 12))) for _ in range(400)] + ["aaaa", "aaaa", "王" * 30, "é", None]
    frame = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    table.publish(frame)
    index = TextIndex(table, "name")
    index.build()
    texts = ["王", "a", "aa", "浩宇", "李浩宇", "%", "_", "\\", "'", " ", "𠮷", "é", "e", "王" * 9, "王" * 31, "aaaa", "zz"] + [n[1:4] for n in names[:40] if len(n) > 1]
    for text in texts:
        assert _rows(index.search(text)) == _rows(frame.where(frame.name.contains(text))), text
    with pytest.raises(ValueError):
        index.search("")


def test_reads_only_files_of_the_first_character(spark, table):
    table.publish(spark.createDataFrame([(i, f"{chr(0x4E00 + i % 300)}{chr(0x5E00 + i % 7)}") for i in range(3000)], "id int, name string"))
    index = TextIndex(table, "name")
    index.build()
    found = index.search(chr(0x4E05))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 10 and f"PartitionFilters: [isnotnull({PART}" in plan and "StringStartsWith(index_start" in plan


def test_a_new_version_is_found_before_it_is_indexed(spark, table):
    index = TextIndex(table, "name")
    with pytest.raises(ValueError):
        index.build()
    table.publish(spark.createDataFrame([(1, "old")], "id int, name string"))
    index.build()
    table.publish(spark.createDataFrame([(2, "older")], "id int, name string"))
    assert _rows(index.search("old")) == [(2, "older")]
    index.build()
    assert _rows(index.search("old")) == [(2, "older")]
    table.go_back()
    assert _rows(index.search("old")) == [(1, "old")]
