"""Published tables keep their rows while a new version is written, and after that has failed."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retrospect.config import ReportConfig
from retrospect.plans import publishing as P
from retrospect.sources import Sources
from retrospect.sources.versions import VersionedTable


@pytest.fixture()
def table(spark):
    return VersionedTable(spark, f"retrospect_test.versions_{uuid.uuid4().hex[:8]}")


def _files(spark, table):
    """Data files of all versions of a table."""
    folder = spark.sql(f"DESCRIBE DATABASE {table.database}").where("info_name = 'Location'").first()[1].removeprefix("file:")
    return sorted(f"{d}/{f}" for d, _, names in os.walk(folder) for f in names if table.short in d and f.endswith(".parquet"))


def test_a_failed_publish_leaves_the_old_rows(spark, table):
    table.publish(spark.range(10), "old")
    before = _files(spark, table)
    broken = spark.range(100).repartition(4).select(F.when(F.col("id") == 77, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        table.publish(broken, "new")
    assert spark.table(table.name).count() == 10 and table.current().label == "old"
    assert _files(spark, table) == before and len(table.versions()) == 1


def test_readers_see_a_version_as_a_whole(spark, table):
    table.publish(spark.range(10), "old")
    reader = spark.table(table.name)
    # The new version may be made from the published rows.
    table.publish(spark.table(table.name).union(spark.range(5)), "new")
    assert (reader.count(), spark.table(table.name).count()) == (10, 15)


def test_go_back_and_free(spark, table):
    with pytest.raises(ValueError):
        table.go_back()
    for n in (1, 2, 3):
        table.publish(spark.range(n), str(n))
    assert table.go_back().label == "2" and spark.table(table.name).count() == 2
    assert table.free_others() == [] and [v.label for v in table.versions()] == ["2"]
    assert spark.table(table.name).count() == 2 and len(_files(spark, table)) == len(spark.table(table.name).inputFiles())
    assert table.publish(spark.range(4), "4").number == 3


def test_versions_of_another_run_are_never_removed(spark, table):
    spark.range(3).write.saveAsTable(table.name)  # a plain table from before
    table.publish(spark.range(4), "new")
    (left,) = table.free_others()
    assert spark.table(left.table).count() == 3 and spark.table(table.name).count() == 4


def test_the_profile_survives_a_failed_job(spark, data_dir, monkeypatch):
    src, target = Sources.load(spark, os.path.join(data_dir, "sf0.001")), f"retrospect_test.survives_{uuid.uuid4().hex[:8]}"
    job = lambda year: P.run_student_job(spark, src, ReportConfig(as_of=ReportConfig().as_of.replace(year=year)), target, "retrospect_test_survives")
    first = job(2017)
    store = P.StageWriter.store

    def broken(self, name, df):
        stored = store(self, name, df)
        return stored.withColumn("id", F.raise_error(F.lit("made to fail")).cast("string")) if name == "student_profile" else stored

    monkeypatch.setattr(P.StageWriter, "store", broken)
    with pytest.raises(PySparkException):
        job(2018)
    monkeypatch.undo()
    assert spark.table(target).count() == first.published_rows
    assert job(2018).published_rows != first.published_rows
