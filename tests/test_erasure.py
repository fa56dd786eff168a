"""Erasing deleted students from tables and from the published profile."""

from __future__ import annotations

import uuid

from retrospect.plans import erasure as X
from retrospect.sources.sinks import StageWriter
from retrospect.sources.versions import VersionedTable
from tests.oracle import bag

SCHEMA = "city_id string, stu_id string, is_del string, note string"
# Made-up students: one marked deleted in one of two rows, the same id in another branch, an unknown mark.
STUDENTS = [("1", "7", "0", "a"), ("1", "7", "1", "a"), ("2", "7", "0", "b"), ("2", "7", "0", "b"), ("1", "07", None, None), ("3", "9", "1", "c")]


def test_only_deleted_students_go(spark):
    students = spark.createDataFrame(STUDENTS, SCHEMA)
    orders = spark.createDataFrame([("1", "7", 1), ("1", "7", 1), ("2", "7", 2), ("5", "unknown", None)], "city_id string, stu_id string, n int")
    stages = StageWriter(spark, "retrospect_test_erased")
    report = X.erase_students({"students": students, "orders": orders, "none": orders.limit(0)}, X.deleted_students(students), stages)
    assert bag(report.collect()) == bag([("students", 6, 3, 3, 2), ("orders", 4, 2, 2, 1), ("none", 0, 0, 0, 0)])
    kept = {n: spark.table(f"retrospect_test_erased.{n}") for n in ("students", "orders")}
    assert bag(kept["students"].collect()) == bag([STUDENTS[2], STUDENTS[3], STUDENTS[4]])
    assert bag(kept["orders"].collect()) == bag([("2", "7", 2), ("5", "unknown", None)])
    assert X.deleted_students(kept["students"]).count() == 0


def test_no_version_of_the_profile_keeps_them(spark):
    students = spark.createDataFrame(STUDENTS, SCHEMA)
    published = VersionedTable(spark, f"retrospect_test.erased_{uuid.uuid4().hex[:8]}")
    published.publish(students, "2018-01-08")
    assert X.erase_from_profile(published, X.deleted_students(students)) == []
    (only,) = published.versions()
    assert only.label == "2018-01-08" and bag(spark.table(published.name).collect()) == bag([STUDENTS[2], STUDENTS[3], STUDENTS[4]])
