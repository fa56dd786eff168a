"""Erasure of students who are marked deleted, from source tables and from the published profile.

Tables are written anew without these students.  The given ones stay as they are until the new ones have been checked and taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retrospect.config import DELETED
from retrospect.sources.sinks import StageWriter
from retrospect.sources.versions import Version, VersionedTable

STUDENT = ["city_id", "stu_id"]
STUDENT_TABLES = ("students", "registrations", "refunds", "registration_feed", "absences")


def deleted_students(students: DataFrame) -> DataFrame:
    """(city_id, stu_id) of students with a row that is marked deleted."""
    return students.where(F.col("is_del") == DELETED).select(*STUDENT).distinct()


def erase_students(tables: dict[str, DataFrame], deleted: DataFrame, stages: StageWriter) -> DataFrame:
    """Store each table without the rows of ``deleted``, and tell what was removed.

    One row per table: its rows before, those counted in the written table, the difference, and how many deleted students had a row.
    Other rows stay as they are, repeated ones included.
    """
    spark, report = deleted.sparkSession, []
    deleted = stages.store("deleted_students", deleted)
    gone = deleted.select(*[F.col(k).alias(f"gone_{k}") for k in STUDENT])
    for name, rows in tables.items():
        kept = stages.store(name, rows.join(deleted, STUDENT, "left_anti").select(*rows.columns))
        # Rows are counted per student first, so that no task meets all rows of a branch.
        per = rows.groupBy(*STUDENT).agg(F.count("*").alias("n"))
        known = per.join(gone, [F.col(k) == F.col(f"gone_{k}") for k in STUDENT], "left")
        before, students = known.agg(F.sum("n"), F.count("gone_stu_id")).first()
        after = kept.count()
        report.append((name, before or 0, after, (before or 0) - after, students))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_erased bigint, students_erased bigint")


def erase_from_profile(published: VersionedTable, deleted: DataFrame) -> list[Version]:
    """Publish the profile without ``deleted`` and free the versions that still have them.

    Returns the versions of earlier runs, which hold these students until someone drops them.
    """
    now, rows = published.current(), published.spark.table(published.name)
    published.publish(rows.join(deleted, STUDENT, "left_anti").select(*rows.columns), now.label if now else "")
    return published.free_others()
