"""Plan shape: built-in expressions only, no cartesian products, no single-task shuffles, pushed-down cutoffs."""

from __future__ import annotations

import os

import pytest

from retrospect.plans import analytics as A
from retrospect.plans import audits as Q
from retrospect.plans import staff as E
from retrospect.plans import students as S
from retrospect.sources import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources.load(spark, os.path.join(data_dir, "sf0.001"))


def test_profiles_have_no_slow_or_serial_operators(src):
    for df in (S.student_profile(src), E.staff_profile(src)):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_reports_have_no_slow_or_serial_operators(src):
    for df in (A.branch_lesson_quantiles(src), A.top_classes_by_enrolment(src), A.venue_session_counts(src),
               A.staff_distinct_students(src), A.class_enrolment_counts(src)):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_cutoff_reaches_the_parquet_scan(src):
    plan = S.paid_session_span(src)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "reg_time" in line]
    assert scans and all("LessThan(reg_time" in line for line in scans), plan
    assert all("stu_real_name" not in line for line in scans)


def test_headcounts_and_recaps_never_join_enrolments_with_sessions(src):
    plan = _plan(S.session_headcount(src))
    # Classes are joined to enrolments; sessions only add points to running sums.
    assert not [line for line in plan.splitlines() if "Join" in line and "cuc_no" in line], plan


def test_headcounts_of_overlapping_spans(spark):
    # Made-up spans of one class: (start, end, amount).
    spans = spark.createDataFrame([("1", "c", 2, 3, 1), ("1", "c", 3, 2**31 - 2, 2), ("1", "d", 1, 1, 5)], "city_id string, cla_id string, start int, end int, n int")
    sessions = spark.createDataFrame([("1", "c", k) for k in (1, 2, 3, 3, 9)] + [("1", "d", 2)], "city_id string, cla_id string, cuc_no int")
    found = S.covering_counts(spans, sessions, ["n"]).select("cla_id", "cuc_no", "held", "n")
    assert sorted(tuple(r) for r in found.collect()) == [("c", 2, 1, 1), ("c", 3, 2, 3), ("c", 9, 1, 2)]


def test_reference_audit_reads_each_table_once(src):
    plan = _plan(Q.dangling_reference_audit(src))
    assert plan.count("FileScan parquet") == 7 and "Join" not in plan


def test_enrolments_are_read_once_for_what_students_attended(src):
    from retrospect.plans import recaps as K

    for df in (S.student_activity(src), K.student_year_recap(src)):
        scans = [line for line in _plan(df).splitlines() if "FileScan" in line and "/registrations.parquet" in line]
        assert len(scans) == 1, scans


def test_withdrawals_meet_enrolments_by_student(src):
    import datetime as dt

    from retrospect.plans import risk

    plan = _plan(risk.training_examples(src, dt.date(2018, 1, 8), dt.timedelta(days=365)))
    assert "rc_cla_id" in plan
    # Dealt out or joined by the class too, all enrolments would be moved once more.
    assert not [line for line in plan.splitlines() if ("Join" in line or "hashpartitioning" in line) and "stu_id" in line and "cla_id" in line]


def test_ranking_moves_no_branch_to_one_task(src):
    students = S.student_seniority(src)
    population = students.groupBy("city_id").count().withColumnRenamed("count", "population")
    before = students.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    students.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(S.ranked_effort(students.selectExpr("city_id", "stu_id", "stu_study_years AS sessions"), population))
    finally:
        students.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
