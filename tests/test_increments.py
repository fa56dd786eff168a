"""Totals that go on from an earlier build equal a full one."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retrospect.config import ReportConfig
from retrospect.plans import increments as I
from retrospect.plans import students as S
from retrospect.sources import Sources
from retrospect.sources.sinks import StageWriter
from tests.oracle import bag

CUTOFFS = [dt.date(2016, 5, 1), dt.date(2017, 1, 8), dt.date(2018, 1, 8)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_profiles_equal_a_full_build(spark, data_dir, tables):
    src = Sources.load(spark, os.path.join(data_dir, tables))
    totals = I.student_totals(src, CUTOFFS[0]).stored(StageWriter(spark, "retrospect_test_totals"))
    for day in CUTOFFS[1:]:
        totals = I.extend_totals(totals, src, day).stored(StageWriter(spark, "retrospect_test_totals"))
        c = ReportConfig(as_of=day)
        activity = S.student_activity(src, c)
        assert bag(totals.activity.select(*activity.columns).collect()) == bag(activity.collect())
        assert bag(I.student_profile_of(totals, src).collect()) == bag(S.student_profile(src, c).collect())
    with pytest.raises(ValueError):
        I.extend_totals(totals, src, CUTOFFS[0])


def test_only_new_enrolments_are_read(spark, data_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    earlier = I.student_totals(src, CUTOFFS[1]).stored(StageWriter(spark, "retrospect_test_totals"))
    plan = I.extend_totals(earlier, src, CUTOFFS[2]).activity._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and ("registrations.parquet" in line or "refunds.parquet" in line)]
    assert scans and all("GreaterThanOrEqual(re" in s and "2017-01-09" in s for s in scans)


def test_rows_that_arrive_between_builds(spark, data_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    day = CUTOFFS[1]
    # What the tables held on that day.
    then = src.replace(
        registrations=src.registrations.where(F.to_date("reg_time") <= F.lit(day)), refunds=src.refunds.where(F.to_date("refund_time") <= F.lit(day)),
        sessions=src.sessions.where(F.col("cuc_date") <= F.lit(day)))
    dated = src.replace(registrations=src.registrations.where("reg_time is not null"), refunds=src.refunds.where("refund_time is not null"))
    later = I.extend_totals(I.student_totals(then, day), dated, CUTOFFS[2])
    assert bag(I.student_profile_of(later, dated).collect()) == bag(S.student_profile(dated).collect())
