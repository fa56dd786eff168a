"""Stored stages, publishing, reruns, branch refresh and backfill."""

from __future__ import annotations

import glob
import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from retrospect import reports as R
from retrospect.config import ReportConfig, yearly_cutoffs
from retrospect.plans import backfill as B
from retrospect.plans import publishing as P
from retrospect.plans import students as S
from retrospect.sources import Sources
from retrospect.sources.layout import store_by_branch
from retrospect.sources.sinks import StageWriter
from tests.oracle import bag


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources.load(spark, os.path.join(data_dir, "sf0.001"))


def _name(prefix):
    return f"retrospect_test.{prefix}_{uuid.uuid4().hex[:8]}"


class Stop(Exception):
    pass


class StopAfter(StageWriter):
    """A stage writer that fails after a number of stages, as a killed job would."""

    def __init__(self, spark, database, limit):
        super().__init__(spark, database)
        self.limit = limit

    def store(self, name, df):
        if len(self.written) >= self.limit:
            raise Stop(name)
        return super().store(name, df)


def test_publish_twice_gives_same_table_and_counts_match(spark, src):
    target = _name("student")
    first = P.run_student_job(spark, src, ReportConfig(), target=target, stage_db="retrospect_test_stages")
    rows1 = bag(spark.table(target).collect())
    second = P.run_student_job(spark, src, ReportConfig(), target=target, stage_db="retrospect_test_stages")
    assert first.built_rows == first.published_rows == second.published_rows
    assert bag(spark.table(target).collect()) == rows1
    assert rows1 == bag(S.student_profile(src).collect())


def test_rerun_after_stop_publishes_uninterrupted_result(spark, src):
    target = _name("student_rerun")
    P.ensure_student_target(spark, target)
    with pytest.raises(Stop):
        S.student_profile(src, ReportConfig(), StopAfter(spark, "retrospect_test_stop", 2)).count()
    P.run_student_job(spark, src, ReportConfig(), target=target, stage_db="retrospect_test_stop")
    assert bag(spark.table(target).collect()) == bag(S.student_profile(src).collect())


def _files_digest(folder):
    out = {}
    for path in sorted(glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)):
        with open(path, "rb") as fh:
            out[os.path.relpath(path, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_branch_refresh_only_touches_selected_branches(spark, src):
    target = _name("by_branch")
    branches = [r["city_id"] for r in src.students.select("city_id").distinct().collect()]
    earlier = ReportConfig(as_of=ReportConfig().as_of.replace(year=2017))
    P.refresh_branches(spark, src, branches, earlier, target)
    location = P.published_location(spark, target)
    before = _files_digest(location)
    chosen = sorted(branches)[:2]
    out = P.refresh_branches(spark, src, chosen, ReportConfig(), target)
    after = _files_digest(location)
    untouched = [p for p in before if not any(p.startswith(f"city_id={c}/") for c in chosen)]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    got_in = bag(out.filter(F.col("city_id").isin(chosen)).collect())
    want_in = bag(S.student_profile(src).filter(F.col("city_id").isin(chosen)).collect())
    assert got_in == want_in
    got_out = bag(out.filter(~F.col("city_id").isin(chosen)).collect())
    want_out = bag(S.student_profile(src, earlier).filter(~F.col("city_id").isin(chosen)).collect())
    assert got_out == want_out
    again = P.refresh_branches(spark, src, chosen, ReportConfig(), target)
    assert bag(again.collect()) == bag(out.collect())


def test_backfill_is_partitioned_by_cutoff(spark, src):
    built = B.student_profiles(src, yearly_cutoffs(2016, 2018), StageWriter(spark, "retrospect_test_backfill"))
    out = B.store_by_cutoff(spark, built, "test_backfill")
    assert {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()} == {f"as_of={y}-01-08" for y in (2016, 2017, 2018)}
    for y in (2016, 2017, 2018):
        c = ReportConfig(as_of=ReportConfig().as_of.replace(year=y))
        assert bag(out.where(F.year("as_of") == y).drop("as_of").collect()) == bag(S.student_profile(src, c).collect())


def test_changes_name_added_removed_and_differing_rows(spark):
    schema = "city_id string, stu_id string, name string, lessons int"
    old = spark.createDataFrame([("1", "a", "x", 1), ("1", "b", None, 2), ("1", "c", "x", 3), ("2", "a", "x ", None)], schema)
    new = spark.createDataFrame([("1", "a", "x", 1), ("1", "b", "y", 3), ("2", "a", "x", None), ("2", "c", None, 3)], schema)
    want = [("1", "b", "changed", ["name", "lessons"]), ("1", "c", "removed", []), ("2", "a", "changed", ["name"]), ("2", "c", "added", [])]
    assert bag(P.profile_changes(old, new).collect()) == bag(want)
    assert P.profile_changes(new, new).count() == P.profile_changes(old.limit(0), new.limit(0)).count() == 0


def test_preview_and_search_read_built_and_published_profiles(spark, src, data_dir):
    source, target = os.path.join(data_dir, "sf0.001"), _name("preview")
    P.run_student_job(spark, src, ReportConfig(), target=target, stage_db="retrospect_test_preview")
    rows = bag(S.student_profile(src).collect())
    for published in (None, target):
        shown = bag(R.profile_preview(spark, source, n=20, published=published).collect())
        assert sum(shown.values()) == 20 and shown <= rows
    assert bag(R.profile_preview(spark, source, n=10**6, published=target).collect()) == rows
    # A text that some name has, and one that is no wildcard.
    part = next(r.stu_name for r in spark.table(target).where("length(stu_name) > 1").take(1))[:2]
    found = bag(R.profile_name_search(spark, source, text=part, published=target).collect())
    assert found and found == bag(R.profile_name_search(spark, source, text=part).collect())
    assert R.profile_name_search(spark, source, text="%", published=target).count() == 0


def test_staff_job_quarantines_collisions_and_publishes(spark, src):
    target = _name("staff")
    result = P.run_staff_job(spark, src, ReportConfig(), target=target, stage_db="retrospect_test_staff")
    assert result.built_rows == result.published_rows
    from retrospect.plans import staff as E

    assert bag(spark.table(target).collect()) == bag(E.staff_profile(src).collect())
    quarantined = spark.table("retrospect_test_staff.staff_id_collisions")
    assert bag(quarantined.collect()) == bag(E.staff_id_collisions(src).collect())


def test_quarantines_are_written_to_their_own_tables(spark, data_dir):
    from retrospect import reports as R

    source = os.path.join(data_dir, "sf0.001")
    out = R.refund_quarantine(spark, source)
    assert bag(spark.table("retrospect_quarantine.refunds").collect()) == bag(out.collect())
    out = R.registration_quarantine(spark, source)
    assert bag(spark.table("retrospect_quarantine.registrations").collect()) == bag(out.collect())


def test_staged_job_equals_single_plan_on_awkward_rows(spark):
    import tempfile

    from tests.edge_fixture import edge_rows, write_tables

    folder = write_tables(tempfile.mkdtemp(prefix="retrospect-edge-job-"), edge_rows())
    edge = Sources.load(spark, folder)
    target = _name("student_edge")
    result = P.run_student_job(spark, edge, ReportConfig(), target=target, stage_db="retrospect_test_edge")
    assert result.built_rows == result.published_rows
    assert bag(spark.table(target).collect()) == bag(S.student_profile(edge).collect())


def test_student_job_stores_every_stage_as_a_table(spark, src):
    P.run_student_job(spark, src, ReportConfig(), target=_name("student_stages"), stage_db="retrospect_test_stagelist")
    stored = {t.name for t in spark.catalog.listTables("retrospect_test_stagelist")}
    assert {"student_seniority", "student_enrolment_spans", "student_activity", "student_effort",
            "student_mode_code", "student_profile"} <= stored
    assert all(spark.table(f"retrospect_test_stagelist.{t}").count() >= 0 for t in stored)


def test_a_branch_is_refreshed_from_its_own_files(spark, src, tmp_path):
    laid = store_by_branch(src, str(tmp_path / "school"))
    assert all(bag(a.collect()) == bag(b.collect()) for a, b in zip(laid.as_dict().values(), src.as_dict().values()))
    branch = sorted(r[0] for r in src.students.select("city_id").distinct().collect())[0]
    own = P.restrict_to_branches(laid, [branch])
    scans = [line for line in S.span_counts(own, ReportConfig())._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [isnotnull(city_id" in s for s in scans)
    assert bag(S.student_profile(own).collect()) == bag(S.student_profile(src).where(F.col("city_id") == branch).collect())
