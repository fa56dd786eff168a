"""Streaming jobs: split feeds, resumed runs and results equal to the batch answers."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from retrospect.config import ReportConfig
from retrospect.plans import students as S
from retrospect.sources import Sources
from retrospect.streaming import jobs as J
from retrospect.streaming.batches import BatchTable
from tests.oracle import assert_same_bag, bag
from retrospect.plans import analytics_sql as AQ


def _split(source_dir: str, name: str, parts: int, out_dir: str, first: int) -> None:
    """Write ``name`` as ``parts`` files (rows in file order); keep only the first ``first`` files."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(first):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(out_dir, f"{name}-{i}.parquet"))


@pytest.fixture()
def feed_dir():
    return tempfile.mkdtemp(prefix="retrospect-feed-")


def _folder():
    return tempfile.mkdtemp(prefix="retrospect-stream-")


def test_paid_counts_resume_without_double_counting(spark, data_dir, feed_dir):
    source = os.path.join(data_dir, "sf0.001")
    folder = _folder()
    _split(source, "registrations", 3, feed_dir, 2)
    J.paid_enrolment_counts(spark, J.stream_table(spark, feed_dir, "registrations", 1), folder)
    _split(source, "registrations", 3, feed_dir, 3)
    out = J.paid_enrolment_counts(spark, J.stream_table(spark, feed_dir, "registrations", 1), folder)
    again = J.paid_enrolment_counts(spark, J.stream_table(spark, feed_dir, "registrations", 1), folder)
    assert bag(again.collect()) == bag(out.collect())
    assert_same_bag(out, source, AQ.STREAM_PAID_ENROLMENT_COUNTS_SQL)


def test_withdrawal_daily_and_signups_match_batch(spark, data_dir, feed_dir):
    source = os.path.join(data_dir, "sf0.001")
    _split(source, "refunds", 3, feed_dir, 3)
    _split(source, "students", 2, feed_dir, 2)
    out = J.withdrawal_daily(spark, J.stream_table(spark, feed_dir, "refunds", 1), _folder())
    assert_same_bag(out, source, AQ.STREAM_WITHDRAWAL_DAILY_SQL)
    signups = J.branch_signups(spark, J.stream_table(spark, feed_dir, "students", 1), _folder())
    assert_same_bag(signups, source, AQ.STREAM_BRANCH_SIGNUPS_SQL)


def test_registration_dedup_across_batches(spark, data_dir, feed_dir):
    source = os.path.join(data_dir, "odd")
    if not os.path.isdir(source):
        pytest.skip("no odd tables")
    _split(source, "registrations", 3, feed_dir, 3)
    out = J.registration_dedup(spark, J.stream_table(spark, feed_dir, "registrations", 1), _folder())
    assert_same_bag(out, source, AQ.STREAM_REGISTRATION_DEDUP_SQL)


def test_student_statistics_stream_resumes_and_matches_batch(spark, data_dir, feed_dir):
    source, folder = os.path.join(data_dir, "sf0.001"), _folder()
    src = Sources.load(spark, source)
    target = "retrospect_test.live_statistics_" + os.path.basename(folder).replace("-", "_")
    for files in (1, 2):  # the second half arrives while the job is stopped
        _split(source, "registrations", 2, feed_dir, files)
        _split(source, "refunds", 2, feed_dir, files)
        out = J.student_statistics_stream(
            spark, J.stream_table(spark, feed_dir, "registrations", 1), J.stream_table(spark, feed_dir, "refunds", 1),
            src, ReportConfig(), folder, target,
        )
        # A new session knows no tables and finds what earlier ones wrote.
        if files == 1:
            spark.sql(f"DROP TABLE {target}")
    assert bag(out.collect()) == bag(S.student_statistics(src).collect())


def test_profile_refresh_stream_matches_batch(spark, data_dir, feed_dir):
    source, folder = os.path.join(data_dir, "sf0.001"), _folder()
    src = Sources.load(spark, source)
    target = "retrospect_test.live_profile_" + os.path.basename(folder).replace("-", "_")
    for files in (1, 2):
        for name in J.FEED_TABLES:
            _split(source, name, 2, feed_dir, files)
        feeds = {n: J.stream_table(spark, feed_dir, n, 1) for n in J.FEED_TABLES}
        out = J.profile_refresh(spark, feeds, src, ReportConfig(), folder, target)
    assert bag(out.collect()) == bag(S.student_profile(src).collect())


def test_late_flags_do_not_depend_on_batches(spark, data_dir, feed_dir):
    import datetime as dt

    source = os.path.join(data_dir, "sf0.001")
    _split(source, "registration_feed", 3, feed_dir, 3)
    rows = pq.read_table(os.path.join(source, "registration_feed.parquet")).to_pylist()
    want = [(*r.values(), r["reg_time"] is not None and r["arrive_time"] - r["reg_time"] > dt.timedelta(days=30)) for r in rows]
    assert 0 < sum(r[-1] for r in want) < len(want)
    split = J.flag_late_registrations(spark, J.stream_table(spark, feed_dir, "registration_feed", 1), _folder())
    assert bag(split.collect()) == bag(want)
    assert bag(J.stream_late_registration_watermark(spark, source).collect()) == bag(want)


def test_entry_points_read_part_files_and_resume(spark, data_dir, feed_dir):
    source, folder = os.path.join(data_dir, "sf0.001"), _folder()
    for name in ("registrations", "refunds", "students"):
        os.mkdir(os.path.join(feed_dir, f"{name}.parquet"))
    land = lambda name, n: _split(source, name, 3, os.path.join(feed_dir, f"{name}.parquet"), n)
    jobs = {
        "registrations": [(J.stream_paid_enrolment_counts, AQ.STREAM_PAID_ENROLMENT_COUNTS_SQL), (J.stream_registration_dedup, AQ.STREAM_REGISTRATION_DEDUP_SQL)],
        "refunds": [(J.stream_withdrawal_daily, AQ.STREAM_WITHDRAWAL_DAILY_SQL)],
        "students": [(J.stream_branch_signups, AQ.STREAM_BRANCH_SIGNUPS_SQL)],
    }
    for name, streams in jobs.items():
        land(name, 1)
        for k, (stream, _) in enumerate(streams):
            assert stream(spark, feed_dir, folder=f"{folder}/{name}{k}").count() > 0
        for i in (1, 2):  # more files arrive while the job is stopped
            table = pq.read_table(os.path.join(source, f"{name}.parquet"))
            n = table.num_rows
            pq.write_table(table.slice(n * i // 3, n * (i + 1) // 3 - n * i // 3), os.path.join(feed_dir, f"{name}.parquet", f"{name}-{i}.parquet"))
        for k, (stream, sql) in enumerate(streams):
            assert_same_bag(stream(spark, feed_dir, folder=f"{folder}/{name}{k}"), source, sql)


def test_only_the_files_of_wanted_values_are_read(spark):
    table = BatchTable(spark, _folder(), T.StructType.fromDDL("city string, v long"), split_by="city")
    assert table.rows().count() == 0
    table.write(spark.createDataFrame([("01", 1), ("2", 2), ("2", 3)], "city string, v long"), 0)
    table.write(spark.createDataFrame([("3", 4)], "city string, v long"), 1)
    table.write(spark.createDataFrame([], "city string, v long"), 2)
    wanted = table.rows().where("city = '01'")
    assert [(r.city, r.v, r.batch_id) for r in wanted.collect()] == [("01", 1, 0)]
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city" in plan


def test_a_repeated_batch_replaces_itself(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = BatchTable(spark, _folder(), schema)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5), (None, 7)], [("b", None), (None, 8)]]
    for i in (0, 1, 2, 3, 3):
        table.write(spark.createDataFrame(batches[i], schema), i)
    assert table.rows().count() == 7
    assert bag(table.latest(["k"]).collect()) == bag([("a", 2), ("b", None), ("c", 5), (None, 8)])
