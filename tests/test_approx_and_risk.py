"""Approximate reports within their error bounds, and the risk scores' properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retrospect import reports as R
from retrospect.plans import risk
from retrospect.sources import Sources


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_students_within_five_percent(spark, source_dir):
    approx = {r["city_id"]: r["approx_students"] for r in R.approx_branch_distinct_students(spark, source_dir).collect()}
    src = Sources.load(spark, source_dir)
    exact = {
        r["city_id"]: r["n"]
        for r in src.registrations.filter((F.col("pay_flag") == "1") & (F.col("reg_time") < F.lit("2018-01-09").cast("timestamp_ntz")))
        .groupBy("city_id").agg(F.countDistinct("stu_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_staff_reach_within_five_percent(spark, source_dir):
    approx = {(r["city_id"], r["tea_id"]): r["approx_students"] for r in R.approx_staff_reach(spark, source_dir).collect()}
    exact = {(r["city_id"], r["tea_id"]): r["students"] for r in R.staff_distinct_students(spark, source_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quartiles_within_rank_bounds(spark, source_dir):
    stats = R.student_statistics(spark, source_dir)
    values = {}
    for r in stats.select("city_id", "stu_curriculum_amounts").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in R.approx_lesson_quantiles(spark, source_dir).collect():
        vals = values[r["city_id"]]
        n = len(vals)
        assert r["students"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in vals
            assert sum(v < q for v in vals) <= p * n + 0.01 * n
            assert sum(v <= q for v in vals) >= p * n - 0.01 * n


def test_exact_quartiles_brute_force(spark, source_dir):
    stats = R.student_statistics(spark, source_dir)
    values = {}
    for r in stats.select("city_id", "stu_curriculum_amounts").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in R.branch_lesson_quantiles(spark, source_dir).collect():
        vals = sorted(values[r["city_id"]])
        n = len(vals)
        for k, q in ((1, r["q25"]), (2, r["q50"]), (3, r["q75"])):
            assert q == min(v for v in vals if 4 * sum(x <= v for x in vals) >= k * n)
        assert r["max_lessons"] == vals[-1]


def test_risk_scores_cover_current_enrolments_and_rank_segments(spark, source_dir):
    src = Sources.load(spark, source_dir)
    import datetime as dt

    as_of = dt.date(2018, 1, 8)
    scores = risk.score(src, as_of)
    rows = scores.collect()
    assert rows and all(0.0 < r["risk"] < 1.0 for r in rows)
    current = risk.current_enrolments(src, as_of)
    assert len(rows) == current.count()
    going = {(r.city_id, r.cla_id) for r in src.sessions.where("cuc_date > '2018-01-08'").select("city_id", "cla_id").distinct().collect()}
    assert all((r["city_id"], r["cla_id"]) in going for r in rows)
    # Smoothed segment rates are proper probabilities.
    counts = risk.feature_counts(risk.training_examples(src, as_of, dt.timedelta(days=365)))
    base = risk.base_rate(counts)
    rates = {r["class_type"]: r["rate_class_type"] for r in risk.feature_rates(counts, "class_type", base, 20.0).collect()}
    assert all(0.0 < v < 1.0 for v in rates.values())


def test_risk_scores_equal_brute_force(spark, data_dir):
    import datetime as dt
    import math

    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    as_of, horizon, weight = dt.date(2018, 1, 8), dt.timedelta(days=365), 20.0
    examples = risk.training_examples(src, as_of, horizon).toPandas()
    current = risk.current_enrolments(src, as_of).toPandas()
    base = (examples["label"].sum() + 1.0) / (len(examples) + 2.0)
    logit = lambda p: math.log(p / (1.0 - p))
    rates = {}
    for f in risk.FEATURES:
        g = examples.groupby(f, dropna=False)["label"].agg(["sum", "count"])
        rates[f] = {k: (row["sum"] + weight * base) / (row["count"] + weight) for k, row in g.iterrows()}
    want = []
    for _, row in current.iterrows():
        total = logit(base)
        for f in risk.FEATURES:
            rate = rates[f].get(row[f], base)
            if isinstance(rate, float) and math.isnan(rate):
                rate = base
            total += logit(rate) - logit(base)
        want.append(1.0 / (1.0 + math.exp(-total)))
    got = sorted(r["risk"] for r in risk.score(src, as_of, horizon, weight).collect())
    assert len(got) == len(want)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, sorted(want)))


def test_a_student_who_paid_again_is_scored(spark, data_dir):
    import datetime as dt

    src, as_of, key = Sources.load(spark, os.path.join(data_dir, "sf0.001")), dt.date(2018, 1, 8), ["city_id", "stu_id", "cur_cla_id"]
    first = risk.current_enrolments(src, as_of).where("reg_time is not null").orderBy(*key, "reg_time").first()
    # Made-up withdrawals of this student: the day before enrolling, then the day after.
    for days, stays in ((-1, True), (1, False)):
        row = [(first.city_id, None, first.stu_id, first.cur_cla_id, "2", first.reg_time + dt.timedelta(days=days), 1, 1)]
        refunds = src.refunds.where(~((F.col("city_id") == first.city_id) & (F.col("stu_id") == first.stu_id)))
        changed = src.replace(refunds=refunds.unionByName(spark.createDataFrame(row, src.refunds.schema)))
        found = {tuple(r) for r in risk.current_enrolments(changed, as_of).select(*key, "reg_time").collect()}
        assert ((*[first[k] for k in key], first.reg_time) in found) == stays
