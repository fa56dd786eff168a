"""Withdrawal risk of current paid enrolments, learned from past withdrawals.

Training examples are paid enrolments old enough for their outcome to be
known: registered at least ``horizon`` before the cutoff.  The label says the
same student withdrew from the same class after it began and after enrolling, by the cutoff.

The model is naive-Bayes log-odds over smoothed segment rates: for each
feature value the withdrawal rate is shrunk toward the overall rate with
``prior_weight`` pseudo-examples, and a score adds each feature's log-odds lift
to the overall log-odds.  Every rate is a grouped count, so training is one
aggregation whatever the data size, and scoring joins one small rate table
per feature.

Current enrolments are paid registrations by the cutoff in started eligible
classes that have sessions left, with no after-start withdrawal by the cutoff.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retrospect.config import DEFAULT_AS_OF, as_date
from retrospect.plans.enrolments import after_start_withdrawals, live_students, paid_registrations, started_eligible_classes
from retrospect.sources import Sources
from retrospect.sources.sinks import work_dir

FEATURES = ("city_id", "class_type", "term_id", "subj_id", "late_joiner", "tenure_band")


def _enrolment_features(src: Sources, regs: DataFrame, as_of: dt.date) -> DataFrame:
    cls = started_eligible_classes(src, as_of).select(
        "city_id", F.col("cla_id").alias("cur_cla_id"), "class_type", "term_id", "subj_id", "total_cuc_cnt"
    )
    signup = live_students(src, as_of).select("city_id", "stu_id", "create_time")
    j = regs.join(cls, ["city_id", "cur_cla_id"], "inner").join(signup, ["city_id", "stu_id"], "left")
    years = F.year("reg_time") - F.year("create_time")
    return j.select(
        "city_id", "stu_id", "cur_cla_id", "reg_time", "class_type", "term_id", "subj_id",
        F.coalesce((F.col("total_cuc_cnt") - F.col("reg_cuc_cnt") + 1 > 1).cast("string"), F.lit("unknown")).alias("late_joiner"),
        F.when(F.col("create_time").isNull(), F.lit("unknown"))
        .when(years <= 0, F.lit("0")).when(years == 1, F.lit("1")).otherwise(F.lit("2+")).alias("tenure_band"),
    )


def _with_withdrawal(enrolments: DataFrame, src: Sources, as_of: dt.date) -> DataFrame:
    """Adds ``withdrew``: the student left the class after it began and on or after the enrolment, by the cutoff.

    A withdrawal before the enrolment ended an earlier one: the student came back.
    """
    # A student has few withdrawals.  Listed per student, they meet the enrolments where the sign-up did, without another shuffle.
    gone = after_start_withdrawals(src, as_of).groupBy("city_id", "stu_id").agg(F.collect_list(F.struct("rc_cla_id", "refund_time")).alias("gone"))
    ended = F.exists("gone", lambda w: (w["rc_cla_id"] == F.col("cur_cla_id")) & (w["refund_time"] >= F.col("reg_time")))
    return enrolments.join(gone, ["city_id", "stu_id"], "left").withColumn("withdrew", F.coalesce(ended, F.lit(False))).drop("gone")


def _running_classes(src: Sources, as_of: dt.date) -> DataFrame:
    """Classes with a session after ``as_of``; nobody can withdraw from the others."""
    return src.sessions.filter(F.col("cuc_date") > F.lit(as_of)).select("city_id", F.col("cla_id").alias("cur_cla_id")).distinct()


def current_enrolments(src: Sources, as_of: dt.date) -> DataFrame:
    """Paid enrolments in running classes that no after-start withdrawal has ended so far."""
    paid = paid_registrations(src, as_of).join(_running_classes(src, as_of), ["city_id", "cur_cla_id"], "left_semi")
    return _with_withdrawal(_enrolment_features(src, paid, as_of), src, as_of).where("not withdrew").drop("withdrew")


def training_examples(src: Sources, as_of: dt.date, horizon: dt.timedelta) -> DataFrame:
    """Labelled past paid enrolments (label 1 = withdrew after start, by the cutoff)."""
    old = paid_registrations(src, as_of - horizon)
    known = _with_withdrawal(_enrolment_features(src, old, as_of), src, as_of)
    return known.withColumn("label", F.col("withdrew").cast("int")).drop("withdrew")


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def feature_counts(examples: DataFrame) -> DataFrame:
    """Examples (``n``) and withdrawals (``pos``) per value of each feature, in one aggregation."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return examples.select("label", F.inline(values)).groupBy("feature", "value").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))


def base_rate(counts: DataFrame) -> float:
    """Overall withdrawal rate with add-one smoothing (a single aggregated number)."""
    # Every example has one value of the first feature.
    row = counts.where(F.col("feature") == FEATURES[0]).agg(F.sum("pos").alias("pos"), F.sum("n").alias("n")).first()
    return ((row.pos or 0) + 1.0) / ((row.n or 0) + 2.0)


def feature_rates(counts: DataFrame, feature: str, base: float, prior_weight: float) -> DataFrame:
    """Smoothed withdrawal rate per value of one feature: (value, rate)."""
    return counts.where(F.col("feature") == feature).select(
        F.col("value").alias(feature), ((F.col("pos") + F.lit(prior_weight * base)) / (F.col("n") + F.lit(prior_weight))).alias(f"rate_{feature}")
    )


def score(src: Sources, as_of: dt.date, horizon: dt.timedelta = dt.timedelta(days=365), prior_weight: float = 20.0) -> DataFrame:
    """Risk per current paid enrolment: (city_id, stu_id, cla_id, reg_time, risk)."""
    work_dir(src.registrations.sparkSession)
    counts = feature_counts(training_examples(src, as_of, horizon)).checkpoint()
    base = base_rate(counts)
    base_logit = F.lit(float(_py_logit(base)))
    total = base_logit
    scored = current_enrolments(src, as_of)
    for f in FEATURES:
        # There are as many rates as branches or subjects.  Joined by shuffling, all enrolments of a value would go to one task.
        scored = scored.join(F.broadcast(feature_rates(counts, f, base, prior_weight)), [f], "left")
        rate = F.coalesce(F.col(f"rate_{f}"), F.lit(base))
        total = total + (_logit(rate) - base_logit)
    return scored.select(
        "city_id", "stu_id", F.col("cur_cla_id").alias("cla_id"), "reg_time",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).alias("risk"),
    )


def _py_logit(p: float) -> float:
    return math.log(p / (1.0 - p))


def withdrawal_risk_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk that each current paid enrolment ends in an after-start withdrawal."""
    return score(Sources.load(spark, source_dir), as_date(as_of))
