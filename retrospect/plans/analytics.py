"""Branch-level reports built on the profile stages.

Every report aggregates with partial (map-side) aggregation before its
shuffle, so a hot branch is combined inside each task before it travels.
Windows only run over already-aggregated tables (a few rows per branch).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retrospect.config import ReportConfig
from retrospect.plans import staff as E
from retrospect.plans import students as S
from retrospect.plans.enrolments import (
    after_start_withdrawals,
    enrolment_rows,
    held_sessions,
    live_students,
    paid_registrations,
    started_eligible_classes,
)
from retrospect.sources import Sources

QUARTILES = (1, 2, 3)  # q25, q50, q75 as quarters


def _cfg(cfg: ReportConfig | dt.date | None) -> ReportConfig:
    return S._cfg(cfg)


def branch_active_students(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Live students signed up by the cutoff per branch (the effort population)."""
    c = _cfg(cfg)
    return live_students(src, c.as_of).groupBy("city_id").agg(F.count(F.lit(1)).alias("students"))


def branch_signup_cohorts(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Live students per branch and sign-up year, with years since that year."""
    c = _cfg(cfg)
    live = live_students(src, c.as_of).withColumn("signup_year", F.year("create_time"))
    return live.groupBy("city_id", "signup_year").agg(F.count(F.lit(1)).alias("students")).select(
        "city_id", "signup_year", (F.lit(c.as_of.year) - F.col("signup_year")).cast("int").alias("study_years"), "students"
    )


def branch_mode_mix(profile: DataFrame) -> DataFrame:
    """Profiled students per branch and delivery-mode segment, with the segment's share."""
    counts = profile.groupBy("city_id", "class_type").agg(F.count(F.lit(1)).alias("students"))
    branch = Window.partitionBy("city_id")
    return counts.select(
        "city_id", "class_type", "students", (F.col("students") / F.sum("students").over(branch)).alias("share")
    )


def first_subject_mix(profile: DataFrame) -> DataFrame:
    """Profiled students per branch by the subject of their first lesson."""
    return profile.groupBy("city_id", "stu_first_class_subject_id").agg(F.count(F.lit(1)).alias("students"))


def study_years_distribution(profile: DataFrame) -> DataFrame:
    """Profiled students per branch by years since sign-up, with mean lessons attended."""
    return profile.groupBy("city_id", "stu_study_years").agg(
        F.count(F.lit(1)).alias("students"), F.avg("stu_curriculum_amounts").alias("avg_lessons")
    )


def staff_tenure_distribution(profile: DataFrame) -> DataFrame:
    """Profiled staff per branch by years since their first lesson, with sessions taught."""
    return profile.groupBy("tea_city_id", "tea_teach_years").agg(
        F.count(F.lit(1)).alias("staff"), F.sum("tea_cuc_amounts").cast("bigint").alias("sessions")
    )


def refund_rate_by_branch(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Paid enrolments and after-start withdrawals by the cutoff per branch, and their ratio.

    One aggregation over the tagged union of both tables, so no join.
    """
    c = _cfg(cfg)
    paid = paid_registrations(src, c.as_of).select("city_id", F.lit(1).alias("p"), F.lit(0).alias("w"))
    gone = after_start_withdrawals(src, c.as_of).select("city_id", F.lit(0).alias("p"), F.lit(1).alias("w"))
    agg = paid.unionByName(gone).groupBy("city_id").agg(
        F.sum("p").cast("bigint").alias("paid"), F.sum("w").cast("bigint").alias("withdrawn")
    )
    return agg.select(
        "city_id", "paid", "withdrawn",
        F.when(F.col("paid") > 0, F.col("withdrawn") / F.col("paid")).alias("rate"),
    )


def late_joiner_share(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Share of paid spans that start after the class's first session, per branch and mode."""
    spans = S.paid_session_span(src, _cfg(cfg))
    agg = spans.groupBy("city_id", "class_type").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count(F.when(F.col("cuc_start_no") > 1, F.lit(1))).alias("late"),
    )
    return agg.select("city_id", "class_type", "enrolments", "late", (F.col("late") / F.col("enrolments")).alias("share"))


def venue_session_counts(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Held sessions and classes per branch and venue, over started eligible classes.

    Sessions are counted per class before the join, so the join meets one row
    per class.
    """
    c = _cfg(cfg)
    per_class = held_sessions(src, c.as_of).groupBy("city_id", "cla_id").agg(F.count(F.lit(1)).alias("n"))
    cls = started_eligible_classes(src, c.as_of).select("city_id", "cla_id", "venue_id")
    return (
        per_class.join(cls, ["city_id", "cla_id"], "inner")
        .groupBy("city_id", "venue_id")
        .agg(F.sum("n").cast("bigint").alias("sessions"), F.count(F.lit(1)).alias("classes"))
    )


def staff_monthly_sessions(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Sessions per active staff member and calendar month, from class assignments."""
    c = _cfg(cfg)
    per_month = (
        held_sessions(src, c.as_of)
        .withColumn("month", F.date_format("cuc_date", "yyyy-MM"))
        .groupBy("city_id", "cla_id", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = E.staff_classes(src, c).select("city_id", "tea_id", "cla_id")
    return (
        a.join(per_month, ["city_id", "cla_id"], "inner")
        .groupBy("city_id", "tea_id", "month")
        .agg(F.sum("n").cast("bigint").alias("sessions"))
    )


def top_classes_by_enrolment(src: Sources, cfg: ReportConfig | None = None, k: int = 10) -> DataFrame:
    """The ``k`` classes with most paid enrolments by the cutoff in each branch.

    ``row_number() <= k`` is planned as a window group limit, which keeps the
    top rows per branch inside each task before the shuffle.
    """
    c = _cfg(cfg)
    counts = paid_registrations(src, c.as_of).groupBy("city_id", F.col("cur_cla_id").alias("cla_id")).agg(
        F.count(F.lit(1)).alias("enrolments")
    )
    w = Window.partitionBy("city_id").orderBy(F.col("enrolments").desc(), F.col("cla_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    subjects = src.classes.select("city_id", "cla_id", "subj_name")
    return top.join(subjects, ["city_id", "cla_id"], "left").select("city_id", "rank", "cla_id", "enrolments", "subj_name")


def branch_lesson_quantiles(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Exact quartiles of lessons per student per branch.

    The quartile is the smallest value whose cumulative share reaches p.  It is
    read off a per-branch histogram of lesson counts, whose size is the number
    of distinct counts, not the number of students.
    """
    stats = S.student_statistics(src, _cfg(cfg))
    hist = stats.groupBy("city_id", F.col("stu_curriculum_amounts").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("city_id").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("city_id")
    cum = hist.select(
        "city_id", "v", F.sum("n").over(upto).alias("cum"), F.sum("n").over(whole).alias("total")
    )
    quart = {
        f"q{25 * q}": F.min(F.when(F.col("cum") * 4 >= F.col("total") * q, F.col("v"))).cast("bigint")
        for q in QUARTILES
    }
    return cum.groupBy("city_id").agg(
        F.first("total").cast("bigint").alias("students"),
        *[e.alias(n) for n, e in quart.items()],
        F.max("v").cast("bigint").alias("max_lessons"),
    )


def first_online_delay(profile: DataFrame) -> DataFrame:
    """Days from the first lesson to the first online lesson, for students who had one."""
    both = profile.filter(F.col("stu_first_class_time").isNotNull() & F.col("stu_first_online_class_time").isNotNull())
    first_day = F.to_date(F.substring("stu_first_class_time", 1, 10))
    online_day = F.to_date(F.substring("stu_first_online_class_time", 1, 10))
    days = F.datediff(online_day, first_day).cast("int")
    return both.select(
        "city_id", "stu_id", days.alias("days"),
        ((days == 0) & (F.col("stu_first_class_time") == F.col("stu_first_online_class_time"))).alias("online_first"),
    )


def _enrolments_by_cutoff(src: Sources, c: ReportConfig) -> DataFrame:
    return enrolment_rows(src, c.as_of)


def staff_distinct_students(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct students enrolled by the cutoff in each staff member's classes."""
    c = _cfg(cfg)
    enr = _enrolments_by_cutoff(src, c).select("city_id", "cla_id", "stu_id").distinct()
    a = E.staff_classes(src, c).select("city_id", "tea_id", "cla_id")
    return (
        a.join(enr, ["city_id", "cla_id"], "inner")
        .groupBy("city_id", "tea_id")
        .agg(F.countDistinct("stu_id").alias("students"))
    )


def approx_staff_reach(src: Sources, cfg: ReportConfig | None = None, precision: int = 14) -> DataFrame:
    """Estimate of the distinct students reached per staff member (standard error about 0.8% for 2**14 registers).

    Students are sketched once per class, whoever teaches it, and the sketches of a staff member's classes are
    merged.  So staff meet one row per class and never an enrolment.
    """
    c = _cfg(cfg)
    per_class = _enrolments_by_cutoff(src, c).groupBy("city_id", "cla_id").agg(F.hll_sketch_agg("stu_id", precision).alias("sketch"))
    assigned = E.staff_classes(src, c).select("city_id", "tea_id", "cla_id")
    reached = assigned.join(per_class, ["city_id", "cla_id"]).groupBy("city_id", "tea_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return reached.select("city_id", "tea_id", F.hll_sketch_estimate("sketch").cast("double").alias("approx_students"))


def approx_branch_distinct_students(src: Sources, cfg: ReportConfig | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct paid students by the cutoff per branch."""
    c = _cfg(cfg)
    return paid_registrations(src, c.as_of).groupBy("city_id").agg(
        F.approx_count_distinct("stu_id", rsd).cast("double").alias("approx_students")
    )


def approx_lesson_quantiles(src: Sources, cfg: ReportConfig | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of lessons per student per branch (rank error about 1/accuracy)."""
    stats = S.student_statistics(src, _cfg(cfg))
    q = F.percentile_approx("stu_curriculum_amounts", [0.25, 0.5, 0.75], accuracy)
    agg = stats.groupBy("city_id").agg(F.count(F.lit(1)).alias("students"), q.alias("q"))
    return agg.select(
        "city_id", "students",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
    )


def substitute_sessions(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Held sessions taught by someone other than the class's lead teacher."""
    c = _cfg(cfg)
    s = held_sessions(src, c.as_of).select(
        "city_id", "cla_id", "cuc_id", "cuc_no", "cuc_date", F.col("tea_id").alias("session_tea_id")
    )
    cls = src.classes.select("city_id", "cla_id", F.col("tea_id").alias("class_tea_id"))
    j = s.join(cls, ["city_id", "cla_id"], "inner")
    return j.filter(
        F.col("session_tea_id").isNotNull() & F.col("class_tea_id").isNotNull()
        & (F.col("session_tea_id") != F.col("class_tea_id"))
    ).select("city_id", "cla_id", "cuc_id", "cuc_no", "cuc_date", "session_tea_id", "class_tea_id")


def class_enrolment_counts(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per class: paid and after-start-withdrawal rows by the cutoff, and whether it is known and eligible."""
    c = _cfg(cfg)
    paid = paid_registrations(src, c.as_of).select(
        "city_id", F.col("cur_cla_id").alias("cla_id"), F.lit(1).alias("p"), F.lit(0).alias("w")
    )
    gone = after_start_withdrawals(src, c.as_of).select(
        "city_id", F.col("rc_cla_id").alias("cla_id"), F.lit(0).alias("p"), F.lit(1).alias("w")
    )
    counts = paid.unionByName(gone).groupBy("city_id", "cla_id").agg(
        F.sum("p").cast("bigint").alias("paid"), F.sum("w").cast("bigint").alias("withdrawn")
    )
    known = src.classes.select("city_id", "cla_id", F.lit(True).alias("known"))
    eligible = started_eligible_classes(src, c.as_of).select("city_id", "cla_id", F.lit(True).alias("eligible"))
    return (
        counts.join(known, ["city_id", "cla_id"], "left")
        .join(eligible, ["city_id", "cla_id"], "left")
        .select(
            "city_id", "cla_id", "paid", "withdrawn",
            F.coalesce("known", F.lit(False)).alias("known"), F.coalesce("eligible", F.lit(False)).alias("eligible"),
        )
    )
