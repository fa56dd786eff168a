"""Reports on how students stay, how full classes are, and whether withdrawals and timetables add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retrospect.config import PAID, ReportConfig
from retrospect.functions import clean_name, rounded_product
from retrospect.plans import students as S
from retrospect.plans.enrolments import eligible_classes_any_start, held_sessions, paid_registrations, started_eligible_classes
from retrospect.sources import Sources

LESSON_MINUTES = 156


def class_fill_rate(src: Sources, seats: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct students with a paid enrolment by the cutoff against the seats of each eligible class."""
    c = cfg or ReportConfig()
    enrolled = paid_registrations(src, c.as_of).groupBy("city_id", F.col("cur_cla_id").alias("cla_id")).agg(F.countDistinct("stu_id").alias("enrolled"))
    classes = eligible_classes_any_start(src).select("city_id", "cla_id")
    rate = F.when(F.col("seat_cnt") > 0, F.col("enrolled") / F.col("seat_cnt"))
    return (
        classes.join(enrolled, ["city_id", "cla_id"], "left").join(seats, ["city_id", "cla_id"], "left")
        .withColumn("enrolled", F.coalesce("enrolled", F.lit(0).cast("bigint")))
        .select("city_id", "cla_id", "enrolled", "seat_cnt", rate.alias("fill_rate"))
    )


def refund_reconciliation(src: Sources) -> DataFrame:
    """Each withdrawal with the latest enrolment it can have ended, and what does not fit.

    Enrolments are folded to their candidates per withdrawal before the
    choice, so a repeated withdrawal keeps its copies.
    """
    key = ["city_id", "stu_id", "rc_cla_id"]
    wanted = src.refunds.select(*key, "refund_time").distinct()
    made = src.registrations.select("city_id", "stu_id", F.col("cur_cla_id").alias("rc_cla_id"), "reg_time", F.col("reg_cuc_cnt").alias("enrolled_cnt"), "pay_flag")
    latest = F.max(F.when(F.col("reg_time") <= F.col("refund_time"), F.struct("reg_time", "enrolled_cnt", "pay_flag"))).alias("e")
    chosen = wanted.join(made, key).groupBy(*key, "refund_time").agg(latest, F.lit(True).alias("any"))
    chosen = chosen.toDF("city", "student", "class", "at", "e", "any")
    same = (F.col("city_id") == F.col("city")) & (F.col("stu_id") == F.col("student")) & (F.col("rc_cla_id") == F.col("class"))
    status = (
        F.when(F.col("any").isNull(), "no_enrolment").when(F.col("e").isNull(), "no_earlier_enrolment")
        .when(~F.col("e.enrolled_cnt").eqNullSafe(F.col("reg_cuc_cnt")), "count_differs").otherwise("matched")
    )
    return src.refunds.join(chosen, same & F.col("refund_time").eqNullSafe(F.col("at")), "left").select(
        *key, "ret_cla_type", "refund_time", "e.reg_time", "e.pay_flag", "e.enrolled_cnt",
        status.alias("status"), F.coalesce(F.col("e.pay_flag") == PAID, F.lit(False)).alias("still_paid"))


def _attended(src: Sources, c: ReportConfig, by: dict[str, Column], *of_class: str) -> DataFrame:
    """The sessions that each student's spans cover, counted by what ``by`` makes of a session, with columns ``of_class``.

    Sessions are counted per span, so no row is made for each student and session.
    """
    held = held_sessions(src, c.as_of).withColumns(by)
    covered = S.attended_spans(S.span_counts(src, c, *of_class), held, list(by))
    return covered.select("city_id", "stu_id", *of_class, *by, (F.col("copies") * F.col("span_sessions")).alias("n"))


def student_retention_cohorts(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Students of each starting quarter who attend in each later quarter, per branch."""
    attended = _attended(src, cfg or ReportConfig(), {"quarter": F.trunc("cuc_date", "quarter")})
    quarters = attended.select("city_id", "stu_id", "quarter").distinct()
    # A student has few quarters, so they meet in one row.
    per = quarters.groupBy("city_id", "stu_id").agg(F.min("quarter").alias("cohort"), F.collect_list("quarter").alias("quarters"))
    later = per.select("city_id", "cohort", F.explode("quarters").alias("quarter"))
    counts = later.groupBy("city_id", "cohort", "quarter").agg(F.count(F.lit(1)).alias("students"))
    first = counts.filter("quarter = cohort").select("city_id", "cohort", F.col("students").alias("started"))
    gap = (F.months_between("quarter", "cohort") / 3).cast("int")
    return counts.join(first, ["city_id", "cohort"]).select("city_id", "cohort", gap.alias("quarters_later"), "students", (F.col("students") / F.col("started")).alias("share"))


def staff_timetable_clashes(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Pairs of sessions that one teacher is down for at overlapping times.

    Sessions are dealt into spans of one lesson's length; two that overlap lie in the same span or in
    neighbouring ones, so each session meets only those around it.
    """
    c = cfg or ReportConfig()
    known = started_eligible_classes(src, c.as_of).select("city_id", "cla_id")
    start = F.to_timestamp_ntz(F.concat_ws(" ", F.col("cuc_date").cast("string"), F.col("cuc_s_time")), F.lit("yyyy-MM-dd HH:mm"))
    held = src.sessions.filter((F.col("cuc_date") <= F.lit(c.as_of)) & F.col("tea_id").isNotNull() & F.col("cuc_s_time").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$"))
    times = held.join(known, ["city_id", "cla_id"], "left_semi").select("city_id", "tea_id", "cuc_id", start.alias("start")).distinct()
    minute = F.timestamp_diff("MINUTE", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("start"))
    placed = times.withColumn("minute", minute).withColumn("span", F.floor(F.col("minute") / LESSON_MINUTES))
    first = placed.select("city_id", "tea_id", F.col("cuc_id").alias("first_cuc_id"), F.col("start").alias("first_start"), F.col("minute").alias("m1"), F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"))
    second = placed.select("city_id", "tea_id", F.col("cuc_id").alias("second_cuc_id"), F.col("start").alias("second_start"), F.col("minute").alias("m2"), "span")
    gap = F.col("m2") - F.col("m1")
    clash = (gap < LESSON_MINUTES) & ((gap > 0) | ((gap == 0) & (F.col("first_cuc_id") < F.col("second_cuc_id"))))
    return first.join(second, ["city_id", "tea_id", "span"]).filter(clash & (F.col("first_cuc_id") != F.col("second_cuc_id"))).select(
        "city_id", "tea_id", "first_cuc_id", "second_cuc_id", "first_start", "second_start", (F.lit(LESSON_MINUTES) - gap).cast("int").alias("overlap_minutes"))


def student_year_recap(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Lessons, hours, subjects and teachers of each student per calendar year, with the main subject and teacher."""
    c = cfg or ReportConfig()
    key = ["city_id", "stu_id", "year"]
    rows = _attended(src, c, {"year": F.year("cuc_date"), "taught_by": F.col("tea_id")}, "subj_id")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(v).alias("value")) for k, v in (("subj_id", "subj_id"), ("tea_id", "taught_by"))])
    # Dealt by student once, the rows are counted by subject, by teacher and in all where they lie.
    counts = rows.repartition("city_id", "stu_id").select(*key, "n", F.inline(kinds)).groupBy(*key, "kind", "value").agg(F.sum("n").alias("n"))

    def ranked(kind: str) -> list[Column]:
        known = (F.col("kind") == kind) & F.col("value").isNotNull()
        top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))["value"]
        return [F.count(F.when(known, F.lit(1))).alias(f"n_{kind}"), top.alias(f"top_{kind}")]

    lessons = F.sum(F.when(F.col("kind") == "subj_id", F.col("n"))).alias("lessons")
    totals = counts.groupBy(*key).agg(lessons, *ranked("subj_id"), *ranked("tea_id"))
    names = src.teachers.select("city_id", F.col("tea_id").alias("top_tea_id"), clean_name("tea_real_name").alias("top_tea_name"))
    joined = totals.join(names, ["city_id", "top_tea_id"], "left")
    return joined.select(*key, "lessons", rounded_product("lessons", c.hours_per_session).alias("hours"), F.col("n_subj_id").alias("subjects"),
                         F.col("n_tea_id").alias("teachers"), "top_subj_id", "top_tea_id", "top_tea_name")
