"""Student retrospective: seniority, attendance, first lessons, totals, effort, modes, profile.

Attendance is not recorded in the sources; it is derived from enrolments.  A
paid enrolment that bought the last ``reg_cuc_cnt`` sessions of a class covers
every session from ``total - reg_cuc_cnt + 1`` onward; an after-start
withdrawal covers sessions from its first bought session through its first
refunded session inclusive.

The per-session attendance tables (``paid_attendance``, ``refund_attendance``,
``student_attendance``) are enrolments times sessions, the largest data in the
job.  The profile never builds them: each enrolment meets one row per class that
lists its sessions, and takes from it how many the span covers and the first of
them.  Enrolments are shuffled twice, by class and by student.  The results equal
aggregating the full attendance table row for row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retrospect.config import ONLINE, ReportConfig
from retrospect.functions import (
    clean_name,
    mode_code,
    percent_text,
    rounded_product,
    row_id,
    span_ordinal,
    years_between,
)
from retrospect.operators import asc, desc, distinct_union, interval_join, rank_within
from retrospect.plans.enrolments import (
    after_start_withdrawals,
    eligible_classes_any_start,
    enrolment_rows,
    held_sessions,
    live_students,
    paid_registrations,
    started_eligible_classes,
)
from retrospect.sources import Sources

KS = ["city_id", "stu_id"]
# Beyond the ordinal of any session: the end of an enrolment that nobody broke off.
LAST_ORDINAL = 2**31 - 2
CLASS_ATTRS = ["venue_id", "venue_name", "subj_id", "subj_name", "class_type"]
# Fields of an attended session in the order that decides "first": time (null
# first), then class, ordinal and teacher; the rest are carried along.
FIRST_ORDER = ["class_time", "cla_id", "cuc_no", "tea_id"]
FIRST_CARRIED = ["class_type"]
# Only the class type travels with enrolments through the shuffles; venue and
# subject text are looked up once per student for the winning session.
SPAN_ATTRS = ["class_type"]
LOOKUP_ATTRS = ["venue_id", "venue_name", "subj_id", "subj_name"]
FIRST_OUTPUT = {
    "stu_first_class_time": "class_time",
    "stu_first_class_venue_id": "venue_id",
    "stu_first_class_venue_name": "venue_name",
    "stu_first_class_teacher_id": "tea_id",
    "stu_first_class_subject_id": "subj_id",
    "stu_first_class_subject_name": "subj_name",
}


def _cfg(cfg: ReportConfig | dt.date | None) -> ReportConfig:
    if cfg is None:
        return ReportConfig()
    if isinstance(cfg, ReportConfig):
        return cfg
    return ReportConfig(as_of=cfg)


# ---------------------------------------------------------------- seniority


def student_scope(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct (student, branch, branch name, class) with a paid enrolment or an
    after-start withdrawal, each by the cutoff.  Classes are not consulted."""
    c = _cfg(cfg)
    paid = paid_registrations(src, c.as_of).select("stu_id", "city_id", "city_name", F.col("cur_cla_id").alias("cla_id"))
    gone = after_start_withdrawals(src, c.as_of).select("stu_id", "city_id", "city_name", F.col("rc_cla_id").alias("cla_id"))
    return distinct_union(paid, gone)


def student_enrolments(src: Sources) -> DataFrame:
    """As ``student_scope`` without any cutoff."""
    paid = paid_registrations(src, None).select("stu_id", "city_id", "city_name", F.col("cur_cla_id").alias("cla_id"))
    gone = after_start_withdrawals(src, None).select("stu_id", "city_id", "city_name", F.col("rc_cla_id").alias("cla_id"))
    return distinct_union(paid, gone)


def student_seniority(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Live students with cleaned name, sign-up order within (branch, branch name) and years since sign-up.

    The order is sign-up time, then student id.
    """
    c = _cfg(cfg)
    return seniority_of(live_students(src, c.as_of), c.as_of)


def seniority_of(live: DataFrame, as_of: dt.date | Column, by: Sequence[str] = ()) -> DataFrame:
    """``student_seniority`` of the given live students, separately for each value of the columns ``by``."""
    ranked = rank_within(
        live,
        group=[*by, "city_id", "city_name"],
        order=[asc("create_time"), asc("stu_id")],
        rank_col="stu_city_rank",
    )
    return ranked.select(
        *by,
        "city_id",
        "city_name",
        "stu_id",
        clean_name("stu_real_name").alias("stu_name"),
        F.col("create_time").alias("stu_register_time"),
        "stu_city_rank",
        years_between(as_of, F.year("create_time")).alias("stu_study_years"),
    )


def branch_population(src: Sources, as_of: dt.date) -> DataFrame:
    """Live students signed up by the cutoff per branch: (city_id, population)."""
    return live_students(src, as_of).groupBy("city_id").agg(F.count(F.lit(1)).alias("population"))


# ---------------------------------------------------------------- spans and attendance


def paid_session_span(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Paid enrolments by the cutoff in started eligible classes, with the first covered session."""
    c = _cfg(cfg)
    reg = paid_registrations(src, c.as_of).select("city_id", "stu_id", "cur_cla_id", "reg_cuc_cnt")
    cls = started_eligible_classes(src, c.as_of).select("city_id", "cla_id", "total_cuc_cnt", *CLASS_ATTRS)
    j = reg.join(cls, (reg["city_id"] == cls["city_id"]) & (reg["cur_cla_id"] == cls["cla_id"]), "inner")
    return j.select(
        reg["city_id"],
        reg["stu_id"],
        reg["cur_cla_id"],
        span_ordinal(cls["total_cuc_cnt"], reg["reg_cuc_cnt"]).cast("int").alias("cuc_start_no"),
        *[cls[a] for a in CLASS_ATTRS],
    )


def refund_session_span(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """After-start withdrawals by the cutoff in started eligible classes, with the
    first covered session and the first refunded session."""
    c = _cfg(cfg)
    ref = after_start_withdrawals(src, c.as_of).select("city_id", "stu_id", "rc_cla_id", "reg_cuc_cnt", "ret_cuc_cnt")
    cls = started_eligible_classes(src, c.as_of).select("city_id", "cla_id", "total_cuc_cnt", *CLASS_ATTRS)
    j = ref.join(cls, (ref["city_id"] == cls["city_id"]) & (ref["rc_cla_id"] == cls["cla_id"]), "inner")
    return j.select(
        ref["city_id"],
        ref["stu_id"],
        ref["rc_cla_id"],
        span_ordinal(cls["total_cuc_cnt"], ref["reg_cuc_cnt"]).cast("int").alias("cuc_start_no"),
        span_ordinal(cls["total_cuc_cnt"], ref["ret_cuc_cnt"]).cast("int").alias("cuc_end_no"),
        *[cls[a] for a in CLASS_ATTRS],
    )


ATTENDANCE_COLUMNS = [
    "city_id", "stu_id", "cla_id", "class_time", "venue_id", "venue_name", "tea_id",
    "subj_id", "subj_name", "class_type", "cuc_no",
]


def _attendance(spans: DataFrame, class_col: str, sessions: DataFrame, upper: str | None) -> DataFrame:
    s = sessions.select("city_id", "cla_id", "cuc_no", "class_time", "tea_id")
    j = interval_join(spans, s, [("city_id", "city_id"), (class_col, "cla_id")], "cuc_no", "cuc_start_no", upper)
    return j.select(
        spans["city_id"], spans["stu_id"], spans[class_col], s["class_time"], spans["venue_id"],
        spans["venue_name"], s["tea_id"], spans["subj_id"], spans["subj_name"], spans["class_type"], s["cuc_no"],
    )


def paid_attendance(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """One row per held session from each paid span's first session onward."""
    c = _cfg(cfg)
    return _attendance(paid_session_span(src, c), "cur_cla_id", held_sessions(src, c.as_of), None)


def refund_attendance(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """One row per held session from each withdrawal's first session through its
    first refunded session, both inclusive."""
    c = _cfg(cfg)
    return _attendance(refund_session_span(src, c), "rc_cla_id", held_sessions(src, c.as_of), "cuc_end_no")


def student_attendance(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Bag union of paid and withdrawn attendance, class column named cla_id."""
    c = _cfg(cfg)
    paid = paid_attendance(src, c).withColumnRenamed("cur_cla_id", "cla_id")
    gone = refund_attendance(src, c).withColumnRenamed("rc_cla_id", "cla_id")
    return paid.unionByName(gone).select(*ATTENDANCE_COLUMNS)


def covering_counts(spans: DataFrame, sessions: DataFrame, counts: Sequence[str]) -> DataFrame:
    """How much of ``counts`` covers each (city_id, cla_id, cuc_no) of ``sessions``; ordinals that nothing covers have no row.

    ``spans`` has a class, its first and last covered ordinal (``start``, ``end``) and the amounts to count.  They are added where a
    span starts and taken off after its end, and a running sum over the class gives what covers a session.  So the work
    grows with spans plus sessions, not with their product.
    """
    key = ["city_id", "cla_id"]
    step = lambda at, sign: F.struct(at.cast("long").alias("no"), *[(F.col(c) * sign).cast("long").alias(c) for c in counts])
    steps = spans.select(*key, F.explode(F.array(step(F.col("start"), 1), step(F.col("end").cast("long") + 1, -1))).alias("s")).select(*key, "s.*", F.lit(0).alias("held"))
    held = sessions.select(*key, F.col("cuc_no").cast("long").alias("no"), *[F.lit(0).cast("long").alias(c) for c in counts], F.lit(1).alias("held"))
    # A class has few different ordinals, however many students it has.
    points = steps.unionByName(held).groupBy(*key, "no").agg(*[F.sum(c).alias(c) for c in counts], F.sum("held").alias("held"))
    so_far = Window.partitionBy(*key).orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    covered = points.select(*key, F.col("no").cast("int").alias("cuc_no"), "held", *[F.sum(c).over(so_far).alias(c) for c in counts])
    return covered.where((F.col("held") > 0) & (F.greatest(*counts, F.lit(0)) > 0))


def session_headcount(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Attendance rows and distinct students of each held session, without building the attendance table."""
    c = _cfg(cfg)
    end = F.when(F.col("bounded"), F.col("cuc_end_no").cast("long")).otherwise(F.lit(LAST_ORDINAL))
    spans = _all_spans(src, c).select(*KS, "cla_id", F.col("cuc_start_no").cast("long").alias("start"), end.alias("end")).where("start <= end")
    # Of spans of one student in one class, each counts for what no earlier one covers, so a session meets a student once.
    earlier = Window.partitionBy(*KS, "cla_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.withColumn("start", F.greatest("start", F.max("end").over(earlier) + 1)).where("start <= end")
    kinds = spans.withColumns({"enrolments": F.lit(1), "students": F.lit(0)}).unionByName(fresh.withColumns({"enrolments": F.lit(0), "students": F.lit(1)}))
    summed = kinds.groupBy("city_id", "cla_id", "start", "end").agg(F.sum("enrolments").alias("enrolments"), F.sum("students").alias("students"))
    counts = covering_counts(summed, held_sessions(src, c.as_of), ["enrolments", "students"])
    return counts.select("city_id", "cla_id", "cuc_no", (F.col("enrolments") * F.col("held")).alias("headcount"), "students")


# ---------------------------------------------------------------- covered sessions


def spans_in(classes: DataFrame, src: Sources, as_of: dt.date | None, *extra: str) -> DataFrame:
    """Paid and withdrawn spans by the cutoff (all without one) in ``classes``, with their ``day`` and ``extra`` columns of the class.

    Paid spans have no upper bound (``bounded`` false, end fixed at 0 and
    never read).  Both kinds meet the classes in one join.
    """
    paid = paid_registrations(src, as_of).select(
        *KS, F.col("cur_cla_id").alias("cla_id"), "reg_cuc_cnt", F.lit(None).cast("int").alias("ret_cuc_cnt"),
        F.to_date("reg_time").alias("day"), F.lit(False).alias("bounded"),
    )
    gone = after_start_withdrawals(src, as_of).select(
        *KS, F.col("rc_cla_id").alias("cla_id"), "reg_cuc_cnt", "ret_cuc_cnt", F.to_date("refund_time").alias("day"), F.lit(True).alias("bounded")
    )
    cls = classes.select("city_id", "cla_id", "total_cuc_cnt", *SPAN_ATTRS, *extra)
    end = F.when(F.col("bounded"), span_ordinal("total_cuc_cnt", "ret_cuc_cnt").cast("int")).otherwise(F.lit(0))
    return paid.unionByName(gone).join(cls, ["city_id", "cla_id"], "inner").select(
        *KS, "cla_id", span_ordinal("total_cuc_cnt", "reg_cuc_cnt").cast("int").alias("cuc_start_no"), end.alias("cuc_end_no"),
        "bounded", *SPAN_ATTRS, "day", *extra,
    )


SPAN_KEY = ["city_id", "cla_id", "cuc_start_no", "cuc_end_no", "bounded"]


def _all_spans(src: Sources, c: ReportConfig, *extra: str) -> DataFrame:
    """Paid and withdrawn spans in started eligible classes.  Those with a null bound cover no session and are dropped."""
    spans = spans_in(started_eligible_classes(src, c.as_of), src, c.as_of, *extra).drop("day")
    return spans.where(F.col("cuc_start_no").isNotNull() & F.col("cuc_end_no").isNotNull())


def span_counts(src: Sources, c: ReportConfig, *extra: str) -> DataFrame:
    """The spans by the cutoff with the number of enrolments (``copies``) behind each row, and ``extra`` columns of the class.

    Hardly any enrolment is repeated, so rows are not folded: that would take a shuffle of them all.
    """
    return _all_spans(src, c, *extra).select(*KS, *SPAN_KEY[1:], *SPAN_ATTRS, *extra, F.lit(1).alias("copies"))


def covered_sessions(spans: DataFrame, sessions: DataFrame, by: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """``spans`` with what they cover of ``sessions``: how many, the first of them, and of those without a time how many.

    Columns ``by`` of the sessions split the numbers further.  A span that covers nothing has
    no ``span_sessions`` or 0 of them, and null for the first.

    A class has few sessions, so they are listed in one row and enrolments never multiply by them.
    """
    # Dealt by class alone, the lists lie where the enrolments of their classes do.
    held = sessions.select("city_id", "cla_id", *by, F.struct("class_time", "cuc_no", "tea_id").alias("session")).repartition("city_id", "cla_id")
    lists = held.groupBy("city_id", "cla_id", *by).agg(F.collect_list("session").alias("held"))
    within = lambda s: (s["cuc_no"] >= F.col("cuc_start_no")) & (~F.col("bounded") | (s["cuc_no"] <= F.col("cuc_end_no")))
    met = spans.join(lists, ["city_id", "cla_id"], how).select(*spans.columns, *by, F.filter("held", within).alias("covered"))
    found = met.withColumn("earliest", F.array_min("covered"))
    first = F.struct(*[F.col("cla_id") if x == "cla_id" else F.col(f"earliest.{x}").alias(x) for x in FIRST_ORDER], *FIRST_CARRIED)
    return found.select(
        *spans.columns, *by,
        F.array_size("covered").alias("span_sessions"),
        F.when(F.col("earliest").isNotNull(), first).alias("span_first"),
        F.array_size(F.filter("covered", lambda s: s["class_time"].isNull())).alias("span_untimed"),
        F.array_min(F.transform("covered", lambda s: s["class_time"])).alias("span_timed_first"),
    )


def first_cutoff(cutoffs: Sequence[dt.date], day: Column) -> Column:
    """The earliest cutoff on or after ``day``; null if there is none."""
    return F.array_min(cutoffs_from(cutoffs, day))


def cutoffs_from(cutoffs: Sequence[dt.date], day: Column) -> Column:
    """All cutoffs on or after ``day``."""
    return F.filter(F.array(*[F.lit(d) for d in cutoffs]), lambda d: d >= day)


def enrolment_spans(src: Sources, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Every paid or after-start-withdrawal row in an eligible class, over all times.

    ``since`` is the first cutoff by which the row is dated and its class has
    started, null if no cutoff is late enough.  Both the attended sessions (of rows
    with ``since``) and the delivery modes (of all rows) derive from it, so a job
    scans the enrolment tables once, whatever the number of cutoffs.
    """
    rows = spans_in(eligible_classes_any_start(src), src, None, "cla_s_date")
    since = F.when(F.col("day").isNotNull() & F.col("cla_s_date").isNotNull(), first_cutoff(cutoffs, F.greatest("day", "cla_s_date")))
    return rows.select(*KS, *SPAN_KEY[1:], *SPAN_ATTRS, since.alias("since"), F.lit(1).alias("copies"))


def enrolled_sessions(src: Sources, cutoffs: Sequence[dt.date], sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``enrolment_spans`` with the ``sessions`` that each covers once it counts; rows that cover none stay."""
    spans = enrolment_spans(src, cutoffs)
    # Without a start, a span covers nothing.
    counting = spans.withColumn("cuc_start_no", F.when(F.col("since").isNotNull(), F.col("cuc_start_no")))
    return covered_sessions(counting, sessions, by, "left").select(*KS, *SPAN_ATTRS, "since", *by, "copies", "span_sessions", "span_first")


def mode_mask() -> Column:
    """The set of delivery modes of a group of enrolments, as a bit sum."""
    return F.bit_or(F.col("class_type").cast("int")).cast("int").alias("mask")


def attended_spans(spans: DataFrame, sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The spans that cover any of ``sessions``, with what they cover."""
    return covered_sessions(spans, sessions, by).where("span_sessions > 0")


def activity_totals(attended: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Sessions attended, first session and first online session per ``keys``, and ``more`` aggregates.

    Callers deal the rows out by student first: hardly two of one student lie in the same task before that,
    so totals made there would only be more to move.
    """
    return attended.groupBy(*keys).agg(
        F.sum(F.col("copies") * F.col("span_sessions")).alias("sessions"),
        F.min("span_first").alias("first"),
        F.min(F.when(F.col("span_first.class_type") == ONLINE, F.col("span_first"))).alias("first_online"),
        *more,
    )


def for_profile(activity: DataFrame) -> DataFrame:
    """``activity`` with what the profile shows of the first online session, its time."""
    return activity.withColumn("first_online_time", F.col("first_online.class_time")).drop("first_online", "untimed", "timed_first")


def timeless_totals() -> list[Column]:
    """For ``activity_totals``: sessions without a time, and the first time of the others."""
    return [F.sum(F.col("copies") * F.col("span_untimed")).alias("untimed"), F.min("span_timed_first").alias("timed_first")]


def student_activity(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per attending student: sessions attended, first session and first online session.

    Equal to aggregating ``student_attendance`` (duplicates counted, first by
    class_time with nulls first, then class, ordinal and teacher) without
    building it.
    """
    c = _cfg(cfg)
    return activity_totals(attended_spans(span_counts(src, c), held_sessions(src, c.as_of)).repartition(*KS), KS, *timeless_totals())


def with_class_attrs(activity: DataFrame, src: Sources, struct_col: str) -> DataFrame:
    """Add the venue and subject of the class in ``struct_col`` (one lookup per student)."""
    cls = src.classes.select(
        F.col("city_id").alias("__city"), F.col("cla_id").alias("__cla"),
        *[F.col(a).alias(f"__{a}") for a in LOOKUP_ATTRS],
    )
    j = activity.join(
        cls, (F.col("city_id") == F.col("__city")) & (F.col(f"{struct_col}.cla_id") == F.col("__cla")), "left"
    )
    return j.withColumn(
        struct_col,
        F.when(
            F.col(struct_col).isNotNull(),
            F.col(struct_col).withField("venue_id", F.col("__venue_id"))
            .withField("venue_name", F.col("__venue_name"))
            .withField("subj_id", F.col("__subj_id"))
            .withField("subj_name", F.col("__subj_name")),
        ),
    ).drop("__city", "__cla", *[f"__{a}" for a in LOOKUP_ATTRS])


def _first_columns(struct_col: str) -> list:
    return [F.col(f"{struct_col}.{src}").alias(out) for out, src in FIRST_OUTPUT.items()]


def student_first_class(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Each student's earliest attended session by the cutoff."""
    return with_class_attrs(student_activity(src, cfg), src, "first").select(*KS, *_first_columns("first"))


def student_first_online_class(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Each student's earliest attended online session; students without one have no row."""
    online = student_activity(src, cfg).filter(F.col("first_online").isNotNull())
    return with_class_attrs(online, src, "first_online").select(*KS, *_first_columns("first_online"))


def _statistics_columns(c: ReportConfig, n: str = "sessions") -> list:
    return [
        F.col(n).cast("bigint").alias("stu_curriculum_amounts"),
        (F.col(n) * F.lit(c.student_handouts)).cast("bigint").alias("stu_handout_numbers"),
        rounded_product(n, c.hours_per_session).alias("stu_study_time_amounts"),
    ]


def student_statistics(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Sessions attended, handouts (11 per session) and hours (2.6 per session, 2 decimals)."""
    c = _cfg(cfg)
    return student_activity(src, c).select(*KS, *_statistics_columns(c))


def ranked_effort(activity: DataFrame, population: DataFrame, branch: Sequence[str] = ("city_id",)) -> DataFrame:
    """Activity rows with rank by sessions (desc, ties by id) and effort text.

    Everyone attending is ranked; branches without a live population drop out.
    """
    ranked = rank_within(
        activity,
        group=branch,
        order=[desc("sessions"), asc("stu_id")],
        rank_col="effort_rank",
    )
    # One row per branch, sent to the students: the other way round, a branch would be one task.
    return ranked.join(F.broadcast(population), list(branch), "inner").withColumn(
        "stu_strive_ratio", percent_text("effort_rank", "population")
    )


def student_effort(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Share of the branch's live students that each attending student outranks."""
    c = _cfg(cfg)
    return ranked_effort(student_activity(src, c), branch_population(src, c.as_of)).select(*KS, "stu_strive_ratio")


# ---------------------------------------------------------------- delivery modes


def student_mode_mask(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Bit sum of distinct delivery modes over a student's eligible classes, with no cutoff.

    Eligible class types are 1, 2 and 4, so the sum of distinct types is their
    bitwise OR; duplicates need not be removed first.
    """
    enr = enrolment_rows(src, None)
    cls = eligible_classes_any_start(src).select("city_id", "cla_id", F.col("class_type").cast("int").alias("mode_bit"))
    return (
        enr.join(cls, ["city_id", "cla_id"], "inner")
        .groupBy(*KS)
        .agg(F.bit_or("mode_bit").cast("int").alias("class_type"))
    )


def student_mode_code(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Delivery-mode mask recoded to the seven published segment codes."""
    c = _cfg(cfg)
    return student_mode_mask(src, c).select(*KS, mode_code("class_type", c.mode_codes).alias("class_type"))


# ---------------------------------------------------------------- profile


def student_profile(src: Sources, cfg: ReportConfig | None = None, stages: "StageWriter | None" = None) -> DataFrame:
    """The published per-student retrospective as of the cutoff.

    Seniority inner-joined to first lesson, totals, effort and mode code; the
    first online lesson and the first teacher's cleaned real name are optional.
    Ranks are not recomputed after the joins, so they keep gaps.

    ``stages`` (optional) stores each intermediate stage as a table and reads
    it back, cutting lineage between stages.
    """
    c = _cfg(cfg)
    keep = stages.store if stages is not None else (lambda _name, df: df)
    seniority = keep("student_seniority", student_seniority(src, c))
    enrolled = keep("student_enrolment_spans", enrolled_sessions(src, [c.as_of], held_sessions(src, c.as_of)))
    # Delivery modes are collected on the way, so enrolments go to their students once.
    activity = keep("student_activity", for_profile(activity_totals(enrolled.repartition(*KS), KS, mode_mask())))
    with_mode = activity.withColumn("class_type", mode_code("mask", c.mode_codes)).drop("mask")
    keep("student_mode_code", with_mode.select(*KS, "class_type"))
    # Seniority has one row per live student, so it also gives the population.
    population = seniority.groupBy("city_id").agg(F.count(F.lit(1)).alias("population"))
    effort = keep("student_effort", ranked_effort(with_mode.where("sessions > 0"), population))
    return assemble_profile(seniority, effort, src, c)


def assemble_profile(
    seniority: DataFrame, effort: DataFrame, src: Sources, c: ReportConfig, by: Sequence[str] = ()
) -> DataFrame:
    """The published columns from the finished stages, which match on the columns ``by`` too.

    ``effort`` has the delivery mode of each student as ``class_type``.
    """
    teachers = src.teachers.select(
        "city_id", F.col("tea_id").alias("first_tea_id"), clean_name("tea_real_name").alias("first_teacher_name")
    )
    base = with_class_attrs(
        seniority.join(effort, [*by, *KS], "inner"), src, "first"
    ).withColumn("first_tea_id", F.col("first.tea_id"))
    with_teacher = base.join(teachers, ["city_id", "first_tea_id"], "left")
    return with_teacher.select(
        *by,
        row_id("city_id", "stu_id").alias("id"),
        "stu_id",
        "stu_name",
        "stu_register_time",
        "city_id",
        "city_name",
        "stu_city_rank",
        F.col("first.class_time").alias("stu_first_class_time"),
        "class_type",
        F.col("first.venue_id").alias("stu_first_class_venue_id"),
        F.col("first.venue_name").alias("stu_first_class_venue_name"),
        F.col("first.tea_id").alias("stu_first_class_teacher_id"),
        F.col("first_teacher_name").alias("stu_first_class_teacher_name"),
        F.col("first.subj_id").alias("stu_first_class_subject_id"),
        F.col("first.subj_name").alias("stu_first_class_subject_name"),
        "stu_study_years",
        *_statistics_columns(c)[:2],
        F.col("first_online_time").alias("stu_first_online_class_time"),
        _statistics_columns(c)[2],
        "stu_strive_ratio",
    )
