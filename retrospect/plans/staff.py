"""Staff retrospective for lead teachers and tutors.

Staff are credited by class assignment: a class credits its lead teacher and
its tutor, and every held session of the class counts for both.  Teacher and
tutor ids share one namespace per branch, so a key used by both tables is a
collision; such keys are left out of every staff stage and reported by
``staff_id_collisions``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retrospect.config import ACTIVE_TEACHER, ACTIVE_TUTOR, ReportConfig
from retrospect.functions import (
    clean_name,
    leading_year,
    on_or_before_day,
    percent_text,
    rounded_product,
    row_id,
    years_between,
)
from retrospect.operators import asc, desc, rank_within
from retrospect.plans.enrolments import enrolment_rows, held_sessions, started_eligible_classes
from retrospect.sources import Sources

KT = ["city_id", "tea_id"]
TEACHER = "teacher"
TUTOR = "tutor"
ASSIGNMENT_COLUMNS = ["city_id", "tea_id", "tea_city_rank", "cla_id", "venue_id", "venue_name", "lvl_id", "lvl_name"]


def _cfg(cfg: ReportConfig | dt.date | None) -> ReportConfig:
    if cfg is None:
        return ReportConfig()
    if isinstance(cfg, ReportConfig):
        return cfg
    return ReportConfig(as_of=cfg)


def staff_id_collisions(src: Sources) -> DataFrame:
    """Keys (city_id, staff_id) used by both a teachers row and a tutors row, any state."""
    t = src.teachers.groupBy("city_id", F.col("tea_id").alias("staff_id")).agg(F.count(F.lit(1)).alias("teacher_rows"))
    u = src.tutors.groupBy("city_id", F.col("tutor_id").alias("staff_id")).agg(F.count(F.lit(1)).alias("tutor_rows"))
    return t.join(u, ["city_id", "staff_id"], "inner").select("city_id", "staff_id", "teacher_rows", "tutor_rows")


def active_staff(src: Sources, as_of: dt.date) -> DataFrame:
    """Active teachers and tutors hired by the cutoff, with a role; colliding keys removed."""
    t = src.teachers.filter((F.col("tea_state") == ACTIVE_TEACHER) & on_or_before_day("create_time", as_of)).select(
        "city_id", "tea_id", "create_time", "emp_no", F.lit(TEACHER).alias("role")
    )
    u = src.tutors.filter((F.col("is_freeze") == ACTIVE_TUTOR) & on_or_before_day("create_time", as_of)).select(
        "city_id", F.col("tutor_id").alias("tea_id"), "create_time", "emp_no", F.lit(TUTOR).alias("role")
    )
    collided = staff_id_collisions(src).select("city_id", F.col("staff_id").alias("tea_id"))
    return t.unionByName(u).join(collided, KT, "left_anti")


def _ranked_staff(src: Sources, c: ReportConfig) -> DataFrame:
    return seniority_of(active_staff(src, c.as_of))


def seniority_of(staff: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Joint rank and role of the given staff, separately for each value of the columns ``by``."""
    return rank_within(
        staff.withColumn("hire_day", F.to_date("create_time")),
        group=[*by, "city_id"],
        order=[asc("hire_day"), asc("emp_no"), asc("tea_id")],
        rank_col="tea_city_rank",
    ).select(*by, "city_id", "tea_id", "tea_city_rank", "role")


def staff_seniority(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Joint rank of active teachers and tutors per branch by hiring day, staff number, id."""
    return _ranked_staff(src, _cfg(cfg)).select("city_id", "tea_id", "tea_city_rank")


def teacher_seniority(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Active lead teachers with their joint rank (gaps where tutors sit)."""
    return _ranked_staff(src, _cfg(cfg)).filter(F.col("role") == TEACHER).select("city_id", "tea_id", "tea_city_rank")


def tutor_seniority(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Active tutors with their joint rank, tutor id named tea_id."""
    return _ranked_staff(src, _cfg(cfg)).filter(F.col("role") == TUTOR).select("city_id", "tea_id", "tea_city_rank")


def eligible_classes(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Started eligible classes with their lead teacher, tutor, venue and level."""
    c = _cfg(cfg)
    return started_eligible_classes(src, c.as_of).select(
        "city_id", "cla_id", "tea_id", "tutor_id", "venue_id", "venue_name", "lvl_id", "lvl_name"
    )


def _assignments(src: Sources, c: ReportConfig, roles: tuple[str, ...], ranked: DataFrame | None = None) -> DataFrame:
    """Class assignments of active staff, joined once on (branch, id, role).

    Each class is unpivoted into (lead teacher, 'teacher') and (tutor,
    'tutor'), so one join serves both roles.
    """
    staff = _ranked_staff(src, c) if ranked is None else ranked
    return assign(eligible_classes(src, c), staff, roles).select(*ASSIGNMENT_COLUMNS)


def assign(classes: DataFrame, staff: DataFrame, roles: Sequence[str] = (TEACHER, TUTOR)) -> DataFrame:
    """``classes`` joined to their lead teachers and tutors among ``staff``, with the columns of both."""
    slots = []
    if TEACHER in roles:
        slots.append(F.struct(F.col("tea_id").alias("staff_id"), F.lit(TEACHER).alias("role")))
    if TUTOR in roles:
        slots.append(F.struct(F.col("tutor_id").alias("staff_id"), F.lit(TUTOR).alias("role")))
    unpivoted = classes.withColumn("slot", F.explode(F.array(*slots))).drop("tea_id", "tutor_id").select(
        "*", F.col("slot.staff_id").alias("tea_id"), F.col("slot.role").alias("role")
    ).drop("slot").filter(F.col("tea_id").isNotNull())
    return unpivoted.join(staff, ["city_id", "tea_id", "role"], "inner")


def teacher_classes(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Started eligible classes each active lead teacher leads."""
    return _assignments(src, _cfg(cfg), (TEACHER,))


def tutor_classes(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Started eligible classes each active tutor assists."""
    return _assignments(src, _cfg(cfg), (TUTOR,))


def staff_classes(src: Sources, cfg: ReportConfig | None = None, ranked: DataFrame | None = None) -> DataFrame:
    """All assignments: a class credits both its lead teacher and its tutor."""
    return _assignments(src, _cfg(cfg), (TEACHER, TUTOR), ranked)


def staff_sessions(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Every held session of every assigned class (credited by assignment)."""
    c = _cfg(cfg)
    a = staff_classes(src, c)
    s = held_sessions(src, c.as_of).select("city_id", "cla_id", "class_time", "cuc_id", "cuc_no")
    return a.join(s, ["city_id", "cla_id"], "inner").select(
        "city_id", "tea_id", "cla_id", "venue_id", "venue_name", "lvl_id", "lvl_name", "class_time", "cuc_id", "cuc_no"
    )


def class_session_summary(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class and columns ``by``: sessions and the first of them by (time nulls first, ordinal)."""
    return sessions.groupBy("city_id", "cla_id", *by).agg(
        F.count(F.lit(1)).alias("class_sessions"),
        F.min(F.struct("class_time", "cuc_no")).alias("class_first"),
    )


def staff_activity(src: Sources, cfg: ReportConfig | None = None, ranked: DataFrame | None = None) -> DataFrame:
    """Per assigned staff member: sessions taught and the first session.

    Sessions are summarised per class before meeting the assignments, so the
    staff-times-sessions table is never built; the result equals aggregating
    ``staff_sessions``.
    """
    c = _cfg(cfg)
    a = staff_classes(src, c, ranked)
    return activity_totals(a.join(class_session_summary(held_sessions(src, c.as_of)), ["city_id", "cla_id"], "inner"), KT)


def activity_totals(taught: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessions taught and the first session per ``keys``, from assigned classes with their session summaries."""
    first = F.struct(
        F.col("class_first.class_time").alias("class_time"), F.col("cla_id"), F.col("class_first.cuc_no").alias("cuc_no"),
        "venue_id", "venue_name", "lvl_id", "lvl_name",
    )
    return taught.groupBy(*keys).agg(F.sum("class_sessions").alias("sessions"), F.min(first).alias("first"))


def _first_class_columns(as_of: dt.date | Column) -> list:
    return [
        F.col("first.class_time").alias("tea_first_class_time"),
        F.col("first.venue_id").alias("tea_first_class_venue_id"),
        F.col("first.venue_name").alias("tea_first_class_venue_name"),
        F.col("first.lvl_id").alias("tea_first_class_cuc_id"),
        F.col("first.lvl_name").alias("tea_first_class_cuc_name"),
        years_between(as_of, leading_year(F.col("first.class_time"))).alias("tea_teach_years"),
    ]


def staff_first_class(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """First session of each staff member, its venue and class level, and years since."""
    c = _cfg(cfg)
    return staff_activity(src, c).select(*KT, *_first_class_columns(c.as_of))


def _staff_statistics_columns(c: ReportConfig) -> list:
    return [
        F.col("sessions").cast("bigint").alias("tea_cuc_amounts"),
        (F.col("sessions") * F.lit(c.staff_handouts)).cast("bigint").alias("tea_handout_numbers"),
        rounded_product("sessions", c.hours_per_session).alias("tea_class_hourse"),
    ]


def staff_statistics(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Sessions taught, handouts (23 per session) and hours (2.6 per session)."""
    c = _cfg(cfg)
    return staff_activity(src, c).select(*KT, *_staff_statistics_columns(c))


def staff_student_count(src: Sources, cfg: ReportConfig | None = None, ranked: DataFrame | None = None) -> DataFrame:
    """Paid and after-start-withdrawal enrolment rows in each staff member's classes, any time.

    Enrolments are counted per class first, so the join meets one row per
    class rather than one per enrolment.
    """
    c = _cfg(cfg)
    return enrolments_taught(staff_classes(src, c, ranked), src, KT)


def enrolments_taught(assigned: DataFrame, src: Sources, keys: Sequence[str]) -> DataFrame:
    """Enrolment rows of the assigned classes per ``keys``."""
    per_class = enrolment_rows(src, None).groupBy("city_id", "cla_id").agg(F.count(F.lit(1)).alias("enrolments"))
    return (
        assigned.join(per_class, ["city_id", "cla_id"], "inner")
        .groupBy(*keys)
        .agg(F.sum("enrolments").cast("bigint").alias("tea_stu_nums"))
    )


def ranked_effort(activity: DataFrame, staff: DataFrame, branch: Sequence[str] = ("city_id",)) -> DataFrame:
    """Activity rows with rank by sessions and effort text, against the lead teachers among ``staff``."""
    ranked = rank_within(
        activity,
        group=branch,
        order=[desc("sessions"), asc("tea_id")],
        rank_col="effort_rank",
    )
    pop = staff.filter(F.col("role") == TEACHER).groupBy(*branch).agg(F.count(F.lit(1)).alias("population"))
    return ranked.join(pop, list(branch), "inner").withColumn("tea_strive_ratio", percent_text("effort_rank", "population"))


def staff_effort(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Teachers and tutors ranked by sessions, divided by the branch's active lead teachers."""
    c = _cfg(cfg)
    return ranked_effort(staff_activity(src, c), _ranked_staff(src, c)).select(*KT, "tea_strive_ratio")


def staff_directory(src: Sources) -> DataFrame:
    """All teachers and tutors in any state: (city_id, tea_id, city_name, tea_name)."""
    t = src.teachers.select("city_id", "tea_id", "city_name", "tea_name")
    u = src.tutors.select("city_id", F.col("tutor_id").alias("tea_id"), "city_name", F.col("tutor_real_name").alias("tea_name"))
    return t.unionByName(u)


def staff_profile(src: Sources, cfg: ReportConfig | None = None, stages: "StageWriter | None" = None) -> DataFrame:
    """The published per-staff retrospective as of the cutoff."""
    c = _cfg(cfg)
    keep = stages.store if stages is not None else (lambda _name, df: df)
    ranked = keep("staff_seniority", _ranked_staff(src, c))
    activity = keep("staff_activity", staff_activity(src, c, ranked))
    effort = keep("staff_effort", ranked_effort(activity, ranked))
    students = keep("staff_student_count", staff_student_count(src, c, ranked))
    return assemble_profile(ranked, effort, students, src, c, c.as_of)


def assemble_profile(
    ranked: DataFrame, effort: DataFrame, students: DataFrame, src: Sources, c: ReportConfig, as_of: dt.date | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """The published columns from the finished stages, which match on the columns ``by`` too."""
    keys = [*by, *KT]
    directory = staff_directory(src).select(
        "city_id", "tea_id", F.col("city_name").alias("dir_city_name"), clean_name("tea_name").alias("dir_tea_name")
    )
    j = (
        ranked.drop("role").join(effort, keys, "inner")
        .join(students, keys, "inner")
        .join(directory, KT, "left")
    )
    return j.select(
        *by,
        row_id("city_id", "tea_id").alias("id"),
        "tea_id",
        F.col("dir_tea_name").alias("tea_name"),
        F.col("city_id").alias("tea_city_id"),
        F.col("dir_city_name").alias("tea_city_name"),
        "tea_city_rank",
        *_first_class_columns(as_of),
        F.col("tea_stu_nums").alias("tea_teach_student_amounts"),
        *_staff_statistics_columns(c),
        "tea_strive_ratio",
    )
