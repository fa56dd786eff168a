"""Entry points: every report as a function of (spark, source_dir, parameters).

``source_dir`` is a folder holding the seven source tables as
``<name>.parquet``.  Each function reads them with their declared schemas and
returns a DataFrame; jobs that store or publish tables do so under the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retrospect.config import DEFAULT_AS_OF, ReportConfig, as_date, yearly_cutoffs
from retrospect.plans import analytics as A
from retrospect.plans import audits as Q
from retrospect.plans import backfill as B
from retrospect.plans import erasure as X
from retrospect.plans import increments as N
from retrospect.plans import publishing as P
from retrospect.plans import recaps as K
from retrospect.plans import staff as E
from retrospect.plans import students as S
from retrospect.sources import Sources
from retrospect.sources.schemas import CLASS_SEATS, STAFF_PROFILE_COLUMNS, STUDENT_PROFILE_COLUMNS
from retrospect.sources.sinks import StageWriter
from retrospect.sources.text_index import TextIndex
from retrospect.sources.versions import VersionedTable

DEFAULT_SEARCH_TEXT = "浩宇"  # a common given name, the default lookup text


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.load(spark, source_dir)


def _c(as_of: dt.date | str) -> ReportConfig:
    return ReportConfig(as_of=as_date(as_of))


# ---------------------------------------------------------------- student stages

def student_scope(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (student, branch, branch name, class) with a paid enrolment or an after-start
    withdrawal, each by the cutoff. Classes are not consulted.
    """
    return S.student_scope(_src(spark, source_dir), _c(as_of))


def student_seniority(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live students with cleaned name, sign-up order within (branch, branch name) and years
    since sign-up.
    """
    return S.student_seniority(_src(spark, source_dir), _c(as_of))


def paid_session_span(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid enrolments by the cutoff in started eligible classes, with the first covered
    session.
    """
    return S.paid_session_span(_src(spark, source_dir), _c(as_of))


def refund_session_span(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """After-start withdrawals by the cutoff in started eligible classes, with the first
    covered session and the first refunded session.
    """
    return S.refund_session_span(_src(spark, source_dir), _c(as_of))


def paid_attendance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per held session from each paid span's first session onward."""
    return S.paid_attendance(_src(spark, source_dir), _c(as_of))


def refund_attendance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per held session from each withdrawal's first session through its first refunded
    session, both inclusive.
    """
    return S.refund_attendance(_src(spark, source_dir), _c(as_of))


def student_attendance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bag union of paid and withdrawn attendance, class column named cla_id."""
    return S.student_attendance(_src(spark, source_dir), _c(as_of))


def student_first_class(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each student's earliest attended session by the cutoff."""
    return S.student_first_class(_src(spark, source_dir), _c(as_of))


def student_first_online_class(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each student's earliest attended online session; students without one have no row."""
    return S.student_first_online_class(_src(spark, source_dir), _c(as_of))


def student_statistics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions attended, handouts (11 per session) and hours (2.6 per session, 2 decimals)."""
    return S.student_statistics(_src(spark, source_dir), _c(as_of))


def student_effort(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of the branch's live students that each attending student outranks."""
    return S.student_effort(_src(spark, source_dir), _c(as_of))


def student_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``student_scope`` without any cutoff."""
    return S.student_enrolments(_src(spark, source_dir))


def student_mode_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bit sum of distinct delivery modes over a student's eligible classes, with no cutoff."""
    return S.student_mode_mask(_src(spark, source_dir))


def student_mode_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-mode mask recoded to the seven published segment codes."""
    return S.student_mode_code(_src(spark, source_dir))


def student_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The published per-student retrospective as of the cutoff."""
    return S.student_profile(_src(spark, source_dir), _c(as_of))


# ---------------------------------------------------------------- staff stages

def staff_id_collision_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys (city_id, staff_id) used by both a teachers row and a tutors row, any state."""
    return E.staff_id_collisions(_src(spark, source_dir))


def staff_seniority(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Joint rank of active teachers and tutors per branch by hiring day, staff number, id."""
    return E.staff_seniority(_src(spark, source_dir), _c(as_of))


def teacher_seniority(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active lead teachers with their joint rank (gaps where tutors sit)."""
    return E.teacher_seniority(_src(spark, source_dir), _c(as_of))


def tutor_seniority(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active tutors with their joint rank, tutor id named tea_id."""
    return E.tutor_seniority(_src(spark, source_dir), _c(as_of))


def eligible_classes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Started eligible classes with their lead teacher, tutor, venue and level."""
    return E.eligible_classes(_src(spark, source_dir), _c(as_of))


def teacher_classes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Started eligible classes each active lead teacher leads."""
    return E.teacher_classes(_src(spark, source_dir), _c(as_of))


def tutor_classes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Started eligible classes each active tutor assists."""
    return E.tutor_classes(_src(spark, source_dir), _c(as_of))


def staff_classes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All assignments: a class credits both its lead teacher and its tutor."""
    return E.staff_classes(_src(spark, source_dir), _c(as_of))


def staff_sessions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every held session of every assigned class (credited by assignment)."""
    return E.staff_sessions(_src(spark, source_dir), _c(as_of))


def staff_first_class(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First session of each staff member, its venue and class level, and years since."""
    return E.staff_first_class(_src(spark, source_dir), _c(as_of))


def staff_student_count(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid and after-start-withdrawal enrolment rows in each staff member's classes, any time."""
    return E.staff_student_count(_src(spark, source_dir), _c(as_of))


def staff_statistics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions taught, handouts (23 per session) and hours (2.6 per session)."""
    return E.staff_statistics(_src(spark, source_dir), _c(as_of))


def staff_effort(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Teachers and tutors ranked by sessions, divided by the branch's active lead teachers."""
    return E.staff_effort(_src(spark, source_dir), _c(as_of))


def staff_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The published per-staff retrospective as of the cutoff."""
    return E.staff_profile(_src(spark, source_dir), _c(as_of))


# ---------------------------------------------------------------- branch reports

def branch_active_students(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live students signed up by the cutoff per branch (the effort population)."""
    return A.branch_active_students(_src(spark, source_dir), _c(as_of))


def branch_signup_cohorts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live students per branch and sign-up year, with years since that year."""
    return A.branch_signup_cohorts(_src(spark, source_dir), _c(as_of))


def branch_mode_mix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiled students per branch and delivery-mode segment, with the segment's share."""
    return A.branch_mode_mix(student_profile(spark, source_dir, as_of))


def first_subject_mix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiled students per branch by the subject of their first lesson."""
    return A.first_subject_mix(student_profile(spark, source_dir, as_of))


def study_years_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiled students per branch by years since sign-up, with mean lessons attended."""
    return A.study_years_distribution(student_profile(spark, source_dir, as_of))


def staff_tenure_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiled staff per branch by years since their first lesson, with sessions taught."""
    return A.staff_tenure_distribution(staff_profile(spark, source_dir, as_of))


def refund_rate_by_branch(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid enrolments and after-start withdrawals by the cutoff per branch, and their ratio."""
    return A.refund_rate_by_branch(_src(spark, source_dir), _c(as_of))


def late_joiner_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of paid spans that start after the class's first session, per branch and mode."""
    return A.late_joiner_share(_src(spark, source_dir), _c(as_of))


def venue_session_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Held sessions and classes per branch and venue, over started eligible classes."""
    return A.venue_session_counts(_src(spark, source_dir), _c(as_of))


def staff_monthly_sessions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions per active staff member and calendar month, from class assignments."""
    return A.staff_monthly_sessions(_src(spark, source_dir), _c(as_of))


def top_classes_by_enrolment(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` classes with most paid enrolments by the cutoff in each branch."""
    return A.top_classes_by_enrolment(_src(spark, source_dir), _c(as_of), k)


def branch_lesson_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact quartiles of lessons per student per branch."""
    return A.branch_lesson_quantiles(_src(spark, source_dir), _c(as_of))


def first_online_delay(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days from the first lesson to the first online lesson, for students who had one."""
    return A.first_online_delay(student_profile(spark, source_dir, as_of))


def staff_distinct_students(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct students enrolled by the cutoff in each staff member's classes."""
    return A.staff_distinct_students(_src(spark, source_dir), _c(as_of))


def substitute_sessions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Held sessions taught by someone other than the class's lead teacher."""
    return A.substitute_sessions(_src(spark, source_dir), _c(as_of))


def session_headcount(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Derived attendance rows and distinct students per held session."""
    return S.session_headcount(_src(spark, source_dir), _c(as_of))


def class_enrolment_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per class: paid and after-start-withdrawal rows by the cutoff, and whether it is known
    and eligible.
    """
    return A.class_enrolment_counts(_src(spark, source_dir), _c(as_of))


def approx_branch_distinct_students(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """HyperLogLog estimate of distinct paid students by the cutoff per branch."""
    return A.approx_branch_distinct_students(_src(spark, source_dir), _c(as_of))


def approx_lesson_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartiles of lessons per student per branch (rank error about 1/accuracy)."""
    return A.approx_lesson_quantiles(_src(spark, source_dir), _c(as_of))


def approx_staff_reach(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """HyperLogLog estimate of distinct students reached per staff member."""
    return A.approx_staff_reach(_src(spark, source_dir), _c(as_of))


# ---------------------------------------------------------------- audits and quarantines

def dangling_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per link: source rows with an id, and how many find no target row."""
    return Q.dangling_reference_audit(_src(spark, source_dir))


def duplicate_enrolment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """(branch, student, class) with two or more paid or after-start-withdrawal rows."""
    return Q.duplicate_enrolment_audit(_src(spark, source_dir))


def profile_id_collisions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row ids shared by more than one (branch, student) pair."""
    return Q.profile_id_collisions(student_profile(spark, source_dir, as_of))


def first_teacher_unknown(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiled students whose first teacher id is null or not in the teacher directory."""
    src = _src(spark, source_dir)
    return Q.first_teacher_unknown(S.student_profile(src, _c(as_of)), src.teachers)


def unknown_start_first_class(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students with attended sessions of unknown start time, which then sort first."""
    return Q.unknown_start_first_class(_src(spark, source_dir), _c(as_of))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """(branch, branch name) pairs of branches whose student rows carry several names."""
    return Q.city_name_variants(_src(spark, source_dir))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every source column."""
    return Q.source_column_profile(_src(spark, source_dir))


def _quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write set-aside rows to their own table ``retrospect_quarantine.<name>`` and return it."""
    return StageWriter(spark, "retrospect_quarantine").store(name, df)


def registration_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations whose bought count cannot describe a span of their class, with the reason."""
    return _quarantine(spark, Q.registration_quarantine(_src(spark, source_dir)), "registrations")


def refund_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawals with an unknown type, impossible counts or no time, with the reason."""
    return _quarantine(spark, Q.refund_quarantine(_src(spark, source_dir)), "refunds")


# ---------------------------------------------------------------- publishing and inspection

def student_profile_from_changes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """The student profile by way of stored totals of an earlier cutoff ``since`` (a year before), and what came after them."""
    src, day, stages = _src(spark, source_dir), _c(as_of).as_of, lambda: StageWriter(spark, "retrospect_student_totals")
    before = as_date(since) if since else day.replace(year=day.year - 1, day=min(day.day, 28))
    first = stages()
    earlier = N.student_totals(src, before, first).stored(first)
    return N.student_profile_of(N.extend_totals(earlier, src, day).stored(stages()), src)


def _published(spark: SparkSession, result: P.PublishResult, table: str, columns) -> DataFrame:
    if result.built_rows != result.published_rows:
        raise RuntimeError(
            f"{result.profile} profile: built {result.built_rows} rows but {table} holds {result.published_rows}"
        )
    return spark.table(table).select(*columns)


def publish_student_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The student job: stored stages, overwrite of the published table, count check; returns the published rows."""
    result = P.run_student_job(spark, _src(spark, source_dir), _c(as_of))
    return _published(spark, result, P.STUDENT_TARGET, STUDENT_PROFILE_COLUMNS)


def publish_staff_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The staff job: collision quarantine, stored stages, overwrite, count check; returns the published rows."""
    result = P.run_staff_job(spark, _src(spark, source_dir), _c(as_of))
    return _published(spark, result, P.STAFF_TARGET, STAFF_PROFILE_COLUMNS)


def profile_publish_reconcile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish both profiles over their target tables; report built and published row counts."""
    src = _src(spark, source_dir)
    results = [P.run_student_job(spark, src, _c(as_of)), P.run_staff_job(spark, src, _c(as_of))]
    return P.reconcile_frame(spark, results)


def profile_stage_rerun(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the staged student job (every stage rebuilt) and return the published table."""
    P.run_student_job(spark, _src(spark, source_dir), _c(as_of))
    return spark.table(P.STUDENT_TARGET).select(*STUDENT_PROFILE_COLUMNS)


def _profile(spark: SparkSession, source_dir: str, as_of, published: str | None) -> DataFrame:
    return spark.table(published).select(*STUDENT_PROFILE_COLUMNS) if published else student_profile(spark, source_dir, as_of)


def profile_name_search(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, text: str = DEFAULT_SEARCH_TEXT, published: str | None = None
) -> DataFrame:
    """Profiles whose cleaned name contains ``text`` literally (no wildcards, exact code points).

    Reads the table ``published`` if named, else builds the profile as of ``as_of``.
    """
    if not text:
        raise ValueError("search text must be non-empty")
    return _profile(spark, source_dir, as_of, published).filter(F.col("stu_name").contains(text))


def profile_name_lookup(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, text: str = DEFAULT_SEARCH_TEXT, target: str = P.STUDENT_TARGET
) -> DataFrame:
    """Publishes the student profile with an index of its names, then looks ``text`` up in the index.

    Returns the same rows as ``profile_name_search``.
    """
    P.run_student_job(spark, _src(spark, source_dir), _c(as_of), target)
    index = TextIndex(VersionedTable(spark, target), "stu_name")
    index.build()
    return index.search(text)


def profile_preview(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = 100, published: str | None = None
) -> DataFrame:
    """A sample of at most ``n`` profile rows for inspection, from the table ``published`` if named."""
    return _profile(spark, source_dir, as_of, published).limit(n)


def profile_change_report(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, published: str = P.STUDENT_TARGET
) -> DataFrame:
    """Students whose row in the table ``published`` would be added, removed or changed by a new build."""
    fresh = student_profile(spark, source_dir, as_of)
    return P.profile_changes(spark.table(published), fresh)


def _days(cutoffs: Sequence | None) -> list[dt.date]:
    return sorted({as_date(d) for d in cutoffs or yearly_cutoffs()})


def student_profile_by_year(spark: SparkSession, source_dir: str, cutoffs: Sequence | None = None) -> DataFrame:
    """The student profile for each cutoff (default 8 January 2014-2018) with ``as_of``, written partitioned by it."""
    profiles = B.student_profiles(_src(spark, source_dir), _days(cutoffs), StageWriter(spark, "retrospect_student_backfill"))
    return B.store_by_cutoff(spark, profiles, "student_profile")


def staff_profile_by_year(spark: SparkSession, source_dir: str, cutoffs: Sequence | None = None) -> DataFrame:
    """The staff profile for each cutoff (default 8 January 2014-2018) with ``as_of``, written partitioned by it."""
    profiles = B.staff_profiles(_src(spark, source_dir), _days(cutoffs), StageWriter(spark, "retrospect_staff_backfill"))
    return B.store_by_cutoff(spark, profiles, "staff_profile")


def profile_branch_refresh(
    spark: SparkSession, source_dir: str, branches: Iterable[str], as_of=DEFAULT_AS_OF,
    target: str = P.BRANCH_TARGET,
) -> DataFrame:
    """Upsert the published student profile of ``branches``; other branches stay untouched."""
    return P.refresh_branches(spark, _src(spark, source_dir), branches, _c(as_of), target)


def deleted_student_erasure(spark: SparkSession, source_dir: str, published: str | None = None) -> DataFrame:
    """Write every table that holds students without those marked deleted, also the profile ``published``; returns what was removed.

    The new tables are those of the catalog database ``retrospect_erased``.
    """
    tables = {name: spark.read.parquet(f"{source_dir}/{name}.parquet") for name in X.STUDENT_TABLES}
    deleted = X.deleted_students(tables["students"])
    report = X.erase_students(tables, deleted, StageWriter(spark, "retrospect_erased"))
    if published and (left := X.erase_from_profile(VersionedTable(spark, published), deleted)):
        raise RuntimeError(f"deleted students remain in versions of earlier runs: {', '.join(v.table for v in left)}")
    return report


def class_fill_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students with a paid enrolment against the seats of each eligible class; needs the table ``class_seats``."""
    seats = spark.read.schema(CLASS_SEATS).parquet(f"{source_dir}/class_seats.parquet")
    return K.class_fill_rate(_src(spark, source_dir), seats, _c(as_of))


def refund_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each withdrawal with the enrolment it ended and whether the two agree."""
    return K.refund_reconciliation(_src(spark, source_dir))


def student_retention_cohorts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many students of each starting quarter attend in each later one."""
    return K.student_retention_cohorts(_src(spark, source_dir), _c(as_of))


def staff_timetable_clashes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overlapping sessions of one teacher."""
    return K.staff_timetable_clashes(_src(spark, source_dir), _c(as_of))


def student_year_recap(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each student's lessons, subjects and teachers by calendar year."""
    return K.student_year_recap(_src(spark, source_dir), _c(as_of))
