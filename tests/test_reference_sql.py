"""Every stage and report equals its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from retrospect import reports as R
from retrospect.plans import analytics_sql as AQ
from retrospect.plans import recaps_sql as KQ
from retrospect.plans import staff_sql as EQ
from retrospect.plans import students_sql as SQ
from tests.oracle import assert_same_bag

CASES = [
    ("student_scope", R.student_scope, SQ.STUDENT_SCOPE_SQL),
    ("student_seniority", R.student_seniority, SQ.STUDENT_SENIORITY_SQL),
    ("paid_session_span", R.paid_session_span, SQ.PAID_SESSION_SPAN_SQL),
    ("refund_session_span", R.refund_session_span, SQ.REFUND_SESSION_SPAN_SQL),
    ("paid_attendance", R.paid_attendance, SQ.PAID_ATTENDANCE_SQL),
    ("refund_attendance", R.refund_attendance, SQ.REFUND_ATTENDANCE_SQL),
    ("student_attendance", R.student_attendance, SQ.STUDENT_ATTENDANCE_SQL),
    ("student_first_class", R.student_first_class, SQ.STUDENT_FIRST_CLASS_SQL),
    ("student_first_online_class", R.student_first_online_class, SQ.STUDENT_FIRST_ONLINE_CLASS_SQL),
    ("student_statistics", R.student_statistics, SQ.STUDENT_STATISTICS_SQL),
    ("student_effort", R.student_effort, SQ.STUDENT_EFFORT_SQL),
    ("student_enrolments", R.student_enrolments, SQ.STUDENT_ENROLMENTS_SQL),
    ("student_mode_mask", R.student_mode_mask, SQ.STUDENT_MODE_MASK_SQL),
    ("student_mode_code", R.student_mode_code, SQ.STUDENT_MODE_CODE_SQL),
    ("student_profile", R.student_profile, SQ.STUDENT_PROFILE_SQL),
    ("staff_id_collision_check", R.staff_id_collision_check, EQ.STAFF_ID_COLLISION_CHECK_SQL),
    ("staff_seniority", R.staff_seniority, EQ.STAFF_SENIORITY_SQL),
    ("teacher_seniority", R.teacher_seniority, EQ.TEACHER_SENIORITY_SQL),
    ("tutor_seniority", R.tutor_seniority, EQ.TUTOR_SENIORITY_SQL),
    ("eligible_classes", R.eligible_classes, EQ.ELIGIBLE_CLASSES_SQL),
    ("teacher_classes", R.teacher_classes, EQ.TEACHER_CLASSES_SQL),
    ("tutor_classes", R.tutor_classes, EQ.TUTOR_CLASSES_SQL),
    ("staff_classes", R.staff_classes, EQ.STAFF_CLASSES_SQL),
    ("staff_sessions", R.staff_sessions, EQ.STAFF_SESSIONS_SQL),
    ("staff_first_class", R.staff_first_class, EQ.STAFF_FIRST_CLASS_SQL),
    ("staff_student_count", R.staff_student_count, EQ.STAFF_STUDENT_COUNT_SQL),
    ("staff_statistics", R.staff_statistics, EQ.STAFF_STATISTICS_SQL),
    ("staff_effort", R.staff_effort, EQ.STAFF_EFFORT_SQL),
    ("staff_profile", R.staff_profile, EQ.STAFF_PROFILE_SQL),
    ("branch_active_students", R.branch_active_students, AQ.BRANCH_ACTIVE_STUDENTS_SQL),
    ("branch_signup_cohorts", R.branch_signup_cohorts, AQ.BRANCH_SIGNUP_COHORTS_SQL),
    ("branch_mode_mix", R.branch_mode_mix, AQ.BRANCH_MODE_MIX_SQL),
    ("first_subject_mix", R.first_subject_mix, AQ.FIRST_SUBJECT_MIX_SQL),
    ("study_years_distribution", R.study_years_distribution, AQ.STUDY_YEARS_DISTRIBUTION_SQL),
    ("staff_tenure_distribution", R.staff_tenure_distribution, AQ.STAFF_TENURE_DISTRIBUTION_SQL),
    ("refund_rate_by_branch", R.refund_rate_by_branch, AQ.REFUND_RATE_BY_BRANCH_SQL),
    ("late_joiner_share", R.late_joiner_share, AQ.LATE_JOINER_SHARE_SQL),
    ("venue_session_counts", R.venue_session_counts, AQ.VENUE_SESSION_COUNTS_SQL),
    ("staff_monthly_sessions", R.staff_monthly_sessions, AQ.STAFF_MONTHLY_SESSIONS_SQL),
    ("top_classes_by_enrolment", R.top_classes_by_enrolment, AQ.TOP_CLASSES_BY_ENROLMENT_SQL),
    ("branch_lesson_quantiles", R.branch_lesson_quantiles, AQ.BRANCH_LESSON_QUANTILES_SQL),
    ("first_online_delay", R.first_online_delay, AQ.FIRST_ONLINE_DELAY_SQL),
    ("staff_distinct_students", R.staff_distinct_students, AQ.STAFF_DISTINCT_STUDENTS_SQL),
    ("substitute_sessions", R.substitute_sessions, AQ.SUBSTITUTE_SESSIONS_SQL),
    ("session_headcount", R.session_headcount, AQ.SESSION_HEADCOUNT_SQL),
    ("student_profile_from_changes", R.student_profile_from_changes, SQ.STUDENT_PROFILE_SQL),
    ("class_enrolment_counts", R.class_enrolment_counts, AQ.CLASS_ENROLMENT_COUNTS_SQL),
    ("dangling_reference_audit", R.dangling_reference_audit, AQ.DANGLING_REFERENCE_AUDIT_SQL),
    ("duplicate_enrolment_audit", R.duplicate_enrolment_audit, AQ.DUPLICATE_ENROLMENT_AUDIT_SQL),
    ("profile_id_collisions", R.profile_id_collisions, AQ.PROFILE_ID_COLLISIONS_SQL),
    ("first_teacher_unknown", R.first_teacher_unknown, AQ.FIRST_TEACHER_UNKNOWN_SQL),
    ("unknown_start_first_class", R.unknown_start_first_class, AQ.UNKNOWN_START_FIRST_CLASS_SQL),
    ("city_name_variants", R.city_name_variants, AQ.CITY_NAME_VARIANTS_SQL),
    ("source_column_profile", R.source_column_profile, AQ.SOURCE_COLUMN_PROFILE_SQL),
    ("registration_quarantine", R.registration_quarantine, AQ.REGISTRATION_QUARANTINE_SQL),
    ("refund_quarantine", R.refund_quarantine, AQ.REFUND_QUARANTINE_SQL),
    ("profile_name_search", R.profile_name_search, AQ.PROFILE_NAME_SEARCH_SQL),
    ("profile_name_lookup", R.profile_name_lookup, AQ.PROFILE_NAME_SEARCH_SQL),
    ("class_fill_rate", R.class_fill_rate, KQ.CLASS_FILL_RATE_SQL),
    ("refund_reconciliation", R.refund_reconciliation, KQ.REFUND_RECONCILIATION_SQL),
    ("student_retention_cohorts", R.student_retention_cohorts, KQ.STUDENT_RETENTION_COHORTS_SQL),
    ("staff_timetable_clashes", R.staff_timetable_clashes, KQ.STAFF_TIMETABLE_CLASHES_SQL),
    ("student_year_recap", R.student_year_recap, KQ.STUDENT_YEAR_RECAP_SQL),
]


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("source_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, source_dir, name, query, sql):
    assert_same_bag(query(spark, source_dir), source_dir, sql)


def test_backfill_matches_reference_sql(spark, data_dir):
    source_dir = os.path.join(data_dir, "sf0.001")
    assert_same_bag(R.student_profile_by_year(spark, source_dir), source_dir, AQ.STUDENT_PROFILE_BY_YEAR_SQL)
    assert_same_bag(R.staff_profile_by_year(spark, source_dir), source_dir, AQ.STAFF_PROFILE_BY_YEAR_SQL)
