"""Declared schemas of the seven source tables.

Ids, flags and codes are text (ids are unique only within a branch, flags are
digit strings); times are timestamps without time zone; class and session
days are dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STUDENTS = _schema(
    ("city_id", S), ("city_name", S), ("stu_id", S), ("stu_real_name", S),
    ("create_time", TS), ("is_del", S),
)
REGISTRATIONS = _schema(
    ("city_id", S), ("city_name", S), ("stu_id", S), ("cur_cla_id", S),
    ("pay_flag", S), ("reg_time", TS), ("reg_cuc_cnt", I),
)
REFUNDS = _schema(
    ("city_id", S), ("city_name", S), ("stu_id", S), ("rc_cla_id", S),
    ("ret_cla_type", S), ("refund_time", TS), ("reg_cuc_cnt", I), ("ret_cuc_cnt", I),
)
CLASSES = _schema(
    ("city_id", S), ("cla_id", S), ("total_cuc_cnt", I), ("venue_id", S), ("venue_name", S),
    ("subj_id", S), ("subj_name", S), ("lvl_id", S), ("lvl_name", S), ("class_type", S),
    ("term_id", S), ("cla_s_date", D), ("tea_id", S), ("tutor_id", S),
    ("is_del", S), ("is_lvl_can", S), ("is_cla_clo", S),
)
SESSIONS = _schema(
    ("city_id", S), ("cla_id", S), ("cuc_id", S), ("cuc_no", I), ("cuc_date", D),
    ("cuc_s_time", S), ("tea_id", S),
)
CLASS_SEATS = _schema(("city_id", S), ("cla_id", S), ("seat_cnt", I))
REGISTRATION_FEED = _schema(
    ("msg_id", S), ("arrive_time", TS), ("city_id", S), ("stu_id", S), ("cur_cla_id", S),
    ("pay_flag", S), ("reg_time", TS), ("reg_cuc_cnt", I),
)
TEACHERS = _schema(
    ("city_id", S), ("city_name", S), ("tea_id", S), ("tea_name", S), ("tea_real_name", S),
    ("emp_no", S), ("create_time", TS), ("tea_state", S),
)
TUTORS = _schema(
    ("city_id", S), ("city_name", S), ("tutor_id", S), ("tutor_real_name", S),
    ("emp_no", S), ("create_time", TS), ("is_freeze", S),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "students": STUDENTS,
    "registrations": REGISTRATIONS,
    "refunds": REFUNDS,
    "classes": CLASSES,
    "sessions": SESSIONS,
    "teachers": TEACHERS,
    "tutors": TUTORS,
}

# Column lists of the two published profiles, in published (positional) order.
STUDENT_PROFILE_COLUMNS = [
    "id", "stu_id", "stu_name", "stu_register_time", "city_id", "city_name", "stu_city_rank",
    "stu_first_class_time", "class_type", "stu_first_class_venue_id", "stu_first_class_venue_name",
    "stu_first_class_teacher_id", "stu_first_class_teacher_name", "stu_first_class_subject_id",
    "stu_first_class_subject_name", "stu_study_years", "stu_curriculum_amounts", "stu_handout_numbers",
    "stu_first_online_class_time", "stu_study_time_amounts", "stu_strive_ratio",
]
STAFF_PROFILE_COLUMNS = [
    "id", "tea_id", "tea_name", "tea_city_id", "tea_city_name", "tea_city_rank", "tea_first_class_time",
    "tea_first_class_venue_id", "tea_first_class_venue_name", "tea_first_class_cuc_id",
    "tea_first_class_cuc_name", "tea_teach_years", "tea_teach_student_amounts", "tea_cuc_amounts",
    "tea_handout_numbers", "tea_class_hourse", "tea_strive_ratio",
]

STUDENT_PROFILE_SCHEMA = _schema(
    ("id", S), ("stu_id", S), ("stu_name", S), ("stu_register_time", TS), ("city_id", S),
    ("city_name", S), ("stu_city_rank", I), ("stu_first_class_time", S), ("class_type", S),
    ("stu_first_class_venue_id", S), ("stu_first_class_venue_name", S),
    ("stu_first_class_teacher_id", S), ("stu_first_class_teacher_name", S),
    ("stu_first_class_subject_id", S), ("stu_first_class_subject_name", S), ("stu_study_years", I),
    ("stu_curriculum_amounts", T.LongType()), ("stu_handout_numbers", T.LongType()),
    ("stu_first_online_class_time", S), ("stu_study_time_amounts", T.DoubleType()),
    ("stu_strive_ratio", S),
)
STAFF_PROFILE_SCHEMA = _schema(
    ("id", S), ("tea_id", S), ("tea_name", S), ("tea_city_id", S), ("tea_city_name", S),
    ("tea_city_rank", I), ("tea_first_class_time", S), ("tea_first_class_venue_id", S),
    ("tea_first_class_venue_name", S), ("tea_first_class_cuc_id", S), ("tea_first_class_cuc_name", S),
    ("tea_teach_years", I), ("tea_teach_student_amounts", T.LongType()), ("tea_cuc_amounts", T.LongType()),
    ("tea_handout_numbers", T.LongType()), ("tea_class_hourse", T.DoubleType()), ("tea_strive_ratio", S),
)
