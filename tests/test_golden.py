"""Both profiles on a hand-built school, against values worked out by hand."""

from __future__ import annotations

from retrospect.plans import staff as E
from retrospect.plans import students as S
from tests.fixtures import golden_sources


def test_student_profile_golden(spark):
    rows = {r["id"]: r for r in S.student_profile(golden_sources(spark)).collect()}
    assert set(rows) == {"1s1", "1s2", "2s1"}
    got = {
        k: (r["stu_name"], r["stu_city_rank"], r["stu_first_class_time"], r["stu_first_class_teacher_name"],
            r["class_type"], r["stu_study_years"], r["stu_curriculum_amounts"], r["stu_handout_numbers"],
            r["stu_first_online_class_time"], r["stu_study_time_amounts"], r["stu_strive_ratio"])
        for k, r in rows.items()
    }
    assert got == {
        "1s1": ("AnnA", 2, "2017-09-01 09:00", "Fay", "7", 3, 6, 66, "2018-01-01 09:00", 15.6, "66.67%"),
        "1s2": ("Bo", 3, "2016-07-08 09:00", "Fay", "5", 2, 3, 33, None, 7.8, "33.33%"),
        "2s1": ("Ed", 1, "2018-01-08 09:00", "Hal", "2", 0, 1, 11, "2018-01-08 09:00", 2.6, "0.0%"),
    }


def test_staff_profile_golden(spark):
    rows = {r["id"]: r for r in E.staff_profile(golden_sources(spark)).collect()}
    got = {
        k: (r["tea_name"], r["tea_city_rank"], r["tea_first_class_time"], r["tea_teach_years"],
            r["tea_teach_student_amounts"], r["tea_cuc_amounts"], r["tea_handout_numbers"],
            r["tea_class_hourse"], r["tea_strive_ratio"])
        for k, r in rows.items()
    }
    assert got == {
        "1t1": ("Fay", 2, "2016-07-01 09:00", 2, 3, 6, 138, 15.6, "50.0%"),
        "1t2": ("Gus", 3, "2018-01-01 09:00", 0, 1, 2, 46, 5.2, "0.0%"),
        "1u1": ("Ivy", 1, "2016-07-01 09:00", 2, 1, 2, 46, 5.2, "-50.0%"),
        "2t1": ("Hal", 1, "2018-01-08 09:00", 0, 1, 1, 23, 2.6, "0.0%"),
    }
