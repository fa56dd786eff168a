"""Properties every profile must have, whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retrospect.plans import staff as E
from retrospect.plans import students as S
from retrospect.sources import Sources
from tests.oracle import bag


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources.load(spark, os.path.join(data_dir, "sf0.01"))


def test_student_profile_invariants(src):
    p = S.student_profile(src)
    assert p.count() == p.select("city_id", "stu_id").distinct().count()
    bad = p.filter(
        (F.col("stu_handout_numbers") != F.col("stu_curriculum_amounts") * 11)
        | (F.col("stu_study_time_amounts") != F.round(F.col("stu_curriculum_amounts") * 2.6, 2))
        | (F.col("stu_first_online_class_time").isNotNull() & F.col("stu_first_class_time").isNotNull()
           & (F.col("stu_first_online_class_time") < F.col("stu_first_class_time")))
        | (F.col("stu_curriculum_amounts") < 1)
    )
    assert bad.count() == 0


def test_staff_profile_invariants(src):
    p = E.staff_profile(src)
    assert p.count() == p.select("tea_city_id", "tea_id").distinct().count()
    bad = p.filter(
        (F.col("tea_handout_numbers") != F.col("tea_cuc_amounts") * 23)
        | (F.col("tea_class_hourse") != F.round(F.col("tea_cuc_amounts") * 2.6, 2))
        | (F.col("tea_teach_student_amounts") < 1)
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, src):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        few = bag(S.student_profile(src).collect())
        spark.conf.set(key, "17")
        many = bag(S.student_profile(src).collect())
    finally:
        spark.conf.set(key, before)
    assert few == many
