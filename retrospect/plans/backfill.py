"""Both profiles for a series of cutoffs, in one pass over the sources.

Every source row gets the first cutoff by which it counts.  Rows are aggregated by
that cutoff, and only the aggregates are repeated for the later ones, so more cutoffs mean
more output but no further scan of a source table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retrospect.config import ReportConfig
from retrospect.functions import mode_code
from retrospect.plans import staff as E
from retrospect.plans import students as S
from retrospect.plans.enrolments import held_sessions, live_students, started_eligible_classes
from retrospect.sources import Sources
from retrospect.sources.sinks import StageWriter, fresh_folder

AT = ["as_of"]


def student_profiles(src: Sources, cutoffs: Sequence[dt.date], stages: StageWriter) -> DataFrame:
    """``student_profile`` at each cutoff, with the column ``as_of`` first."""
    c = ReportConfig(as_of=max(cutoffs))
    live = live_students(src, c.as_of).withColumn("as_of", F.explode(S.cutoffs_from(cutoffs, F.to_date("create_time"))))
    seniority = stages.store("student_seniority", S.seniority_of(live, F.col("as_of"), AT))
    sessions = held_sessions(src, c.as_of).withColumn("held_by", S.first_cutoff(cutoffs, F.col("cuc_date")))
    enrolled = stages.store("student_enrolment_spans", S.enrolled_sessions(src, cutoffs, sessions, ["held_by"]))
    # What a student attended counts from the cutoff that both the enrolment and the session reach.
    # Rows are repeated for later cutoffs where the student's others lie, not before they are sent there.
    seen = enrolled.where("span_sessions > 0").repartition(*S.KS).withColumn("as_of", F.explode(S.cutoffs_from(cutoffs, F.greatest("since", "held_by"))))
    modes = enrolled.groupBy(*S.KS).agg(S.mode_mask()).select(*S.KS, mode_code("mask", c.mode_codes).alias("class_type"))
    activity = stages.store("student_activity", S.for_profile(S.activity_totals(seen, [*AT, *S.KS])).join(modes, S.KS))
    population = seniority.groupBy("as_of", "city_id").agg(F.count(F.lit(1)).alias("population"))
    effort = S.ranked_effort(activity, population, ["as_of", "city_id"])
    return S.assemble_profile(seniority, effort, src, c, AT)


def staff_profiles(src: Sources, cutoffs: Sequence[dt.date], stages: StageWriter) -> DataFrame:
    """``staff_profile`` at each cutoff, with the column ``as_of`` first."""
    c = ReportConfig(as_of=max(cutoffs))
    hired = E.active_staff(src, c.as_of).withColumn("as_of", F.explode(S.cutoffs_from(cutoffs, F.to_date("create_time"))))
    ranked = stages.store("staff_seniority", E.seniority_of(hired, AT))
    classes = started_eligible_classes(src, c.as_of).select(
        "city_id", "cla_id", "tea_id", "tutor_id", "venue_id", "venue_name", "lvl_id", "lvl_name", "cla_s_date")
    assigned = stages.store("staff_classes", E.assign(classes, ranked).where("cla_s_date <= as_of"))
    sessions = held_sessions(src, c.as_of).withColumn("held_by", S.first_cutoff(cutoffs, F.col("cuc_date")))
    taught = assigned.join(E.class_session_summary(sessions, ["held_by"]), ["city_id", "cla_id"]).where("held_by <= as_of")
    activity = stages.store("staff_activity", E.activity_totals(taught, [*AT, *E.KT]))
    effort = E.ranked_effort(activity, ranked, ["as_of", "city_id"])
    students = E.enrolments_taught(assigned, src, [*AT, *E.KT])
    return E.assemble_profile(ranked, effort, students, src, c, F.col("as_of"), AT)


def store_by_cutoff(spark: SparkSession, profiles: DataFrame, name: str) -> DataFrame:
    """Write ``profiles`` into a new folder, partitioned by ``as_of``, and read them back."""
    path = fresh_folder(spark, "backfill", name)
    profiles.write.mode("errorifexists").partitionBy("as_of").parquet(path)
    return spark.read.parquet(path).select(*profiles.columns)
