"""Shared building blocks: live students, eligible classes, enrolment rows, held sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retrospect.config import (
    ELIGIBLE_CLASS_TYPES,
    ELIGIBLE_TERMS,
    LIVE,
    PAID,
    WITHDRAWN_AFTER_START,
)
from retrospect.functions import (
    date_on_or_before,
    flags_equal,
    in_list,
    on_or_before_day,
    session_time,
)
from retrospect.operators import bag_union
from retrospect.sources import Sources


def live_students(src: Sources, as_of: dt.date) -> DataFrame:
    """Students rows, exact copies removed, not deleted and signed up by the cutoff."""
    return src.students.filter((F.col("is_del") == LIVE) & on_or_before_day("create_time", as_of)).distinct()


def eligible_class_condition() -> Column:
    """Live, long- or short-term, online / dual / in-person class (exact text, null fails)."""
    return (
        flags_equal({"is_del": LIVE, "is_lvl_can": LIVE, "is_cla_clo": LIVE})
        & in_list("term_id", ELIGIBLE_TERMS)
        & in_list("class_type", ELIGIBLE_CLASS_TYPES)
    )


def eligible_classes_any_start(src: Sources) -> DataFrame:
    """Eligible classes whatever their start date (used by delivery modes)."""
    return src.classes.filter(eligible_class_condition())


def started_eligible_classes(src: Sources, as_of: dt.date) -> DataFrame:
    """Eligible classes whose first day is on or before the cutoff."""
    return src.classes.filter(eligible_class_condition() & date_on_or_before("cla_s_date", as_of))


def paid_registrations(src: Sources, as_of: dt.date | None) -> DataFrame:
    """Paid registrations, by the cutoff when one is given."""
    cond = F.col("pay_flag") == PAID
    if as_of is not None:
        cond = cond & on_or_before_day("reg_time", as_of)
    return src.registrations.filter(cond)


def after_start_withdrawals(src: Sources, as_of: dt.date | None) -> DataFrame:
    """Withdrawals after the class began, by the cutoff when one is given."""
    cond = F.col("ret_cla_type") == WITHDRAWN_AFTER_START
    if as_of is not None:
        cond = cond & on_or_before_day("refund_time", as_of)
    return src.refunds.filter(cond)


def enrolment_rows(src: Sources, as_of: dt.date | None, *extra: str) -> DataFrame:
    """Paid enrolments and after-start withdrawals as one bag of (city_id, stu_id, cla_id, ...).

    Nothing is deduplicated: a repeated row or a student both paid and
    withdrawn appears once per source row.
    """
    paid = paid_registrations(src, as_of).select(
        "city_id", "stu_id", F.col("cur_cla_id").alias("cla_id"), *extra
    )
    withdrawn = after_start_withdrawals(src, as_of).select(
        "city_id", "stu_id", F.col("rc_cla_id").alias("cla_id"), *extra
    )
    return bag_union(paid, withdrawn)


def held_sessions(src: Sources, as_of: dt.date) -> DataFrame:
    """Sessions held on or before the cutoff, with their ``yyyy-MM-dd HH:MM`` time."""
    return src.sessions.filter(date_on_or_before("cuc_date", as_of)).withColumn(
        "class_time", session_time("cuc_date", "cuc_s_time")
    )

