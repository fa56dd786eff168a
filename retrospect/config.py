"""Report parameters and the business constants the profiles are built on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2018, 1, 8)

# Flag values as stored in the sources.
PAID = "1"  # registrations.pay_flag: the enrolment is paid
WITHDRAWN_AFTER_START = "2"  # refunds.ret_cla_type: withdrew after the class began
LIVE = "0"  # students.is_del, classes.is_del / is_lvl_can / is_cla_clo: not set
DELETED = "1"
ACTIVE_TEACHER = "0"  # teachers.tea_state
ACTIVE_TUTOR = "0"  # tutors.is_freeze
ONLINE = "1"  # classes.class_type of an online class

# Terms that count: long and short terms '1'..'5'; '6' (other) does not.
ELIGIBLE_TERMS = ("1", "2", "3", "4", "5")
# Delivery modes that count: online, dual-teacher, in person.  As integers they
# are the bits 1, 2 and 4 of a student's mode mask.
ELIGIBLE_CLASS_TYPES = ("1", "2", "4")

# Delivery-mode mask -> published segment code:
# 4 in person, 1 online, 5 in person + online, 2 dual, 6 in person + dual,
# 3 dual + online, 7 all three.  Any other mask has no code.
MODE_CODES = {4: "1", 1: "2", 5: "3", 2: "4", 6: "5", 3: "6", 7: "7"}

STUDENT_HANDOUTS_PER_SESSION = 11
STAFF_HANDOUTS_PER_SESSION = 23
HOURS_PER_SESSION = 2.6


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one retrospective run.

    ``as_of`` is the inclusive cutoff day: a timestamp or date counts when its
    calendar date is on or before it.
    """

    as_of: dt.date = DEFAULT_AS_OF
    mode_codes: dict[int, str] = field(default_factory=lambda: dict(MODE_CODES))
    student_handouts: int = STUDENT_HANDOUTS_PER_SESSION
    staff_handouts: int = STAFF_HANDOUTS_PER_SESSION
    hours_per_session: float = HOURS_PER_SESSION

    @property
    def as_of_year(self) -> int:
        return self.as_of.year


def yearly_cutoffs(first_year: int = 2014, last_year: int = 2018, month: int = 1, day: int = 8) -> list[dt.date]:
    """The same calendar day in each year of a range, for backfills."""
    return [dt.date(y, month, day) for y in range(first_year, last_year + 1)]


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
