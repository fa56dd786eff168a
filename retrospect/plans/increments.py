"""Student profiles built from an earlier build and what has been dated since.

A student's totals add up over attended sessions, and the first session is the least of them.  So the attendance that a later cutoff
adds can be totalled alone and merged with the stored totals.  It has two parts:

* enrolments and withdrawals already stored, in the sessions held since;
* those made since, or in classes that have started since, in all sessions of their classes.

Enrolment tables, the largest, are read from the earlier cutoff on.  Ranks and percentages
compare students with each other and are made anew.

Rows dated up to the earlier cutoff must not have changed, nor the classes that they belong to.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retrospect.config import ReportConfig
from retrospect.functions import mode_code
from retrospect.operators import bag_union
from retrospect.plans import students as S
from retrospect.plans.enrolments import eligible_classes_any_start, held_sessions
from retrospect.sources import Sources
from retrospect.sources.sinks import StageWriter

SPAN = [*S.KS, *S.SPAN_KEY[1:], "class_type", "cla_s_date"]


@dataclass(frozen=True)
class StudentTotals:
    """What a later build goes on from: enrolment spans, totals and delivery modes of each student as of a cutoff."""

    as_of: dt.date
    spans: DataFrame
    activity: DataFrame
    modes: DataFrame

    def stored(self, stages: StageWriter) -> StudentTotals:
        """The same, written as stage tables and read back."""
        return replace(self, **{n: stages.store(f"student_totals_{n}", getattr(self, n)) for n in ("spans", "activity", "modes")})


def _rows_since(src: Sources, since: dt.date | None) -> Sources:
    """Enrolments and withdrawals dated after ``since``; without it all."""
    if since is None:
        return src
    next_day = F.lit(dt.datetime.combine(since + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return src.replace(registrations=src.registrations.where(F.col("reg_time") >= next_day), refunds=src.refunds.where(F.col("refund_time") >= next_day))


def _enrolled(src: Sources) -> DataFrame:
    """Every enrolment in an eligible class, started or not, with its span."""
    return S.spans_in(eligible_classes_any_start(src), src, None, "cla_s_date")


def _spans(enrolled: DataFrame, as_of: dt.date) -> DataFrame:
    """Spans of the enrolments dated by ``as_of``, in classes with a first day, so that they are there once the class starts."""
    known = F.col("cuc_start_no").isNotNull() & F.col("cuc_end_no").isNotNull() & F.col("cla_s_date").isNotNull()
    return enrolled.where((F.col("day") <= F.lit(as_of)) & known).select(*SPAN, F.lit(1).alias("copies"))


def _modes(enrolled: DataFrame) -> DataFrame:
    return enrolled.groupBy(*S.KS).agg(S.mode_mask()).withColumnRenamed("mask", "class_type")


def _activity(attended: DataFrame) -> DataFrame:
    return S.activity_totals(attended.repartition(*S.KS), S.KS, *S.timeless_totals())


def student_totals(src: Sources, as_of: dt.date, stages: StageWriter | None = None) -> StudentTotals:
    """A full build, to start from.  With ``stages`` its enrolments are stored first, so that their tables are read once."""
    enrolled = _enrolled(src)
    if stages is not None:
        enrolled = stages.store("student_totals_enrolled", enrolled)
    spans = _spans(enrolled, as_of)
    activity = _activity(S.attended_spans(spans.where(F.col("cla_s_date") <= F.lit(as_of)), held_sessions(src, as_of)))
    return StudentTotals(as_of, spans, activity, _modes(enrolled))


def extend_totals(earlier: StudentTotals, src: Sources, as_of: dt.date) -> StudentTotals:
    """The totals as of a later cutoff."""
    if as_of < earlier.as_of:
        raise ValueError(f"totals of {earlier.as_of} cannot go back to {as_of}")
    recent = _enrolled(_rows_since(src, earlier.as_of))
    new = _spans(recent, as_of)
    known = earlier.spans
    started = F.col("cla_s_date") <= F.lit(earlier.as_of)
    opened = ~started & (F.col("cla_s_date") <= F.lit(as_of))
    since = held_sessions(src, as_of).where(F.col("cuc_date") > F.lit(earlier.as_of))
    whole = new.where(F.col("cla_s_date") <= F.lit(as_of)).unionByName(known.where(opened))
    added = S.attended_spans(known.where(started), since).unionByName(S.attended_spans(whole, held_sessions(src, as_of)))
    activity = earlier.activity.unionByName(_activity(added)).groupBy(*S.KS).agg(
        *[F.sum(c).alias(c) if c in ("sessions", "untimed") else F.min(c).alias(c) for c in earlier.activity.columns if c not in S.KS])
    masks = bag_union(earlier.modes, _modes(recent)).groupBy(*S.KS).agg(F.bit_or("class_type").alias("class_type"))
    return StudentTotals(as_of, known.unionByName(new), activity, masks)


def student_profile_of(totals: StudentTotals, src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """The published student profile as of the cutoff of ``totals``."""
    c = replace(cfg or ReportConfig(), as_of=totals.as_of)
    seniority = S.student_seniority(src, c)
    population = seniority.groupBy("city_id").agg(F.count("*").alias("population"))
    modes = totals.modes.select(*S.KS, mode_code("class_type", c.mode_codes).alias("class_type"))
    effort = S.ranked_effort(S.for_profile(totals.activity).join(modes, S.KS), population)
    return S.assemble_profile(seniority, effort, src, c)
