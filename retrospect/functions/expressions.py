"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from personal names: ASCII digits, ASCII commas and
# round brackets in both ASCII and full-width forms.  Full-width digits and
# commas, blanks and the text inside brackets stay.
NAME_NOISE_PATTERN = "[0-9,()（）]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_or_before_day(c: str | Column, as_of: dt.date) -> Column:
    """A timestamp whose calendar date is on or before ``as_of``; null fails.

    Written as ``ts < as_of + 1 day`` so it is a typed range predicate that the
    Parquet reader can push down, and it keeps the whole cutoff day.
    """
    next_day = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    return col(c) < F.lit(next_day).cast("timestamp_ntz")


def date_on_or_before(c: str | Column, as_of: dt.date) -> Column:
    """A date on or before ``as_of``; null fails."""
    return col(c) <= F.lit(as_of)


def flags_equal(values: Mapping[str, str]) -> Column:
    """All named text flags equal their value (null fails)."""
    conds = [F.col(name) == F.lit(v) for name, v in values.items()]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def in_list(c: str | Column, values: Iterable[str]) -> Column:
    return col(c).isin(list(values))


def clean_name(c: str | Column) -> Column:
    """Strip ASCII digits, ASCII commas and both widths of round brackets."""
    return F.regexp_replace(col(c), NAME_NOISE_PATTERN, "")


def session_time(day: str | Column, start: str | Column) -> Column:
    """``yyyy-MM-dd HH:MM`` text of a session; null when the start time is null."""
    return F.concat(F.date_format(col(day), "yyyy-MM-dd"), F.lit(" "), col(start))


def row_id(city: str | Column, ident: str | Column) -> Column:
    """Branch id followed directly by the person id (may collide; never a key)."""
    return F.concat(col(city), col(ident))


def span_ordinal(total: str | Column, remaining: str | Column) -> Column:
    """Ordinal of the first of the last ``remaining`` sessions: total - remaining + 1."""
    return col(total) - col(remaining) + F.lit(1)


def rounded_product(n: str | Column, rate: float) -> Column:
    """``n * rate`` as a double rounded half-up to 2 decimals."""
    return F.round(col(n).cast("double") * F.lit(float(rate)), 2)


def years_between(as_of: dt.date | Column, year: str | Column) -> Column:
    return ((F.year(as_of) if isinstance(as_of, Column) else F.lit(as_of.year)) - col(year)).cast("int")


def shortest_decimal_text(x: str | Column) -> Column:
    """Shortest decimal text of a double with at least one digit after the point.

    Spark prints doubles at or above 1e7 in magnitude in scientific notation;
    those go through a fixed two-decimal rendering with trailing zeros trimmed
    (inputs are already rounded to two decimals).
    """
    v = col(x)
    fixed = F.regexp_replace(F.format_string("%.2f", v), "(\\.\\d)0$", "$1")
    return F.when(F.abs(v) < F.lit(1e7), v.cast("string")).otherwise(fixed)


def percent_text(rank: str | Column, population: str | Column) -> Column:
    """``(1 - rank / population) * 100`` rounded half-up to 2 places, then ``%``."""
    ratio = F.round((F.lit(1.0) - col(rank).cast("double") / col(population).cast("double")) * F.lit(100.0), 2)
    return F.concat(shortest_decimal_text(ratio), F.lit("%"))


def mode_code(mask: str | Column, codes: Mapping[int, str]) -> Column:
    """Recode a delivery-mode bit mask; masks without a code give null."""
    out = None
    for m, code in codes.items():
        cond = col(mask) == F.lit(m)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def leading_year(text: str | Column) -> Column:
    """Year in the first four characters of a ``yyyy-...`` text; null if unparseable."""
    return F.substring(col(text), 1, 4).try_cast("int")
