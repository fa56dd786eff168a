"""Scalar column expressions: cutoffs, name cleaning, text formats, recodes."""

from retrospect.functions.expressions import (
    clean_name,
    date_on_or_before,
    flags_equal,
    in_list,
    leading_year,
    mode_code,
    on_or_before_day,
    percent_text,
    rounded_product,
    row_id,
    session_time,
    shortest_decimal_text,
    span_ordinal,
    years_between,
)

__all__ = [
    "clean_name", "date_on_or_before", "flags_equal", "in_list", "leading_year", "mode_code",
    "on_or_before_day", "percent_text", "rounded_product", "row_id", "session_time",
    "shortest_decimal_text", "span_ordinal", "years_between",
]
