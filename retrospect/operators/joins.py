"""Join shapes used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def keys_equal(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def interval_join(
    spans: DataFrame,
    points: DataFrame,
    pairs: Sequence[tuple[str, str]],
    ordinal: str,
    lower: str,
    upper: str | None = None,
) -> DataFrame:
    """Equi-join on ``pairs`` plus ``lower <= ordinal [<= upper]`` (null bounds fail).

    Spark runs it as a hash or sort-merge join on the equality keys with the
    range as a residual filter; the fan-out per key is bounded by the points
    sharing that key (the sessions of one class), so no key can explode.
    """
    cond = keys_equal(spans, points, pairs) & (points[ordinal] >= spans[lower])
    if upper is not None:
        cond = cond & (points[ordinal] <= spans[upper])
    return spans.join(points, cond, "inner")
