"""Unions with and without repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bag_union(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_union(*frames: DataFrame) -> DataFrame:
    """UNION (distinct rows, nulls equal) by column name."""
    return bag_union(*frames).distinct()
