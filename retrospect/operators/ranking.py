"""Ordinals within groups of any size, without sorting a whole group in one task.

A plain ``row_number().over(Window.partitionBy(branch))`` sends every row of a
branch to one task; when one branch holds a third of the data that task is the
whole job.  ``rank_within`` range-partitions the rows by group and full sort
order instead, at borders that Spark samples, so every task gets about the same
number of rows whatever the groups and however many rows share a key's
first part.  A row's ordinal is its place in its range plus the rows
of its group in earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retrospect.sources.sinks import work_dir

#: Lower bits of ``monotonically_increasing_id`` that count the rows of a partition.
PLACE_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One sort key: an expression, its direction and where nulls go.

    Defaults follow Spark: ascending puts nulls first, descending puts them last.
    """

    expr: Column
    descending: bool = False
    nulls_first: bool | None = None

    def order(self, c: Column | None = None) -> Column:
        c = self.expr if c is None else c
        nulls_first = (not self.descending) if self.nulls_first is None else self.nulls_first
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def asc(c: str | Column, nulls_first: bool = True) -> SortKey:
    return SortKey(F.col(c) if isinstance(c, str) else c, False, nulls_first)


def desc(c: str | Column, nulls_first: bool = False) -> SortKey:
    return SortKey(F.col(c) if isinstance(c, str) else c, True, nulls_first)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[SortKey], rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... within ``group`` in ``order``; nulls in ``group`` are a group of their own.

    ``order`` should be a total order so that ranks are deterministic.  The
    sorted rows are checkpointed in the session's shared work folder: ``df``
    is computed once, and ranges cannot move between counting and numbering.
    """
    work_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + [o.order() for o in order]
    # The number that Spark gives a row is its range, then its place in it.
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("__range", F.shiftright("__at", PLACE_BITS))
    sizes = placed.groupBy("__range", *group).agg(F.count(F.lit(1)).alias("__size"), F.min("__at").alias("__first"))
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("__size").over(before), F.lit(0)) - F.col("__first") + 1
    names = [f"__group{i}" for i in range(len(group))]
    offsets = sizes.select(F.col("__range").alias("__of"), *[F.col(g).alias(n) for g, n in zip(group, names)], offset.alias("__offset"))
    same = F.col("__range") == F.col("__of")
    for g, n in zip(group, names):
        same = same & F.col(g).eqNullSafe(F.col(n))
    # At most one offset for each range and group.  Joined by shuffling, all rows would move again, those of a group to one task.
    ranked = placed.join(F.broadcast(offsets), same).withColumn(rank_col, (F.col("__at") + F.col("__offset")).cast("int"))
    return ranked.drop("__at", "__range", "__of", "__offset", *names)


def rank_by_window(df: DataFrame, group: Sequence[str], order: Sequence[SortKey], rank_col: str) -> DataFrame:
    """The plain window form of ``rank_within``; one task per group."""
    w = Window.partitionBy(*group).orderBy(*[o.order() for o in order])
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
