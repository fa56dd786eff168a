"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the copies of it that the mix should hold.  The rates
stay as close to one as the targets allow: they minimise the relative entropy, counted over words,
under one constraint for each group of documents.  Groups may overlap, such as sources and languages.  The
convex dual has one multiplier per group, and a document's rate is the exponential of the sum of its groups' multipliers.

Groups of one family, say all sources, do not overlap, so the Hessian among them is diagonal.  A Newton step therefore
takes one family at a time: Spark sums the tilted words of its groups, which are gradient and Hessian in one, and
moves their multipliers.  Documents of the same groups have the same rate and are summed once, before the first step.

Rates become whole copies by giving the extra copy to evenly spaced documents
in order of size.  That keeps documents of the same groups within about the largest of them of their
share.  Positions in that order come from counts of small cells plus a rank inside
each cell, so no task sorts a whole source.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retrospect.llm.frames import parts_for

#: Newton steps for each family of groups at most, and the relative distance from all targets at which they end.
STEPS, CLOSE = 60, 1e-10


def count_words(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_by_weight(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Targets for ``sizes`` (source, source_size): the total shared by weight, up to ``most`` times a source's size.

    Sources take the weights in turn, by code point, null last.  What a source
    cannot take goes to the others by weight: with sources in order of the level
    at which they are full, the level of the rest follows from running sums.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    full = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
        "room", F.col("source_size") * most)
    by_level = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    levels = full.withColumn("level", left / F.sum("weight").over(after))
    # The first source with room above the level, and all after it, share what is left.
    open_level = F.min(F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct(F.col("room") / F.col("weight"), "level"))).over(everything)
    return levels.select("source", "source_size", F.least("room", F.coalesce(open_level["level"] * F.col("weight"), "room")).alias("target"))


def _belongs(i: int) -> Column:
    """The group of family ``i``, in a struct so that null is a group like any other."""
    return F.struct(F.col(f"groups.g{i}").alias("g"))


def balance(mixed: DataFrame, targets: Sequence[DataFrame]) -> DataFrame:
    """Adds ``rate`` to ``mixed`` (groups, size), whose ``groups`` hold one group g0, g1, ... of each family.

    ``targets`` has a table (group, target) for each family.  Groups without a positive target get the rate 0.
    If no rates meet all targets, those of the last family are met best.
    """
    for i, wanted in enumerate(targets):
        wanted = wanted.select(F.struct(F.col("group").alias("g")).alias("of"), F.col("target").alias(f"target{i}"))
        mixed = mixed.join(wanted, _belongs(i) == F.col("of"), "left").drop("of")
    wanted = [F.col(f"target{i}") for i in range(len(targets))]
    open_ = functools.reduce(Column.__and__, [F.coalesce(t > 0, F.lit(False)) for t in wanted], F.col("size") > 0)
    mixed = mixed.withColumn("tilt", F.when(open_, 0.0)).checkpoint()
    for _ in range(STEPS):
        for i, target in enumerate(wanted):
            # Decimals add up to the same sum in any order, so that reruns agree.
            now = F.sum((F.col("size") * F.exp("tilt")).cast("decimal(38,12)")).cast("double")
            sums = mixed.where("tilt is not null").groupBy(_belongs(i).alias("of")).agg(now.alias("now"))
            # A step up is shortened to its logarithm, which cannot overshoot; a step down never does.
            step = F.try_divide(target, F.col("now")) - 1
            moved = F.col("tilt") + F.when(step > 0, F.log1p(step)).otherwise(step)
            mixed = mixed.join(sums, _belongs(i) == F.col("of"), "left").withColumns({"tilt": moved, f"gap{i}": F.abs(step)}).drop("of", "now").checkpoint()
        gap = mixed.where("tilt is not null").agg(*[F.max(f"gap{i}") for i in range(len(targets))]).first()
        if max((g for g in gap if g is not None), default=0) <= CLOSE:
            break
    rate = F.coalesce(F.round(F.exp("tilt"), 9), F.lit(0.0))
    return mixed.select("groups", "size", rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", steady: Sequence[str] = (),
) -> DataFrame:
    """How many copies of each document a mix takes whose sources have the given weights.

    Each value of the columns ``steady``, such as the language, keeps its share of all words as well as the sources allow.
    No document is taken more than ``most`` times, even where a share could only be kept that way.

    Returns per row: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words the source should give) and ``copies`` (at most ``most``,
    rounded up).  Documents without words get no copies.  A null source is a
    source of its own.  Reruns give the same copies; equal rows may differ by one
    copy.  An empty table gives an empty table.
    """
    cells = parts_for(docs.sparkSession)
    # Sources come last, so that their targets are met best.
    families = [*steady, source_col]
    groups = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(families)]).alias("groups")
    # Texts are read once; what follows needs their sizes only.
    sized = docs.select(F.col(id_col).alias("id"), groups, count_words(F.col(text_col)).alias("size")).checkpoint()
    mixed = sized.groupBy("groups").agg(F.sum("size").alias("size")).checkpoint()
    by = lambda i: mixed.groupBy(F.col(f"groups.g{i}").alias("group")).agg(F.sum("size").alias("target"))
    last = len(steady)
    sources = share_by_weight(by(last).toDF("source", "source_size"), weights, most).checkpoint()
    rates = balance(mixed, [*map(by, range(last)), sources.withColumnRenamed("source", "group")]).select(F.col("groups").alias("of"), F.least("rate", F.lit(float(most))).alias("rate"))
    # Eight classes to each doubling of the size, largest first.
    placed = sized.withColumn("class", -F.floor(F.log2(F.col("size") + 1) * 8)).withColumn("cell", F.pmod(F.xxhash64("id", "size"), F.lit(cells)))
    before = lambda key, order: F.coalesce(F.sum("n").over(Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = placed.groupBy("groups", "class", "cell").agg(F.count("*").alias("n"))
    # Cells are added up within their class, then the few classes of the groups.
    classes = counts.groupBy("groups", "class").agg(F.sum("n").alias("n")).select("groups", "class", before(["groups"], "class").alias("earlier"))
    starts = counts.select("groups", "class", "cell", before(["groups", "class"], "cell").alias("start")).join(classes, ["groups", "class"])
    ranked = placed.withColumn("at", F.row_number().over(Window.partitionBy("groups", "class", "cell").orderBy(F.desc("size"), "id")) - 1)
    matched = ranked.join(starts, ["groups", "class", "cell"]).join(rates, F.col("groups") == F.col("of")).drop("of")
    matched = matched.withColumn("source", F.col(f"groups.g{last}"))
    totals = sources.select(F.col("source").alias("of"), "source_size", "target")
    place, whole = F.col("earlier") + F.col("start") + F.col("at"), F.floor("rate")
    extra = F.floor((F.col("rate") - whole) * (place + 1) + 0.5) - F.floor((F.col("rate") - whole) * place + 0.5)
    return matched.join(totals, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, whole + extra).otherwise(0).cast("long").alias("copies"))
