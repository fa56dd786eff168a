"""Connected components of a large graph, and of a small one inside a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (two integer columns); a component is named by its smallest id.

    Each round hangs all neighbours of a node on the smallest of them, first for
    larger neighbours, then for smaller ones, until nothing moves.  That takes a
    number of rounds that grows with the logarithm of the graph.  Rounds are checkpointed, so a
    lost executor costs one round at most.
    """
    a, b = edges.columns
    larger, smaller = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    now = edges.where(F.col(a) != F.col(b)).select(larger, smaller).distinct().checkpoint()
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("of", "m").alias("m"))
        hung = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), "m")
        joined = hung.join(least, F.col("a") == F.col("of"))
        # Every edge (a, b) becomes (b, m), and every node keeps (a, m).
        now = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = now.select("e.*").where("a != b").distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def spread(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component number of each of ``n`` items in a task, where ``linked(i, rest)`` picks those of ``rest`` that i links to.

    An item is compared only with those that no component has reached yet, so a
    group of near-copies costs little more than one comparison each.
    """
    group = np.full(n, -1)
    rest = np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        name = queue[0]
        group[name] = name
        while queue and len(rest):
            found = linked(queue.pop(), rest)
            group[found] = name
            queue.extend(found.tolist())
            if len(found):
                rest = rest[group[rest] < 0]
    return group
