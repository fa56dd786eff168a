"""Near-duplicate vectors by product quantisation, with nothing lost to the approximation.

Unit vectors go to inverted lists by their nearest coarse centre; what is left is coded by
the nearest centre in each of several subspaces.  A vector is compared with every list
that could hold a close enough neighbour, first by distances looked up from codes,
then by exact cosine.  Both steps keep a margin that covers the worst case: a list
is probed if the border between the two centres is near enough, and a coded
distance may exceed the limit by the error that coding that vector made.

Vectors of each length have centres of their own.  Equal vectors are folded into one first.  A long list is cut into blocks, and every
block of its members meets every block of its visitors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retrospect.llm.connected import components
from retrospect.llm.frames import parts_for


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``x`` by Lloyd's iterations."""
    rng = np.random.default_rng(3)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = _squares(x, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1), 0)


@dataclass
class Quantiser:
    coarse: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Quantiser:
        coarse = _centres(x, lists)
        rest = x - coarse[_squares(x, coarse).argmin(axis=1)]
        return cls(coarse, [_centres(part, codes) for part in np.array_split(rest, min(subspaces, x.shape[1]), axis=1)])

    @classmethod
    def single(cls, width: int) -> Quantiser:
        """One list for all vectors of a length too rare to be in the sample."""
        return cls.fit(np.zeros((1, width)), 1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        home = _squares(x, self.coarse).argmin(axis=1)
        parts = np.array_split(x - self.coarse[home], len(self.books), axis=1)
        codes = np.stack([_squares(p, b).argmin(axis=1) for p, b in zip(parts, self.books)], axis=1)
        error = np.sqrt(sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(parts, self.books, codes.T)))
        return home, codes.astype(np.uint8), error

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach``: those whose border is no farther than that."""
        d = _squares(x, self.coarse)
        home = d.argmin(axis=1)
        apart = np.sqrt(_squares(self.coarse, self.coarse))[home]
        return d - d[np.arange(len(x)), home][:, None] <= 2 * (reach + 1e-6) * apart + 1e-9

    def distances(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each of ``x`` to the coded members of a list, summed from tables."""
        total = np.zeros((len(x), len(codes)))
        for part, book, code in zip(np.array_split(x - self.coarse[home], len(self.books), axis=1), self.books, codes.T):
            total += _squares(part, book)[:, code]
        return np.sqrt(total)


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length one."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow in the norm
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _by_width(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each length with the places of its vectors."""
    widths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        yield int(width), np.flatnonzero(widths == width)


def _assign(shared, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, places in _by_width(batch.column("vector")):
                some = batch.take(pa.array(places))
                x, quantiser = _units(some.column("vector")), shared.value.get(width) or Quantiser.single(width)
                home, probes = _squares(x, quantiser.coarse).argmin(axis=1), quantiser.probes(x, reach)
                lists = pa.array([np.flatnonzero(p) for p in probes], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(home, pa.int32()), lists], names=[*some.schema.names, "home", "probes"])

    return run


def _compare(shared, least: float, reach: float):
    """Links between the members and the visitors that meet in each cell."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cell", "ascending"), ("id", "ascending")])
        cells, ids, n = (table[c].to_numpy() for c in ("cell", "id", "n"))
        member, lists, vectors = table["member"].to_numpy(zero_copy_only=False), table["list"].to_numpy(), table["vector"].combine_chunks()
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        rows = []
        for a, b in zip(starts, np.append(starts[1:], len(cells))):
            held, asking = a + np.flatnonzero(member[a:b]), a + np.flatnonzero(~member[a:b])
            if not len(held) or not len(asking):
                continue
            x = _units(vectors.slice(a, b - a))
            quantiser = shared.value.get(x.shape[1]) or Quantiser.single(x.shape[1])
            _, codes, error = quantiser.encode(x[held - a])
            name = {i: k for k, i in enumerate(np.unique(ids[a:b]).tolist())}
            of = np.array([name[i] for i in ids[a:b].tolist()])
            group, links = np.arange(len(name)), np.zeros(len(asking), np.int64)
            for first in range(0, len(asking), 256):
                some = asking[first : first + 256]
                near = quantiser.distances(x[some - a], lists[a], codes) <= reach + error + 1e-6
                for k, i in enumerate(some):
                    found = held[near[k]]
                    found = found[(x[found - a] @ x[i - a] >= least) & (ids[found] != ids[i])]
                    if len(found):
                        links[first + k] = n[found].sum()
                        met = np.unique(group[np.append(of[found - a], of[i - a])])
                        if len(met) > 1:
                            group[np.isin(group, met)] = met[0]
            names = np.array(list(name))
            counted = np.zeros(len(names), np.int64)
            counted[of[asking - a]] = links
            moved = (counted > 0) | (group != np.arange(len(group)))
            rows.append((names[moved], counted[moved], names[group[moved]]))
        rows = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "to"), rows)))

    return run


def link_near_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    sample: int = 10_000, list_rows: int = 1000, block: int = 3000,
) -> DataFrame:
    """(id, ``n_links``, ``component_id``) for each vector.

    Vectors with equal labels and of equal length link if their cosine is ``least`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id that links lead to.  Vectors that are null, all zero, have a null or
    non-finite component or no label link with nothing.  Centres are fitted on about ``sample`` vectors; every vector is indexed and compared.
    Ids are unique integers.  An empty table gives an empty table.
    """
    spark = vectors.sparkSession
    label = F.when(F.col(label_col).isNotNull(), F.struct(F.col(label_col).alias("label"), F.size(vector_col).alias("width"))).alias("label")
    rows = vectors.select(F.col(id_col).alias("id"), label, F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    keyed = usable.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector")})
    folded = keyed.groupBy("label", "k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("vector").alias("vector")).checkpoint()
    count = folded.count()
    alone = vectors.select(F.col(id_col), F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"))
    if not count:
        return alone
    picked = folded.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample / count + 1).select("vector").toArrow()["vector"].combine_chunks()
    fitted = {width: Quantiser.fit(_units(picked.take(pa.array(places))), min(-(-count // list_rows), max(1, len(places) // 20))) for width, places in _by_width(picked)}
    shared = spark.sparkContext.broadcast(fitted)
    reach = float(np.sqrt(2 - 2 * least))
    listed = folded.select("id", "n", "label", "vector").mapInArrow(
        _assign(shared, reach), f"id long, n long, label {folded.schema['label'].dataType.simpleString()}, vector array<double>, home int, probes array<int>").checkpoint()
    # A long list has several blocks of members and as many of visitors.
    sizes = listed.groupBy("label", "home").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).select(F.col("label").alias("of"), F.col("home").alias("list"), "blocks")
    asked = listed.select("id", "n", "label", "vector", F.explode("probes").alias("at"), (F.col("at") == F.col("home")).alias("resident"))
    kinds = F.explode(F.when(F.col("resident"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("member")
    met = asked.join(sizes, (F.col("label") == F.col("of")) & (F.col("at") == F.col("list"))).select("id", "n", "label", "vector", "list", "blocks", kinds)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pair = lambda other: F.when(F.col("member"), F.xxhash64("label", "list", own, other)).otherwise(F.xxhash64("label", "list", other, own))
    cells = met.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
    dealt = cells.select("cell", "id", "n", "vector", "list", "member", F.pmod("cell", F.lit(parts_for(spark))).alias("part"))
    links = dealt.groupBy("part").applyInArrow(_compare(shared, least, reach), "id long, links long, to long").checkpoint()
    found = links.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "linked")
    groups = components(links.select("id", "to")).withColumnRenamed("id", "grouped")
    known = folded.join(found, F.col("id") == F.col("linked"), "left").join(groups, F.col("id") == F.col("grouped"), "left").select(
        F.col("label").alias("l"), F.col("k1").alias("a"), F.col("k2").alias("b"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("c"))
    result = keyed.select("id", "label", "k1", "k2").join(known, (F.col("l") == F.col("label")) & (F.col("a") == F.col("k1")) & (F.col("b") == F.col("k2"))).select(F.col("id").alias("found"), "n_links", "c")
    return rows.select("id").join(result, F.col("id") == F.col("found"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "id").cast("long").alias("component_id"))
