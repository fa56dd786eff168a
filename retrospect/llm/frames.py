"""Helpers that let operators add columns to any table, whatever its columns are called."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parts_for(spark: SparkSession, each: int = 4) -> int:
    """Groups to deal packed rows into: ``each`` for a shuffle partition, so that every task gets a fair share.

    The number is prime, so that ids with a common factor still spread.
    """
    n = each * int(spark.conf.get("spark.sql.shuffle.partitions")) | 1
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 2
    return n


def plain_names(df: DataFrame) -> DataFrame:
    """The same rows under the column names c0, c1, ..."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def widened(df: DataFrame, added: dict[str, T.DataType]) -> tuple[list[int], T.StructType]:
    """Which columns of ``df`` stay when ``added`` replaces those of the same name, and the schema after it."""
    stay = [i for i, f in enumerate(df.schema) if f.name not in added]
    fields = [T.StructField(f"c{i}", df.schema[i].dataType) for i in stay]
    fields += [T.StructField(f"a{i}", t) for i, t in enumerate(added.values())]
    return stay, T.StructType(fields)


def add_columns(
    df: DataFrame, reads: list[str], added: dict[str, T.DataType], work: Callable[..., list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """Append columns that ``work`` makes from the columns ``reads``, batch by batch, without a shuffle.

    ``keep`` names the columns to return (all by default).  New columns replace
    old ones of the same name.
    """
    keep = df.columns if keep is None else keep
    source = df.select(*[f"`{c}`" for c in dict.fromkeys([*keep, *reads])]) if len(set(df.columns)) == len(df.columns) else df
    at = [source.columns.index(c) for c in reads]
    stay, schema = widened(source, added)
    stay = [i for i in stay if source.columns[i] in keep]
    schema = T.StructType([f for f in schema if f.name[0] == "a" or int(f.name[1:]) in stay])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(*[batch.column(i) for i in at])
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in stay], *made], names=schema.names)

    return plain_names(source).mapInArrow(run, schema).toDF(*[source.columns[i] for i in stay], *added)
