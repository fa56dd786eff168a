"""Outputs of micro-batches as partitions of a Parquet table.

Each batch replaces the partition of its own number.  A batch that runs again after a restart has the same rows, so it never counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class BatchTable:
    """Rows of ``schema`` under ``path``; reads that filter on the column ``split_by`` skip the files of other values."""

    spark: SparkSession
    path: str
    schema: T.StructType
    split_by: str | None = None

    def __post_init__(self) -> None:
        # Writing no rows makes the folder, which may not be there yet.
        self.spark.createDataFrame([], self._with_batch).write.mode("append").partitionBy(*self._partitions).parquet(self.path)

    @property
    def _with_batch(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])

    @property
    def _partitions(self) -> list[str]:
        return ["batch_id", *([self.split_by] if self.split_by else [])]

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(batch_id).cast("long").alias("batch_id"))
        if self.split_by:
            # One file per value and task; large values are split by adaptive execution.
            rows = rows.hint("rebalance", self.split_by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self._partitions).parquet(self.path)

    def rows(self) -> DataFrame:
        """All rows with their ``batch_id``."""
        return self.spark.read.schema(self._with_batch).parquet(self.path)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """The row of each key from the last batch that has one."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        last = self.rows().groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
        return last.select(*[F.col(f.name if f.name in keys else f"last.{f.name}").alias(f.name) for f in self.schema.fields])
