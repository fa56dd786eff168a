"""Work folders, stored stages and published tables.

Stage tables and published tables live under a shared work folder, taken from
the session's ``spark.checkpoint.dir`` so every executor sees it.  A session
without such a folder cannot store anything and is told so.

Nothing here deletes files itself.  Each run of a staged job writes its stage
tables into a new run folder (so a rerun rebuilds every stage and can never
read a stale or half-written stage from an earlier attempt); catalog entries
are dropped and re-pointed.  Published tables change by switching versions
(``versions.py``), or partition by partition with Spark's ``INSERT OVERWRITE``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage tables, published tables and stream progress."""
    path = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(f"start the session with {CHECKPOINT_SETTING} set to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work folder."""
    return os.path.join(work_dir(spark), *parts, f"run-{uuid.uuid4().hex}")


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database whose default location is under the work folder."""
    location = os.path.join(work_dir(spark), "catalog", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {text_literal(location)}")


class StageWriter:
    """Stores each stage of a job as a table and reads it back.

    Every stage is written once into this run's folder (write-once, never
    appended), then registered as ``<database>.<stage>`` after dropping any
    earlier entry of that name.  Reading the written table back cuts lineage,
    so a lost executor only recomputes the current stage.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = root or fresh_folder(spark, "stages", database)
        self.written: list[str] = []
        ensure_database(spark, database)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        table = f"{self.database}.{name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
        self.spark.sql(f"CREATE TABLE {quote(table)} USING parquet LOCATION {text_literal(path)}")
        self.written.append(name)
        return self.spark.read.parquet(path)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table at ``location`` unless the name exists.

    Partitions that an earlier session wrote there are found again.
    """
    database = table.split(".")[0] if "." in table else None
    if database:
        ensure_database(spark, database)
    if spark.catalog.tableExists(table):
        return
    if partition_by:
        # Partitions can only be looked for in a folder that exists; writing no rows makes it.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quote(table)} ({cols}) USING parquet{part} LOCATION {text_literal(location)}")
    if partition_by:
        spark.catalog.recoverPartitions(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for.

    Runs one dynamic-partition ``INSERT OVERWRITE``; partitions without rows in
    ``df`` keep their files untouched.  The session's overwrite mode is set for
    this insert only and restored afterwards.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
