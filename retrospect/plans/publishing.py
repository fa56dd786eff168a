"""Jobs that store stages and publish the profiles.

* ``run_student_job`` / ``run_staff_job`` build a profile with every stage
  stored as a table, then publish it as a new version of the published table and
  reconcile row counts.  A rerun after a stop rebuilds every stage in a new
  run folder, so no stale or half-written stage is ever read, and publishes
  only after all stages are complete.
* ``profile_changes`` lists what publishing a new build would change.
* ``refresh_branches`` replaces the published student rows of selected
  branches only; other branches' partitions are not rewritten.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retrospect.config import ReportConfig
from retrospect.plans import staff as E
from retrospect.plans import students as S
from retrospect.sources import Sources
from retrospect.sources.schemas import (
    STAFF_PROFILE_COLUMNS,
    STUDENT_PROFILE_COLUMNS,
    STUDENT_PROFILE_SCHEMA,
)
from retrospect.sources.sinks import (
    StageWriter,
    overwrite_partitions,
    ensure_table,
    quote,
    work_dir,
)
from retrospect.sources.versions import VersionedTable

STUDENT_TARGET = "retrospect_published.student_profile"
STAFF_TARGET = "retrospect_published.staff_profile"
STUDENT_STAGE_DB = "retrospect_student_stages"
STAFF_STAGE_DB = "retrospect_staff_stages"
BRANCH_TARGET = "retrospect_published.student_profile_by_branch"


@dataclass(frozen=True)
class PublishResult:
    profile: str
    built_rows: int
    published_rows: int


def published_location(spark: SparkSession, table: str) -> str:
    return os.path.join(work_dir(spark), "published", table.replace(".", os.sep))


def ensure_student_target(spark: SparkSession, table: str = STUDENT_TARGET, partitioned: bool = False) -> None:
    if partitioned:
        cols = [f for f in STUDENT_PROFILE_SCHEMA.fields if f.name != "city_id"]
        city = [f for f in STUDENT_PROFILE_SCHEMA.fields if f.name == "city_id"]
        from pyspark.sql import types as T

        ensure_table(spark, table, T.StructType(cols + city), published_location(spark, table), ["city_id"])
    else:
        ensure_table(spark, table, STUDENT_PROFILE_SCHEMA, published_location(spark, table))


def _run_job(
    spark: SparkSession,
    build: Callable[[StageWriter], DataFrame],
    stage_db: str,
    target: str,
    columns: Sequence[str],
    profile: str,
    as_of: dt.date,
    checks: dict[str, DataFrame] | None = None,
) -> PublishResult:
    stages = StageWriter(spark, stage_db)
    for name, df in (checks or {}).items():
        stages.store(name, df)
    built = stages.store(f"{profile}_profile", build(stages).select(*columns))
    built_rows = built.count()
    VersionedTable(spark, target).publish(built, label=as_of.isoformat())
    published_rows = spark.table(target).count()
    return PublishResult(profile, built_rows, published_rows)


def run_student_job(
    spark: SparkSession, src: Sources, cfg: ReportConfig | None = None, target: str = STUDENT_TARGET,
    stage_db: str = STUDENT_STAGE_DB,
) -> PublishResult:
    """Build the student profile with stored stages, publish it and reconcile counts."""
    c = cfg or ReportConfig()
    return _run_job(spark, lambda st: S.student_profile(src, c, st), stage_db, target, STUDENT_PROFILE_COLUMNS, "student", c.as_of)


def run_staff_job(
    spark: SparkSession, src: Sources, cfg: ReportConfig | None = None, target: str = STAFF_TARGET,
    stage_db: str = STAFF_STAGE_DB,
) -> PublishResult:
    """Build the staff profile with stored stages, publish it and reconcile counts.

    Staff keys used by both a teacher and a tutor are written to the
    ``staff_id_collisions`` quarantine table first; the profile leaves them out.
    """
    c = cfg or ReportConfig()
    return _run_job(
        spark, lambda st: E.staff_profile(src, c, st), stage_db, target, STAFF_PROFILE_COLUMNS, "staff", c.as_of,
        checks={"staff_id_collisions": E.staff_id_collisions(src)},
    )


def reconcile_frame(spark: SparkSession, results: Iterable[PublishResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.profile, r.built_rows, r.published_rows) for r in results],
        "profile string, built_rows bigint, published_rows bigint",
    )


def profile_changes(published: DataFrame, fresh: DataFrame, keys: Sequence[str] = ("city_id", "stu_id")) -> DataFrame:
    """Rows that ``fresh`` adds to, removes from or changes in ``published``, matched on ``keys``.

    ``changed_columns`` names the columns that differ, in the order of ``fresh``;
    it is empty for added and removed rows.  Nulls equal nulls, text is compared exactly.
    Both sides have each key once.  Equal rows are left out.
    """
    old = published.select(*[F.col(k).alias(f"old_{k}") for k in keys], F.struct(*fresh.columns).alias("old"))
    new = fresh.select(*keys, F.struct(*fresh.columns).alias("new"))
    match = [F.col(k) == F.col(f"old_{k}") for k in keys]
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in fresh.columns if c not in keys]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    return old.join(new, match, "full").select(
        *[F.coalesce(k, f"old_{k}").alias(k) for k in keys], change.alias("change"),
        F.when(change == "changed", differing).otherwise(none).alias("changed_columns"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def restrict_to_branches(src: Sources, branches: Iterable[str]) -> Sources:
    """The sources of selected branches only.

    Every profile stage joins and ranks within a branch, so a branch's profile
    depends only on that branch's rows; the filter reaches every Parquet scan.
    """
    wanted = sorted(set(branches))
    return Sources(**{n: df.filter(F.col("city_id").isin(wanted)) for n, df in src.as_dict().items()})


def refresh_branches(
    spark: SparkSession,
    src: Sources,
    branches: Iterable[str],
    cfg: ReportConfig | None = None,
    target: str = BRANCH_TARGET,
) -> DataFrame:
    """Replace the published student rows of ``branches`` with a fresh build.

    The target is partitioned by ``city_id``; each selected branch's partition
    is overwritten (emptied when the branch no longer has rows) and no other
    partition is touched, so rows outside the selection stay byte-identical.
    """
    wanted = sorted(set(branches))
    ensure_student_target(spark, target, partitioned=True)
    fresh = S.student_profile(restrict_to_branches(src, wanted), cfg)
    ordered = [c for c in STUDENT_PROFILE_COLUMNS if c != "city_id"] + ["city_id"]
    stages = StageWriter(spark, "retrospect_refresh_stages")
    built = stages.store("student_profile", fresh.select(*ordered))
    present = {r["city_id"] for r in built.select("city_id").distinct().collect()}
    if present:
        overwrite_partitions(built, target)
    select_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in STUDENT_PROFILE_SCHEMA.fields if f.name != "city_id")
    for city in sorted(set(wanted) - present):
        lit = "'" + city.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote(target)} PARTITION (city_id = {lit}) "
            f"SELECT {select_cols} WHERE 1 = 0"
        )
    spark.catalog.refreshTable(target)
    return spark.table(target).select(*STUDENT_PROFILE_COLUMNS)
