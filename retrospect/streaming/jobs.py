"""Structured Streaming jobs over the source feeds.

Each job reads a source table as an unbounded file stream, keeps its state in
Spark's state store (RocksDB, so state larger than memory spills to local
disk and is checkpointed), and records progress in a checkpoint folder; a
restart resumes from the last committed micro-batch.  ``run_until_caught_up``
drives a job with an available-now trigger: it processes everything present
and stops, which is also how a scheduled incremental run works.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from retrospect.config import LIVE, PAID, WITHDRAWN_AFTER_START, ReportConfig
from retrospect.functions import rounded_product
from retrospect.plans import publishing as P
from retrospect.plans import students as S
from retrospect.plans.enrolments import held_sessions
from retrospect.sources import SOURCE_SCHEMAS, Sources, read_table
from retrospect.sources.schemas import REGISTRATION_FEED, STUDENT_PROFILE_COLUMNS
from retrospect.sources.sinks import ensure_table, fresh_folder, overwrite_partitions, work_dir
from retrospect.streaming.batches import BatchTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table as a file stream.

    New files named ``<name>*.parquet`` in ``source_dir``, or new part files in folders of such names, arrive as batches.
    """
    schema = REGISTRATION_FEED if name == "registration_feed" else SOURCE_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/{name}*.parquet")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one job's checkpoint and outputs; reuse it to resume."""
    return fresh_folder(spark, "streams", job)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything present, with state in RocksDB; the session's own state store setting is left as it was."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _branches(batch: DataFrame) -> list[str]:
    """The branches a batch has rows of; a school system has few."""
    return [r.city_id for r in batch.select("city_id").where("city_id is not null").distinct().collect()]


def _keep_updates(agg: DataFrame, table: BatchTable, checkpoint: str, upsert: Callable[[list[str]], None] | None = None) -> None:
    """Run ``agg`` into ``table``; ``upsert`` is called with the branches that each batch has changed."""

    def handle(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)
        if upsert is not None:
            changed = _branches(table.rows().where(F.col("batch_id") == batch_id))
            if changed:
                upsert(changed)

    run_until_caught_up(table.spark, agg.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


# ---------------------------------------------------------------- running counts

PAID_COUNTS_SCHEMA = T.StructType([
    T.StructField("city_id", T.StringType()), T.StructField("stu_id", T.StringType()),
    T.StructField("paid", T.LongType()), T.StructField("last_reg_time", T.TimestampNTZType()),
])


def paid_enrolment_counts(spark: SparkSession, registrations: DataFrame, folder: str) -> DataFrame:
    """Running paid enrolments and latest paid registration time per student."""
    updates = BatchTable(spark, os.path.join(folder, "out"), PAID_COUNTS_SCHEMA)
    agg = registrations.filter(F.col("pay_flag") == PAID).groupBy("city_id", "stu_id").agg(
        F.count(F.lit(1)).alias("paid"), F.max("reg_time").alias("last_reg_time")
    )
    _keep_updates(agg, updates, os.path.join(folder, "checkpoint"))
    return updates.latest(["city_id", "stu_id"])


WITHDRAWAL_DAILY_SCHEMA = T.StructType([
    T.StructField("city_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("withdrawals", T.LongType()), T.StructField("lessons_refunded", T.LongType()),
])


def withdrawal_daily(spark: SparkSession, refunds: DataFrame, folder: str) -> DataFrame:
    """Daily after-start withdrawals and refunded lessons per branch; late rows still count."""
    updates = BatchTable(spark, os.path.join(folder, "out"), WITHDRAWAL_DAILY_SCHEMA)
    agg = (
        refunds.filter((F.col("ret_cla_type") == WITHDRAWN_AFTER_START) & F.col("refund_time").isNotNull())
        .groupBy("city_id", F.to_date("refund_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("withdrawals"), F.sum("ret_cuc_cnt").cast("bigint").alias("lessons_refunded"))
    )
    _keep_updates(agg, updates, os.path.join(folder, "checkpoint"))
    return updates.latest(["city_id", "day"])


SIGNUPS_SCHEMA = T.StructType([
    T.StructField("city_id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("signups", T.LongType()),
])


def branch_signups(spark: SparkSession, students: DataFrame, folder: str) -> DataFrame:
    """Daily live sign-ups per branch; a re-sent copy of a student row counts once."""
    updates = BatchTable(spark, os.path.join(folder, "out"), SIGNUPS_SCHEMA)
    agg = (
        students.filter((F.col("is_del") == LIVE) & F.col("create_time").isNotNull())
        .dropDuplicates()
        .groupBy("city_id", F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    _keep_updates(agg, updates, os.path.join(folder, "checkpoint"))
    return updates.latest(["city_id", "day"])


def registration_dedup(spark: SparkSession, registrations: DataFrame, folder: str) -> DataFrame:
    """Each distinct registration row once, however often and late it is re-sent.

    Uses Spark's file sink, whose metadata log makes the append exactly-once
    across restarts; the seen-rows state lives in the state store.
    """
    out = os.path.join(folder, "out")
    writer = registrations.dropDuplicates().writeStream.format("parquet").outputMode("append").option("path", out)
    run_until_caught_up(spark, writer, os.path.join(folder, "checkpoint"))
    return spark.read.schema(SOURCE_SCHEMAS["registrations"]).parquet(out)


# ---------------------------------------------------------------- derived attendance

STUDENT_STATS_SCHEMA = T.StructType([
    T.StructField("city_id", T.StringType()), T.StructField("stu_id", T.StringType()),
    T.StructField("sessions", T.LongType()),
])


def student_statistics_stream(
    spark: SparkSession, registrations: DataFrame, refunds: DataFrame, src: Sources, cfg: ReportConfig, folder: str, target: str
) -> DataFrame:
    """Per-student attended sessions kept current as enrolments and withdrawals arrive.

    Incoming rows meet one row per class, which lists its held sessions, so the
    stream never multiplies enrolments by sessions.  Only per-student counts are
    kept as state.  Each batch's changed students are stored and go from there
    into the table ``target``, whose partitions of their branches are replaced.
    """
    c = cfg
    reg_src = src.replace(registrations=registrations, refunds=refunds)
    paid = S.paid_session_span(reg_src, c).select(
        "city_id", "stu_id", F.col("cur_cla_id").alias("cla_id"), "cuc_start_no", F.lit(None).cast("int").alias("cuc_end_no"),
        F.lit(False).alias("bounded"),
    )
    gone = S.refund_session_span(reg_src, c).select(
        "city_id", "stu_id", F.col("rc_cla_id").alias("cla_id"), "cuc_start_no", "cuc_end_no", F.lit(True).alias("bounded")
    )
    spans = paid.unionByName(gone)
    # A class has few sessions, so the list of their ordinals is short.
    held = held_sessions(src, c.as_of).groupBy("city_id", "cla_id").agg(F.collect_list("cuc_no").alias("held"))
    within = lambda no: (no >= F.col("cuc_start_no")) & (~F.col("bounded") | (no <= F.col("cuc_end_no")))
    attended = spans.join(held, ["city_id", "cla_id"]).withColumn("attended", F.size(F.filter("held", within))).where("attended > 0")
    agg = attended.groupBy(*S.KS).agg(F.sum("attended").alias("sessions"))
    updates = BatchTable(spark, os.path.join(folder, "out"), STUDENT_STATS_SCHEMA, split_by="city_id")
    ensure_table(spark, target, T.StructType(STUDENT_STATS_SCHEMA.fields[1:] + STUDENT_STATS_SCHEMA.fields[:1]),
                 os.path.join(folder, "table"), ["city_id"])

    def upsert(branches: list[str]) -> None:
        rows = updates.latest(S.KS).where(F.col("city_id").isin(branches))
        overwrite_partitions(rows.select("stu_id", "sessions", "city_id"), target)

    _keep_updates(agg, updates, os.path.join(folder, "checkpoint"), upsert)
    return spark.table(target).select(
        "city_id", "stu_id",
        F.col("sessions").alias("stu_curriculum_amounts"),
        (F.col("sessions") * F.lit(c.student_handouts)).cast("bigint").alias("stu_handout_numbers"),
        rounded_product("sessions", c.hours_per_session).alias("stu_study_time_amounts"),
    )


# ---------------------------------------------------------------- late arrivals

def flag_late_registrations(
    spark: SparkSession, messages: DataFrame, folder: str, delay: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """Every registration message with ``late`` = it arrived more than ``delay`` after it was made.

    By then newer registrations have long been processed.  Lateness is judged by
    the message's own arrival time, so it does not depend on how the feed is cut
    into batches, and rows are flagged, never dropped.  Messages without a
    registration time are not late.
    """
    out = os.path.join(folder, "out")
    behind = F.col("reg_time") < F.col("arrive_time") - F.lit(delay)
    flagged = messages.withColumn("late", F.coalesce(behind, F.lit(False)))
    writer = flagged.writeStream.format("parquet").outputMode("append").option("path", out)
    run_until_caught_up(spark, writer, os.path.join(folder, "checkpoint"))
    return spark.read.schema(flagged.schema).parquet(out)


# ---------------------------------------------------------------- profile refresh

FEED_TABLES = ("students", "registrations", "refunds")


def _landing_schema() -> T.StructType:
    fields = [T.StructField("feed", T.StringType()), T.StructField("city_id", T.StringType())]
    for name in FEED_TABLES:
        for f in SOURCE_SCHEMAS[name].fields:
            if f.name != "city_id":
                fields.append(T.StructField(f"{name}__{f.name}", f.dataType))
    return T.StructType(fields)


LANDING_SCHEMA = _landing_schema()


def _to_landing(df: DataFrame, name: str) -> DataFrame:
    cols = [F.lit(name).alias("feed"), F.col("city_id")]
    for other in FEED_TABLES:
        for f in SOURCE_SCHEMAS[other].fields:
            if f.name == "city_id":
                continue
            out = f"{other}__{f.name}"
            cols.append(F.col(f.name).alias(out) if other == name else F.lit(None).cast(f.dataType).alias(out))
    return df.select(*cols)


def _from_landing(landed: DataFrame, name: str) -> DataFrame:
    rows = landed.filter(F.col("feed") == name)
    return rows.select(
        *[F.col("city_id") if f.name == "city_id" else F.col(f"{name}__{f.name}").alias(f.name)
          for f in SOURCE_SCHEMAS[name].fields]
    )


def profile_refresh(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    static: Sources,
    cfg: ReportConfig,
    folder: str,
    target: str,
) -> DataFrame:
    """Keep the published student profile current while its three feeds stream in.

    Each batch lands its rows exactly once, then rebuilds the profile of the
    branches present in the batch from everything landed so far and
    overwrites only those branches' partitions of the published table.  Ranks
    and effort are branch-wide, so a branch is always rebuilt whole.
    """
    landing = BatchTable(spark, os.path.join(folder, "landing"), LANDING_SCHEMA, split_by="city_id")
    P.ensure_student_target(spark, target, partitioned=True)
    ordered = [c for c in STUDENT_PROFILE_COLUMNS if c != "city_id"] + ["city_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing.write(batch, batch_id)
        landed = landing.rows().filter(F.col("batch_id") <= batch_id)
        changed = _branches(landed.filter(F.col("batch_id") == batch_id))
        if changed:
            # Listed by value, the branches prune the landed files and reach the scans of the other tables.
            src = P.restrict_to_branches(static.replace(**{n: _from_landing(landed, n) for n in FEED_TABLES}), changed)
            overwrite_partitions(S.student_profile(src, cfg).select(*ordered), target)

    union = None
    for name in FEED_TABLES:
        part = _to_landing(feeds[name], name)
        union = part if union is None else union.unionByName(part)
    run_until_caught_up(spark, union.writeStream.foreachBatch(handle), os.path.join(folder, "checkpoint"))
    spark.catalog.refreshTable(target)
    return spark.table(target).select(*STUDENT_PROFILE_COLUMNS)


# ---------------------------------------------------------------- entry points


# Each takes the ``folder`` of an earlier run to go on from where that run
# stopped; without one it starts afresh in a new folder.


def _job(spark: SparkSession, folder: str | None, name: str, run: Callable[[str], DataFrame]) -> DataFrame:
    work_dir(spark)
    return run(folder or job_folder(spark, name))


def _live_table(name: str, folder: str) -> str:
    """The table that a job keeps current, named by the job's folder so that a resumed job finds it."""
    return f"retrospect_published.{name}_live_" + re.sub(r"\W", "_", os.path.basename(os.path.normpath(folder)))


def stream_paid_enrolment_counts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    return _job(spark, folder, "paid_enrolment_counts",
                lambda f: paid_enrolment_counts(spark, stream_table(spark, source_dir, "registrations"), f))


def stream_withdrawal_daily(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    return _job(spark, folder, "withdrawal_daily",
                lambda f: withdrawal_daily(spark, stream_table(spark, source_dir, "refunds"), f))


def stream_branch_signups(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    return _job(spark, folder, "branch_signups",
                lambda f: branch_signups(spark, stream_table(spark, source_dir, "students"), f))


def stream_registration_dedup(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    return _job(spark, folder, "registration_dedup",
                lambda f: registration_dedup(spark, stream_table(spark, source_dir, "registrations"), f))


def stream_student_statistics(spark: SparkSession, source_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    cfg = ReportConfig() if as_of is None else ReportConfig(as_of=as_of)
    src = Sources.load(spark, source_dir)
    return _job(spark, folder, "student_statistics", lambda f: student_statistics_stream(
        spark, stream_table(spark, source_dir, "registrations"), stream_table(spark, source_dir, "refunds"), src, cfg, f,
        _live_table("student_statistics", f)))


def stream_late_registration_watermark(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    return _job(spark, folder, "late_registrations",
                lambda f: flag_late_registrations(spark, stream_table(spark, source_dir, "registration_feed"), f))


def stream_profile_refresh(spark: SparkSession, source_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    cfg = ReportConfig() if as_of is None else ReportConfig(as_of=as_of)
    static = Sources(**{n: read_table(spark, source_dir, n) for n in SOURCE_SCHEMAS})
    feeds = {n: stream_table(spark, source_dir, n) for n in FEED_TABLES}

    def run(folder: str) -> DataFrame:
        return profile_refresh(spark, feeds, static, cfg, folder, _live_table("student_profile", folder))

    return _job(spark, folder, "profile_refresh", run)
