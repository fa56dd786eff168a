"""Data-quality audits and quarantines over the sources and the published profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retrospect.config import PAID, WITHDRAWN_AFTER_START
from retrospect.operators import bag_union
from retrospect.plans import students as S
from retrospect.sources import SOURCE_SCHEMAS, Sources

# Links between source tables: (name, source table, source id column,
# target table, target id column); every link also matches on city_id.
LINKS = [
    ("registrations.student", "registrations", "stu_id", "students", "stu_id"),
    ("registrations.class", "registrations", "cur_cla_id", "classes", "cla_id"),
    ("refunds.student", "refunds", "stu_id", "students", "stu_id"),
    ("refunds.class", "refunds", "rc_cla_id", "classes", "cla_id"),
    ("sessions.class", "sessions", "cla_id", "classes", "cla_id"),
    ("classes.teacher", "classes", "tea_id", "teachers", "tea_id"),
    ("classes.tutor", "classes", "tutor_id", "tutors", "tutor_id"),
    ("sessions.teacher", "sessions", "tea_id", "teachers", "tea_id"),
]


def dangling_reference_audit(src: Sources) -> DataFrame:
    """Per link: source rows with an id, and how many find no target row.

    Every table is read once.  A row gives its own id and those it refers to, all ids of one
    kind meet in one aggregation, and an id is missing if no row has it as its own.
    """
    own_ids = dict(sorted({(t_name, t_col) for *_, t_name, t_col in LINKS}))
    ids = []
    for name, rows in src.as_dict().items():
        given = [(t_name, s_col, link) for link, s_name, s_col, t_name, _ in LINKS if s_name == name]
        if name in own_ids:
            given.append((name, own_ids[name], None))
        entry = lambda kind, column, link: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("ref"), F.lit(link).cast("string").alias("link"))
        ids.append(rows.select("city_id", F.explode(F.array(*[entry(*g) for g in given])).alias("e")).select("city_id", "e.*"))
    links = [link for link, *_ in LINKS]
    counts = [F.count_if(F.col("link") == link).alias(f"n{i}") for i, link in enumerate(links)]
    met = bag_union(*ids).filter(F.col("ref").isNotNull()).groupBy("city_id", "kind", "ref").agg(F.count_if(F.col("link").isNull()).alias("own"), *counts)
    # A row without a branch matches nothing.
    lost = (F.col("own") == 0) | F.col("city_id").isNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sums = [F.struct(F.lit(link).alias("link"), total(f"n{i}").alias("checked"), total(F.when(lost, F.col(f"n{i}"))).alias("missing")) for i, link in enumerate(links)]
    return met.agg(F.array(*sums).alias("sums")).select(F.inline("sums"))


def duplicate_enrolment_audit(src: Sources) -> DataFrame:
    """(branch, student, class) with two or more paid or after-start-withdrawal rows."""
    reg_cols = [f.name for f in SOURCE_SCHEMAS["registrations"].fields]
    ref_cols = [f.name for f in SOURCE_SCHEMAS["refunds"].fields]
    reg = (
        src.registrations.filter(F.col("pay_flag") == PAID)
        .groupBy(*reg_cols).agg(F.count(F.lit(1)).alias("copies"))
        .select("city_id", "stu_id", F.col("cur_cla_id").alias("cla_id"),
                F.col("copies").alias("paid_rows"), F.lit(0).cast("bigint").alias("withdrawn_rows"),
                (F.col("copies") - 1).alias("exact_repeats"))
    )
    ref = (
        src.refunds.filter(F.col("ret_cla_type") == WITHDRAWN_AFTER_START)
        .groupBy(*ref_cols).agg(F.count(F.lit(1)).alias("copies"))
        .select("city_id", "stu_id", F.col("rc_cla_id").alias("cla_id"),
                F.lit(0).cast("bigint").alias("paid_rows"), F.col("copies").alias("withdrawn_rows"),
                (F.col("copies") - 1).alias("exact_repeats"))
    )
    agg = reg.unionByName(ref).groupBy("city_id", "stu_id", "cla_id").agg(
        F.sum("paid_rows").cast("bigint").alias("paid_rows"),
        F.sum("withdrawn_rows").cast("bigint").alias("withdrawn_rows"),
        F.sum("exact_repeats").cast("bigint").alias("exact_repeats"),
    )
    return agg.filter(F.col("paid_rows") + F.col("withdrawn_rows") >= 2)


def profile_id_collisions(profile: DataFrame) -> DataFrame:
    """Row ids shared by more than one (branch, student) pair."""
    return (
        profile.select("id", "city_id", "stu_id").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("pairs"))
        .filter(F.col("pairs") > 1)
    )


def first_teacher_unknown(profile: DataFrame, teachers: DataFrame) -> DataFrame:
    """Profiled students whose first teacher id is null or not in the teacher directory."""
    directory = teachers.select(
        "city_id", F.col("tea_id").alias("stu_first_class_teacher_id"), F.lit(True).alias("known")
    ).distinct()
    j = profile.select("city_id", "stu_id", "stu_first_class_teacher_id").join(
        directory, ["city_id", "stu_first_class_teacher_id"], "left"
    )
    reason = (
        F.when(F.col("stu_first_class_teacher_id").isNull(), F.lit("null_id"))
        .when(F.col("known").isNull(), F.lit("not_in_directory"))
    )
    return j.select("city_id", "stu_id", "stu_first_class_teacher_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def unknown_start_first_class(src: Sources, cfg=None) -> DataFrame:
    """Students with attended sessions of unknown start time, which then sort first."""
    act = S.student_activity(src, cfg)
    return act.filter(F.col("untimed") > 0).select(
        "city_id", "stu_id", F.col("timed_first"), F.col("untimed").cast("bigint").alias("untimed")
    )


def city_name_variants(src: Sources) -> DataFrame:
    """(branch, branch name) pairs of branches whose student rows carry several names."""
    pairs = src.students.groupBy("city_id", "city_name").agg(F.count(F.lit(1)).alias("rows"))
    names = Window.partitionBy("city_id")
    return (
        pairs.withColumn("names", F.count(F.lit(1)).over(names))
        .filter(F.col("names") >= 2)
        .select("city_id", "city_name", "rows")
    )


def source_column_profile(src: Sources) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every source column.

    All tables are unpivoted into one bag of (table, column, value-as-text)
    cells and aggregated once; the distinct count runs as a two-level
    aggregation keyed by (table, column, value), so no column's values gather
    in one task.  Casting to text is one-to-one for the source types, so
    distinct counts are kept.  Columns of empty tables still get a row.
    """
    cells = None
    for name, df in src.as_dict().items():
        part = df.select(
            F.explode(F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(c).cast("string").alias("value"))
                for c in df.columns
            ])).alias("cell")
        ).select("cell.table_name", "cell.column_name", "cell.value")
        cells = part if cells is None else cells.unionByName(part)
    per_col = cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.countDistinct("value").alias("distinct_values"),
    )
    spark = src.students.sparkSession
    every = spark.createDataFrame(
        [(name, c) for name, df in src.as_dict().items() for c in df.columns], "table_name string, column_name string"
    )
    return every.join(per_col, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def registration_quarantine(src: Sources) -> DataFrame:
    """Registrations whose bought count cannot describe a span of their class, with the reason."""
    cls = src.classes.select("city_id", F.col("cla_id").alias("cur_cla_id"), "total_cuc_cnt", F.lit(True).alias("known"))
    j = src.registrations.join(cls, ["city_id", "cur_cla_id"], "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("no_class"))
        .when(F.col("reg_cuc_cnt").isNull() | F.col("total_cuc_cnt").isNull(), F.lit("no_count"))
        .when(F.col("reg_cuc_cnt") <= 0, F.lit("non_positive"))
        .when(F.col("reg_cuc_cnt") > F.col("total_cuc_cnt"), F.lit("over_total"))
    )
    cols = [f.name for f in SOURCE_SCHEMAS["registrations"].fields]
    return j.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())


def refund_quarantine(src: Sources) -> DataFrame:
    """Withdrawals with an unknown type, impossible counts or no time, with the reason."""
    reason = (
        F.when(F.col("ret_cla_type").isNull() | ~F.col("ret_cla_type").isin("1", "2"), F.lit("bad_type"))
        .when(F.col("reg_cuc_cnt").isNull() | F.col("ret_cuc_cnt").isNull(), F.lit("no_count"))
        .when((F.col("reg_cuc_cnt") <= 0) | (F.col("ret_cuc_cnt") <= 0), F.lit("non_positive"))
        .when(F.col("ret_cuc_cnt") > F.col("reg_cuc_cnt"), F.lit("refund_over_bought"))
        .when(F.col("refund_time").isNull(), F.lit("no_time"))
    )
    cols = [f.name for f in SOURCE_SCHEMAS["refunds"].fields]
    return src.refunds.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())
