"""Operators and expressions against brute-force or hand-computed results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retrospect.functions import clean_name, percent_text, rounded_product, shortest_decimal_text
from retrospect.operators import asc, desc, rank_by_window, rank_within
from tests.oracle import bag


def test_rank_within_equals_window_on_hot_group_with_ties(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One group carries most rows; scores repeat heavily; ids are text.
        g = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((g, rng.randint(0, 12), f"{rng.randint(0, 99999):05d}-{i}"))
    df = spark.createDataFrame(rows, "g string, score int, id string")
    order = [desc("score"), asc("id")]
    fast = rank_within(df, ["g"], order, "r")
    plain = rank_by_window(df, ["g"], order, "r")
    assert bag(fast.collect()) == bag(plain.collect())


def test_ranks_of_a_hot_group_with_one_score_and_one_prefix(spark):
    # Neither the score nor the start of the id tells these rows apart.
    n = 40_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("g"), F.lit(3).alias("score"),
        F.concat(F.lit("2017-same-prefix-"), F.lpad(F.xxhash64("id").cast("string"), 24, "0")).alias("id"))
    ranked = rank_within(df, ["g"], [desc("score"), asc("id")], "r")
    assert bag(ranked.collect()) == bag(rank_by_window(df, ["g"], [desc("score"), asc("id")], "r").collect())
    keys = [F.col("g"), F.col("score").desc(), F.col("id")]
    shares = sorted(r[1] for r in df.repartitionByRange(8, *keys).groupBy(F.spark_partition_id()).count().collect())
    assert shares[-1] < 2 * shares[len(shares) // 2]
    assert "SinglePartition" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_ranks_of_few_rows_and_of_none(spark):
    df = spark.createDataFrame([(None, 1), ("a", None), (None, None), ("a", 2)], "g string, x int")
    assert bag(rank_within(df, ["g"], [asc("x")], "r").collect()) == bag([(None, None, 1), (None, 1, 2), ("a", None, 1), ("a", 2, 2)])
    assert rank_within(df.limit(0), ["g"], [asc("x")], "r").count() == 0


def test_percent_text_formats(spark):
    df = spark.createDataFrame(
        [(1, 3), (2, 3), (1, 2), (2, 2), (3, 1), (100001, 1), (1, 800)], "r int, p int"
    ).select(percent_text("r", "p").alias("t"))
    assert [r["t"] for r in df.collect()] == [
        "66.67%", "33.33%", "50.0%", "0.0%", "-200.0%", "-10000000.0%", "99.88%",
    ]


def test_shortest_decimal_text_large_values(spark):
    df = spark.createDataFrame([(12345678.5,), (-98765432.25,), (7.5,)], "x double")
    assert [r[0] for r in df.select(shortest_decimal_text("x")).collect()] == ["12345678.5", "-98765432.25", "7.5"]


def test_clean_name_keeps_full_width_digits_and_inner_text(spark):
    # Made-up names with typed digits, commas and both widths of brackets.
    df = spark.createDataFrame(
        [("Ann2(A)",), ("Bo（3）",), ("李,雷１２",), (None,), ("  Eve  ",)], "n string"
    ).select(clean_name("n").alias("c"))
    assert [r["c"] for r in df.collect()] == ["AnnA", "Bo", "李雷１２", None, "  Eve  "]


def test_rounded_product_half_up(spark):
    df = spark.createDataFrame([(3,), (1,), (7,)], "n int").select(rounded_product("n", 2.6).alias("h"))
    assert [r["h"] for r in df.collect()] == [7.8, 2.6, 18.2]
