"""Prepares a text corpus for training: rejects toxic documents and near copies, cuts repeated passages and benchmark leaks, and mixes sources.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder
of Parquet tables.  Every stage is stored in the shared work folder before the next one reads it, so a lost executor
never costs more than the current stage.

Documents may have any further columns; they come back as they were.  Only a column ``copies`` is replaced:
documents that have been mixed before are mixed anew.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retrospect.llm.contamination import find_contamination
from retrospect.llm.mixing import mix_sources
from retrospect.llm.near_copies import group_near_copies
from retrospect.llm.queries import toxicity_scores
from retrospect.llm.substrings import remove_repeats
from retrospect.sources.sinks import fresh_folder

#: A number for each row between the first stage and the last, as ids may be missing or repeated.
ROW = "corpus row"
#: Columns that stages read; all others are put out of their way.
READ = ("doc_id", "text", "source", "n_chars", ROW)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def for_any_columns(stage: Stage) -> Stage:
    """The same stage for documents with further columns of any name."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        apart = {c: f"own column {i}" for i, c in enumerate(docs.columns) if c not in READ}
        return stage(spark, docs.withColumnsRenamed(apart), folder).withColumnsRenamed({v: k for k, v in apart.items()})

    return run


@for_any_columns
def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half, numbered by ``ROW``."""
    clean = toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet")).where("toxic < 0.5").select(*docs.columns)
    return clean.withColumn(ROW, F.monotonically_increasing_id())


@for_any_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; one without an id stays if no other has one.

    Repeated rows are near copies too, so one of them stays; texts without words are in no class and all stay.
    ``ROW`` becomes the order of documents: the id, or where it is missing or taken a number above 2**62.
    """
    classes = group_near_copies(docs, id_col=ROW).withColumnRenamed(ROW, "member")
    named = docs.select(F.col("doc_id").cast("long").alias("id"), F.col(ROW).alias("row")).join(classes, F.col("row") == F.col("member"))
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("first")
    kept = named.groupBy("class_id").agg(first).select("first.id", "first.row").checkpoint()
    owners = kept.where("id is not null").groupBy("id").agg(F.min("row").alias("owner")).select(F.col("id").alias("place"), "owner")
    placed = kept.join(owners, F.col("row") == F.col("owner"), "left").select(
        F.col("row").alias("kept row"), F.coalesce("place", F.col("row") + F.lit(1 << 62)).alias("kept place"))
    return docs.join(placed, F.col(ROW) == F.col("kept row")).withColumn(ROW, F.col("kept place")).select(*docs.columns)


@for_any_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 13 words or more that an earlier one has."""
    return remove_repeats(docs, id_col=ROW).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@for_any_columns
def reject_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item."""
    return find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit = 0").select(*docs.columns)


@for_any_columns
def take_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix of sources takes, with the number of ``copies`` of each."""
    taken = mix_sources(docs, id_col=ROW).where("copies > 0").select(F.col(ROW).alias("taken"), "copies")
    return docs.join(taken, F.col(ROW) == F.col("taken")).drop("taken", ROW)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``take_mixed`` without the counts of an earlier mix."""
    return take_mixed(spark, docs.drop("copies"), folder)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", reject_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    stored = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{i}")
        docs = spark.read.parquet(f"{stored}/{i}")
    return docs
