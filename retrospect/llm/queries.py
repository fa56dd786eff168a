"""Jobs over a folder of tables: each reads its tables whole and returns one row per input row.

Digest columns (hashes of texts and lists) stand for long values, so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retrospect.llm import contamination, encoding, hard_negatives, language, mixing, near_copies, near_vectors, substrings, tokens, toxicity, vector_codes, warc
from retrospect.sources.sinks import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier one has."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats ten words or more of."""
    docs, benchmark = (_table(spark, folder, t) for t in ("documents", "benchmark"))
    found = contamination.find_contamination(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language.is_held_out())
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model, keep=["doc_id", "held_out"])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and returns what reading them back gives."""
    paths = warc.write_pages(_table(spark, folder, "pages"), fresh_folder(spark, "archives"))
    read = warc.read_archives(paths, with_payload=False)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, folder, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return tokens.count_tokens(docs, keep=["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > 512)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of each document, named by its smallest id, which is the one to keep."""
    found = near_copies.group_near_copies(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    found = near_vectors.link_near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the probabilities ``low_quality`` and ``toxic``, learned from the labelled documents."""
    chain = toxicity.train(docs, labels, {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1})
    if chain is None:
        none = F.lit(0.0)
        return docs.select(*(docs.columns if keep is None else keep)).withColumns({"low_quality": none, "toxic": none})
    return toxicity.score(docs, chain, keep=keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document and whether a corpus should reject it."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ["doc_id"])
    return scores.withColumn("rejected", F.col("toxic") >= 0.5)


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """The four-byte code of each embedding and the error that it leaves, also summed over the embeddings of a label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    coded = coded.checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    encoded = encoding.encode_texts(_table(spark, folder, "documents"), encoding.read_encoder(), keep=["doc_id"], decoded_col="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has its label moved on by one, as if it were mislabelled."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
