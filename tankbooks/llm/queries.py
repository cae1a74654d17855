"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder that holds ``documents.parquet`` or
``embeddings.parquet``, reads the whole table and returns one row per document,
or per result of a search.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.llm import anchors, covertree, jaccard, language, leaks, merkle, mixing, pieces, runindex, sharding


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def model_file() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    return language.identify(docs, model_file()).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    texts = merkle.with_next_text(_documents(spark, folder))
    edited = texts.withColumn("edited", merkle.with_tail_replaced(F.col("text"), F.col("next_text")))
    prints = edited.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(merkle.fingerprint(F.col(a)).alias(b) for a, b in [("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next_text", "next_fingerprint")]),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's target."""
    mixed = mixing.mix_sources(_documents(spark, folder).select("doc_id", "text", "source"))
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 16 shards, and its shard among 17."""
    return sharding.shard_documents(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    docs = _documents(spark, folder).select("doc_id", "text")
    encoded = pieces.encode(docs, model_file()).select("doc_id", "ids")
    return pieces.decode(encoded, model_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier."""
    marked = anchors.mark_repeats(_documents(spark, folder).select("doc_id", "text"))
    return marked.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    marked = runindex.mark_repeats(_documents(spark, folder).select("doc_id", "text"))
    return marked.select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), covertree.whole_numbers(F.col("embedding")).alias("vector"))
    found = covertree.top_k(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard.similar_groups(_documents(spark, folder))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words lie in them."""
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    marked = leaks.mark_leaks(_documents(spark, folder).select("doc_id", "text"), tests)
    return marked.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
