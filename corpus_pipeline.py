"""Prepares the documents of a folder for training, from raw text to tokens.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; all but the
last return the columns of ``documents``.  ``run`` writes every stage as Parquet to
the session's checkpoint folder and reads it again for the next one, so a lost
executor never reaches further back than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.llm import anchors, jaccard, language, mixing, pieces
from tankbooks.llm.queries import model_file
from tankbooks.llm.storage import broadcast_if_small
from tankbooks.session import checkpoint_dir


def _changed(docs: DataFrame, **changes: Column) -> list[Column]:
    """The columns of ``docs``, read from the struct ``document``, with some of them replaced."""
    return [changes.get(name, F.col("document")[name]).alias(name) for name in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language, and fill in missing labels.

    Null and blank texts and those without letters go; so do all where no document has a label.
    """
    read = ["doc_id", "text", "lang"]
    others = F.struct(F.lit(0).alias("no other"), *(name for name in docs.columns if name not in read)).alias("others")
    found = language.identify(docs.select(*read, others), model_file()).where(F.col("lang_pred") != language.UNKNOWN)
    known = {"doc_id": F.col("doc_id"), "text": F.col("text"), "lang": F.coalesce("lang", "lang_pred")}
    return found.select(*(known.get(name, F.col("others")[name]).alias(name) for name in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near-duplicates of each other, keep the one with the smallest id.

    Rows are told apart by id and text, as ids may be missing or shared.  Texts without words all stay.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = jaccard.similar_groups(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
    rows = groups.groupBy(F.col("doc_id").alias("row")).agg(
        F.bool_or(F.col("component_id") != F.col("doc_id")).alias("other"), F.count("*").alias("copies")
    )
    found = broadcast_if_small(rows.where("other or copies > 1"), 500_000)
    named = docs.select(F.struct("*").alias("document"), row.alias("row"))
    copied = named.join(found.where("not other"), "row", "left_semi").dropDuplicates(["row"])
    return named.join(found, "row", "left_anti").unionByName(copied).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of 20 words that occur earlier, and keep the lines and indentation of the rest.

    A document with nothing else goes; one without words stays as it is.
    """
    marked = anchors.mark_repeats(docs).where("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("rest")).otherwise(F.col("document.text"))
    return marked.select(*_changed(docs, text=text, n_chars=F.char_length(text).cast("long")))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that each source reaches its share.

    A null source is a source of its own; texts without words weigh nothing.
    """
    return mixing.repeated(mixing.mix_sources(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids; a null or empty text has none, and repeated rows stay."""
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), model_file()).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring deduplication", cut_repeated_passages),
    ("source mixing", mix_by_source),
    ("piece encoding", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{place}")
        docs = spark.read.parquet(f"{target}/{place}")
    return docs
