"""Mixing sources to target weights by repeating documents.

Tokens are summed per source, each source gets a target, and the ratio of the
two is the rate at which its documents repeat: ``floor(rate)`` copies each, and
one more with a probability equal to the fraction, drawn from a hash of the
document's id.  Reruns therefore agree, and no document moves between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.llm.storage import broadcast_if_small

SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target tokens per source, from rows of ``source, source_size``.

    The sources in order of their names, null last, take the weights in turn and
    share ``share`` times all tokens.  A target stops at ``most`` times its
    source's size, and what it leaves is shared by weight among the others: every
    target is ``min(cap, level * weight)``, with the level that uses up the total.
    One row per source goes through the ordering here, never a document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "place")
    turn = F.lit(list(map(float, weights)))
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(turn, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    levelled = ranked.withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    )
    fits = F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level"))
    level = F.coalesce(F.min(fits).over(everything)["level"], F.lit(float("inf")))
    return levelled.select(
        "source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Rows of ``docs`` as ``document`` (a struct), with the number of copies each gets.

    Columns: ``document, size, source_size, target, copies``.  ``docs`` needs
    ``doc_id``, ``text`` and ``source``; other columns, whatever their names, stay
    inside the struct.  A null source is a source of its own, a null or blank text
    has size 0, and the documents of a source without any word stay once.  Rows
    that share a ``doc_id`` share their draw.  An empty table gives an empty one.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = broadcast_if_small(source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("document.doc_id")), 11) * F.lit(2.0**-53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of :func:`mix_sources`, each as often as the mix takes it."""
    times = mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return times.select("document.*")
