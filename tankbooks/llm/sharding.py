"""Sharding by a hierarchical weighted hash tree.

A key descends region, rack and shard.  At each level every child draws
``-ln(u) / weight`` from a hash of the key and the child, and the smallest draw
wins, so children receive keys in proportion to their weights.  Changing a
weight changes only that child's draws: keys move between it and its siblings,
and the rest of the tree keeps what it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: weights[region][rack][shard]
Tree = list[list[list[float]]]


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """A tree of equal shards, filled rack by rack; shards are numbered in that order."""
    racks = [[1.0] * min(per_rack, shards - i) for i in range(0, shards, per_rack)]
    return [racks[i : i + racks_per_region] for i in range(0, len(racks), racks_per_region)]


def _winner(weights: Column, key: Column, *path: Column | int) -> Column:
    def draw(weight: Column, child: Column) -> Column:
        hashed = F.xxhash64(*(F.lit(p) for p in path), child, key)
        uniform = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / weight).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(weights, draw))["child"]


def _nested(values: list) -> Column:
    return F.array(*map(_nested, values)) if isinstance(values[0], list) else F.lit(values)


def with_shard(df: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """``df`` with the shard of each ``key`` as the int column ``name``.

    All rows of a key share a shard; null is a key like any other.
    """
    regions = [float(sum(map(sum, racks))) for racks in tree]
    racks = [[float(sum(shards)) for shards in racks] for racks in tree]
    first, count = [], 0
    for region in tree:
        first.append([count + sum(map(len, region[:i])) for i in range(len(region))])
        count += sum(map(len, region))
    region, rack = f"{name}_region", f"{name}_rack"
    return (
        df.withColumn(region, _winner(F.lit(regions), F.col(key), 1))
        .withColumn(rack, _winner(_nested(racks)[F.col(region)], F.col(key), 2, F.col(region)))
        .withColumn(
            name,
            _nested(first)[F.col(region)][F.col(rack)]
            + _winner(_nested(tree)[F.col(region)][F.col(rack)], F.col(key), 3, F.col(region), F.col(rack)),
        )
        .withColumn(name, F.col(name).cast("int"))
        .drop(region, rack)
    )


def with_slot(df: DataFrame, shard: str, key: str, name: str, blocks: int = 1024) -> DataFrame:
    """``df`` with a gapless number from 0 within each shard.

    A shard is too large to number in one task.  Its rows are split into
    ``blocks`` by a hash, numbered within their block, and moved up by the rows of
    the blocks before.
    """
    block = F.pmod(F.xxhash64(F.lit(4), F.col(key)), F.lit(blocks)).alias("block")
    split = df.select(F.struct("*").alias("row"), F.col(shard).alias("in_shard"), block)
    before = Window.partitionBy("in_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy("in_shard", "block")
        .agg(F.count("*").alias("rows"))
        .select("in_shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    numbered = split.withColumn(
        "place", F.row_number().over(Window.partitionBy("in_shard", "block").orderBy(F.col("row")[key]))
    )
    return numbered.join(starts, ["in_shard", "block"]).select("row.*", (F.col("start") + F.col("place") - 1).alias(name))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more.

    Columns: ``doc_id, size, text_crc32, shard, slot, grown_shard``.  Size is the
    text's UTF-8 bytes plus 1; a null text counts as an empty one.  With the racks
    and regions of :func:`even_tree` full, a further shard opens a region of its
    own, so that the documents that move all go to it.  Columns of ``docs`` other
    than ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = with_shard(with_shard(rows, "doc_id", even_tree(shards), "shard"), "doc_id", even_tree(shards + 1), "grown_shard")
    return with_slot(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
