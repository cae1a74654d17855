"""The trie of conversation prefixes, with totals rolled up by centroid decomposition.

Conversations that open with the same turns share a node for each of them.  A node's
subtree totals are found without walking the trie level by level, so neither a very long
conversation nor a node with very many children slows it down: each component of the
parent-edge forest is split at its centroid, the total below the centroid is added to the
nodes on the path from there to the component's top, and the parts are split in turn,
until each has a single node.  Components are halved each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.llm.storage import broadcast_if_small, materialised, shuffle_partitions, stored
from tankbooks.operators.ranking import number_within

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 1000  #: turns of a conversation whose prefixes are hashed in one go
AT_ONCE = 10_000  #: weight of a component that one task splits by itself
ROOT = "0" * 32
LINE = 100_000  #: conversation ids in one part of a list


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words``: the trie node that each turn leads to.

    A node is named by two 64-bit hashes of all turns up to it.  Turns are hashed with
    their place and combined by exclusive or, so a prefix is a running total, taken over
    stretches of bounded length and then over the stretches.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"own{seed}") for seed in (0, 1)]
    numbered = number_within(said, ["conv_id"], order, "depth").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), *hashes,
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    ).withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    names = ["own0", "own1"]
    earlier = numbered.groupBy("conv_id", "stretch").agg(*(F.bit_xor(name).alias(name) for name in names)).select(
        "conv_id", "stretch", *(F.coalesce(F.bit_xor(name).over(before), F.lit(0)).alias(f"before_{name}") for name in names)
    )
    joined = numbered.select("*", *(F.bit_xor(name).over(within).alias(f"upto_{name}") for name in names)).join(earlier, ["conv_id", "stretch"])
    here = [F.col(f"upto_{name}").bitwiseXOR(F.col(f"before_{name}")) for name in names]

    def name_of(parts: list[Column]) -> Column:
        return F.concat(*(F.lpad(F.hex(part), 16, "0") for part in parts))

    above = [part.bitwiseXOR(F.col(name)) for part, name in zip(here, names, strict=True)]
    return joined.select("conv_id", "depth", name_of(here).alias("node"), name_of(above).alias("parent"), "words")


def _labels(parent: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The top of each node's component, by pointer doubling; ``cut`` marks the tops."""
    top = np.where(cut, np.arange(len(parent)), parent)
    while (top[top] != top).any():
        top = top[top]
    return top


def roll_up(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each node's sum of ``values`` over its subtree, by centroid decomposition.

    ``parent`` holds places, -1 for none.  ``weight`` is a sum over the subtree of
    positive weights of the nodes.  Nodes that hold over half of their component's weight
    form the path from its top to its centroid.
    """
    weight, total, cut = weight.copy(), np.zeros_like(values), parent < 0
    top, alive = _labels(parent, cut), np.ones(len(parent), bool)
    while alive.any():
        path = np.flatnonzero(alive & (2 * weight > weight[top]))
        path = path[np.lexsort((depth[path], top[path]))]
        ends = np.append(top[path][1:] != top[path][:-1], True)
        centroid = np.full(len(parent), -1)
        centroid[top[path[ends]]] = path[ends]
        own = centroid[top]
        cut |= alive & (parent >= 0) & (parent == own)
        parts = _labels(parent, cut)
        below = np.flatnonzero(alive & ((parts != top) | (np.arange(len(parent)) == own)))
        held = np.zeros_like(values)
        np.add.at(held, own[below], values[below])
        total[path] += held[own[path]]
        weight[path] -= weight[own[path]] * ~ends
        alive[path[ends]] = False
        top = parts
    return total


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree.

    ``nodes`` has ``node, parent, depth, conv_id`` (of any conversation through the node),
    ``weight`` and the values.  Components over ``AT_ONCE`` are split by Spark, all of them
    in each pass; which part a node falls to is read from its conversation's prefixes.
    The rest are split in tasks that hold many of them.
    """
    fields = ["node", "parent", "depth", "conv_id", "weight", *values]
    rest = stored(nodes.select(*fields, *(F.lit(0).cast("long").alias(f"sum_{v}") for v in values), F.lit(ROOT).alias("top")))
    small, done = [], []
    while True:
        large = rest.where(F.col("node") == F.col("top")).where(F.col("weight") > AT_ONCE).select("top", F.col("weight").alias("whole"))
        large = broadcast_if_small(large)
        small.append(rest.join(large, "top", "left_anti"))
        if large.isEmpty():
            break
        inside = rest.join(large, "top")
        path = F.col("weight") * 2 > F.col("whole")
        last = inside.where(path).groupBy("top").agg(F.max_by(F.struct("node", "weight"), "depth").alias("centroid"))
        last = broadcast_if_small(last)
        # Conversations that pass through a child of a centroid: their deeper nodes belong to that child.
        children = prefixes.join(last, F.col("parent") == F.col("centroid.node")).select(
            F.col("conv_id").alias("through"), F.col("top").alias("of"), F.col("node").alias("part"), F.col("depth").alias("from")
        )
        children = broadcast_if_small(children, 200_000)
        match = (F.col("conv_id") == F.col("through")) & (F.col("top") == F.col("of")) & (F.col("depth") >= F.col("from"))
        parted = stored(inside.join(children, match, "left").drop("through", "of", "from").join(last, "top"))
        ends = F.col("node") == F.col("centroid.node")
        below = parted.where(ends | F.col("part").isNotNull()).groupBy("top").agg(*(F.sum(v).alias(f"held_{v}") for v in values))
        added = parted.join(broadcast_if_small(below), "top").withColumns(
            {f"sum_{v}": F.col(f"sum_{v}") + F.when(path, F.col(f"held_{v}")).otherwise(0) for v in values}
        )
        done.append(added.where(ends).select("node", *(F.col(f"sum_{v}").alias(v) for v in values)))
        weight = F.when(path, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight"))
        rest = stored(
            added.where(~ends).withColumns({"weight": weight, "top": F.coalesce("part", "top")}).select(rest.columns)
        )

    def split(table: pa.Table) -> pa.Table:
        place = pc.index_in(table.column("parent"), value_set=table.column("node").combine_chunks())
        parent = np.asarray(pc.fill_null(place, -1)).astype(np.int64)
        tops = np.asarray(pc.equal(table.column("node"), table.column("top")))
        own = np.column_stack([np.asarray(table.column(v)) for v in values])
        total = roll_up(np.where(tops, -1, parent), np.asarray(table.column("depth")), np.asarray(table.column("weight")), own)
        sums = {v: pa.array(total[:, i] + np.asarray(table.column(f"sum_{v}"))) for i, v in enumerate(values)}
        return pa.table({"node": table.column("node"), **sums})

    kind = "node string, " + ", ".join(f"{v} long" for v in values)
    left = small[0]
    for more in small[1:]:
        left = left.unionByName(more)
    left = materialised(left)
    groups = max(shuffle_partitions(nodes.sparkSession), -(-left.count() // AT_ONCE))
    out = left.groupBy(F.pmod(F.xxhash64("top"), F.lit(groups)).alias("group")).applyInArrow(split, kind)
    for finished in done:
        out = out.unionByName(finished)
    return out


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``.  Nodes have ``node`` (a name), ``conv_id``
    (the smallest of their conversations), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree) and
    ``saved_tokens`` (words of the subtree's turns that are stored once instead of for
    each conversation).  The second table has ``conv_id`` and ``node``.

    Turns are ordered by ``turn``, null first, then by role and text; repeated rows are
    turns of their own.  A null role or text is empty.  ``conversations`` (``conv_id``)
    may name some without turns, which end at the root.  Rows with a null ``conv_id`` take
    no part, other columns are ignored, and a table without conversations has no root.
    """
    prefixes = materialised(turn_prefixes(turns))
    known = prefixes.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select("conv_id"))
    lengths = known.distinct().join(prefixes.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left")
    lengths = materialised(lengths.select("conv_id", F.coalesce("length", F.lit(0)).alias("length")))
    start = lengths.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("words"), "length",
    )
    passed = prefixes.join(lengths, "conv_id").select(start.columns).union(start)
    merged = materialised(
        passed.groupBy("node").agg(
            F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        )
    )
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialised(
        merged.join(children, "node", "left").withColumns(
            {
                "n_children": F.coalesce("n_children", F.lit(0)),
                "n_leaves": F.col("n_children").isNull().cast("long"),
                "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
            }
        )
    )
    totals = subtree_totals(nodes, prefixes, ["n_leaves", "saved_tokens"])
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = broadcast_if_small(above.where(F.col("n_children") > STRETCH).drop("n_children"))
    usual = above.where(F.col("n_children") <= STRETCH).select("parent", F.col("parent_conv_id").alias("usual_conv_id"))
    named = nodes.drop("n_leaves", "saved_tokens").join(crowded, "parent", "left")
    found = named.where("parent_conv_id is null").join(usual, "parent", "left").withColumn("parent_conv_id", F.col("usual_conv_id"))
    named = named.where("parent_conv_id is not null").unionByName(found.drop("usual_conv_id"))
    trie = named.join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return trie, passed.where("depth = length").select("conv_id", "node")


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of the node's conversation ids, ascending and joined by commas.

    Ids are sorted and joined in parts by all tasks; a node's parts are then fed to the
    hash one after the other, so a list of any length needs no more memory than a part.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), LINE):
                part = batch.slice(at, LINE)
                runs = pc.run_end_encode(part.column("node"))
                ids = part.column("conv_id").cast(pa.string()).to_pylist()
                stops = runs.run_ends.to_pylist()
                starts = [0, *stops[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [runs.values, part.column("conv_id").take(pa.array(starts)), pa.array([",".join(ids[a:b]) for a, b in zip(starts, stops, strict=True)])],
                    ["node", "first", "ids"],
                )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            found = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name != node:
                    if node is not None:
                        found.append((node, total.hexdigest()))
                    node, total = name, hashlib.sha256(ids.encode())
                else:
                    total.update(b"," + ids.encode())
            yield _pairs(found)
        if node is not None:
            yield _pairs([(node, total.hexdigest())])

    def _pairs(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])

    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    parts = joined.select("node", "conv_id").mapInArrow(join_ids, "node string, first long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node string, ends_sha256 string")
