"""Exact top-k search by inner product with two cover trees.

A block of queries and a block of data are both indexed.  The search descends the
two trees together: the centres and covering radii of a pair of nodes bound every
score between them, and the pair is dropped once that bound is below the worst k-th
score of the query group.  Every query block meets every data block in a task of
its own, and the blocks' results are merged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
CHILDREN = 16


class Node(NamedTuple):
    rows: np.ndarray
    center: np.ndarray
    norm: float
    radius: float
    children: list[Node]


def build(points: np.ndarray, rows: np.ndarray, center: int) -> Node:
    """A cover tree over ``rows``.

    Centres are taken farthest first, so at each level they are at least the covering
    radius apart and every row is within that radius of its centre.
    """
    distance = np.linalg.norm(points[rows] - points[center], axis=1)
    node = Node(rows, points[center], float(np.linalg.norm(points[center])), float(distance.max()), [])
    if len(rows) > LEAF and node.radius > 0:
        centers, nearest = [center], np.zeros(len(rows), np.int64)
        while len(centers) < CHILDREN and distance.max() > 0:
            centers.append(int(rows[distance.argmax()]))
            other = np.linalg.norm(points[rows] - points[centers[-1]], axis=1)
            nearest[other < distance] = len(centers) - 1
            distance = np.minimum(distance, other)
        node.children.extend(build(points, rows[nearest == i], c) for i, c in enumerate(centers))
    return node


def _bounds(query: Node, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The highest and lowest score possible between a query group and each node."""
    middle = np.array([node.center for node in nodes]) @ query.center
    radius, norm = np.array([(node.radius, node.norm) for node in nodes]).T
    spread = radius * query.norm + query.radius * norm + radius * query.radius
    slack = 1e-9 * (1 + np.abs(middle) + spread)
    return middle + spread + slack, middle - spread - slack


def search(query: Node, nodes: list[Node], queries: np.ndarray, own: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
    """Yield ``query row, data rows, scores`` with the k best of every query; ties go to the smaller id."""
    while True:
        high, low = _bounds(query, nodes)
        size = np.array([len(node.rows) for node in nodes])
        sure = low[size > k]  # k rows besides the query itself score at least this
        near = high >= (sure.max() if len(sure) else -np.inf)
        nodes = [node for node, keep in zip(nodes, near, strict=True) if keep]
        if query.children:
            nodes = [below for node in nodes for below in node.children or [node]]
            for child in query.children:
                yield from search(child, nodes, queries, own, data, ids, k)
            return
        if not any(node.children for node in nodes):
            break
        nodes = [below for node in nodes for below in node.children or [node]]
    high, _ = _bounds(query, nodes)
    group = queries[query.rows]
    best = np.full((len(group), k), -np.inf)
    seen, scores = [], []
    for i in np.argsort(-high):
        if high[i] < best.min():
            break
        rows = nodes[i].rows
        score = group @ data[rows].T
        score[own[query.rows][:, None] == ids[rows]] = -np.inf
        seen.append(rows)
        scores.append(score)
        best = -np.partition(-np.concatenate([best, score], axis=1), k - 1, axis=1)[:, :k]
    rows, score = np.concatenate(seen), np.concatenate(scores, axis=1)
    for row, own_score, worst in zip(query.rows, score, best.min(axis=1), strict=True):
        kept = np.flatnonzero((own_score >= worst) & (own_score > -np.inf))
        kept = kept[np.lexsort((ids[rows[kept]], -own_score[kept]))[:k]]
        yield row, rows[kept], own_score[kept]


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; shorter vectors are filled up with zeros."""
    vectors = table.column("vector").combine_chunks()
    size = np.asarray(vectors.value_lengths())
    points = np.zeros((len(size), int(size.max(initial=0))))
    points[np.arange(points.shape[1]) < size[:, None]] = np.asarray(vectors.flatten())
    return np.asarray(table.column("id")), points


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 16_384) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for every query.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers as doubles, so
    scores are exact).  The result is ``query_id, rank, id, score`` with ranks from 1;
    ties go to the smaller id, a query never finds its own id, and a table of fewer rows
    gives fewer results.  Null vectors take no part; of rows that share an id the
    greatest vector counts; other columns are ignored.
    """

    def whole(df: DataFrame) -> DataFrame:
        return df.where("id is not null and vector is not null").groupBy("id").agg(F.max("vector").alias("vector"))

    def in_blocks(df: DataFrame, count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    data_blocks, query_blocks = (max(1, -(-df.count() // block)) for df in (vectors, queries))
    data = whole(vectors).select(
        "id", "vector", in_blocks(vectors, data_blocks).alias("data_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    asked = whole(queries).select(
        "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1))).alias("data_block"),
        in_blocks(queries, query_blocks).alias("query_block"),
    )

    def meet(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        (own, group), (ids, points) = matrix(query_rows), matrix(data_rows)
        width = max(group.shape[1], points.shape[1])
        group, points = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (group, points))
        found = []
        if len(own) and len(ids):
            roots = build(group, np.arange(len(own)), 0), build(points, np.arange(len(ids)), 0)
            found = [(np.full(len(rows), own[row]), ids[rows], score) for row, rows, score in search(roots[0], [roots[1]], group, own, points, ids, k)]
        query_id, id_, score = (np.concatenate(part) for part in zip(*found, strict=True)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "id": pa.array(id_, pa.int64()), "score": pa.array(np.asarray(score, np.int64))})

    keys = ["data_block", "query_block"]
    partial = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(meet, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    value = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, value)
