"""Hard-negative mining with a vertical scan over columns of vectors.

A block of vectors is kept by dimension.  An anchor reads the dimensions in which it is
largest first and adds up partial scores.  What the remaining dimensions can add at
least and at most follows from the smallest and largest value of each column, so rows
that can no longer reach any wanted range of scores leave the bitmap of candidates, and
the few that remain are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.llm.covertree import matrix
from tankbooks.llm.storage import materialised

STEP = 8  #: dimensions read between two looks at the candidates
BLOCK = 8192  #: vectors that meet in one group


def scan(
    columns: np.ndarray, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray, ranges: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each ``low, high`` of ``ranges``, ids and scores of the k best allowed rows scored within it.

    ``columns`` has a row for each dimension and a column for each vector.  Ties go to the smaller id.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * columns.min(axis=1), anchor * columns.max(axis=1)], axis=0)
    alive, total = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for at in range(0, len(order), STEP):
        read, rest = order[at : at + STEP], order[at + STEP :]
        total += anchor[read] @ (columns[read] if len(alive) == columns.shape[1] else columns[np.ix_(read, alive)])
        least, most = ends[:, rest].sum(axis=1)
        if len(rest) and most - least > np.ptp(total):
            continue  # the rest could still turn the order round
        candidate = np.zeros(len(alive), bool)
        for low, high in ranges:
            near = (total + most >= low) & (total + least <= high)
            sure = total[near & allowed[alive] & (total + least >= low) & (total + most <= high)]
            if len(sure) >= k:
                near &= total + most >= np.partition(sure, -k)[-k] + least
            candidate |= near
        kept = np.flatnonzero(candidate & allowed[alive])
        alive, total = alive[kept], total[kept]
        if not len(alive):
            break
    for low, high in ranges:
        inside = np.flatnonzero((total >= low) & (total <= high))
        inside = inside[np.lexsort((ids[alive[inside]], -total[inside]))[:k]]
        yield ids[alive[inside]], total[inside]


def _best(found: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], scan_block: Callable) -> DataFrame:
    """``scan_block`` for every block of anchors with every block of rows, as ``anchor_id, goal, id, score``."""

    def dealt(df: DataFrame, own: int, other: int) -> DataFrame:
        names = ["row_block", "anchor_block"] if own == 0 else ["anchor_block", "row_block"]
        return df.select(
            *(F.col(name).alias(name) for name in df.columns),  # new columns, so that a table can meet itself
            F.pmod(F.xxhash64("id"), F.lit(blocks[own])).alias(names[0]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1))).alias(names[1]),
        )

    def met(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.full(len(ids), own), np.full(len(ids), goal), ids, score) for own, goal, ids, score in _scan_tables(asked, held, scan_block)]
        parts = (np.concatenate(part) for part in zip(*found, strict=True)) if found else [[]] * 4
        return pa.table({name: pa.array(np.asarray(part, np.int64)) for name, part in zip(["anchor_id", "goal", "id", "score"], parts, strict=True)})

    keys = ["anchor_block", "row_block"]
    return (
        dealt(anchors, 1, 0).groupBy(*keys).cogroup(dealt(rows, 0, 1).groupBy(*keys))
        .applyInArrow(met, "anchor_id long, goal long, id long, score long")
    )


def _scan_tables(asked: pa.Table, held: pa.Table, scan_block: Callable) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    held = held.sort_by("label")
    (own, wanted), (ids, points) = matrix(asked), matrix(held)
    if not len(own) or not len(ids):
        return
    width = max(wanted.shape[1], points.shape[1])
    wanted, points = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (wanted, points))
    columns, labels = np.ascontiguousarray(points.T), np.asarray(held.column("label"))
    goals = asked.column("goals").to_pylist()
    for id_, anchor, label, goal in zip(own, wanted, asked.column("label").to_pylist(), goals, strict=True):
        same = slice(*np.searchsorted(labels, [label, label + 1]))
        for score, (found, scores) in scan_block(columns, anchor, ids, same, id_, goal):
            yield id_, score, found, scores


def mine_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``id`` (long), ``label`` (whole number) and ``vector`` (whole numbers
    as doubles, so scores are exact).  An anchor's positives are the ``positives`` rows of
    its label with the highest inner product, itself left out.  For each of them the
    ``negatives`` best rows of other labels are returned whose score is ``least`` to
    ``most`` percent of the positive's.  Ties go to the smaller id, and fewer rows are
    returned where there are no more; a positive scored below 0 has no such range.

    Rows with a null id, label or vector take no part; of rows that share an id the
    greatest counts; shorter vectors end in zeros; other columns are ignored.
    """

    def whole(df: DataFrame) -> DataFrame:
        known = df.select(F.col("id"), F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
        return known.where("id is not null and row.label is not null and row.vector is not null").groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")

    rows, anchors = materialised(whole(rows)), materialised(whole(anchors))
    blocks = max(1, -(-rows.count() // BLOCK)), max(1, -(-anchors.count() // BLOCK))

    def closest(columns, anchor, ids, same, own, _):
        if same.start < same.stop:
            everything = np.array([[-np.inf, np.inf]])
            yield 0, next(scan(columns[:, same], anchor, ids[same] != own, ids[same], everything, positives))

    def within(columns, anchor, ids, same, _, goal):
        other = np.ones(len(ids), bool)
        other[same] = False
        ranges = np.array([(-(-least * score // 100), most * score // 100) for score in goal])
        yield from zip(goal, scan(columns, anchor, other, ids, ranges, negatives), strict=True)

    none: Column = F.array().cast("array<long>").alias("goals")
    near = materialised(_best(_meet(rows, anchors.select("*", none), blocks, closest), ["anchor_id"], positives))
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("goals"))
    far = _best(_meet(rows, anchors.join(goals, "id"), blocks, within), ["anchor_id", "goal"], negatives)
    chosen = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
    return chosen.join(far, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("goal").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
