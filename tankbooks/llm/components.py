"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.llm.storage import materialised

BUSY = 10_000  #: a node with more than this fraction of all links is joined apart


def _with_lowest(links: DataFrame, total: int) -> DataFrame:
    """``links`` with ``low``, the smallest ``b`` of their ``a``.

    A node with very many links would bring them all to one task, so the few nodes of
    that kind (at most BUSY, by their share of the links) are broadcast instead.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    most = max(total // BUSY, 1000)
    busy = lowest.where(F.col("n") > most).select("a", F.col("low").alias("busy_low"))
    marked = links.join(F.broadcast(busy), "a", "left")
    usual = marked.where("busy_low is null").select("a", "b").join(lowest.where(F.col("n") <= most).select("a", "low"), "a")
    return usual.union(marked.where("busy_low is not null").select("a", "b", "busy_low"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a, b``); a component's id is its smallest node.

    Larger neighbours and smaller neighbours are linked to the smallest one in turn,
    until only stars remain.
    """
    links = materialised(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, total = None, links.count()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _with_lowest(both, 2 * total).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        lowest = _with_lowest(links, total)
        moved = lowest.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialised(moved.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before, total = now, now[0]
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
