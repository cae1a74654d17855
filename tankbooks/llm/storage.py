"""Where intermediate results go, and joins against tables of a checked size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.session import checkpoint_dir


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet and read again.

    For loops: a checkpoint keeps what the planner has inferred about the columns, which
    grows with every pass until planning takes longer than the work.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``df`` materialised, and marked for broadcast only if it has at most ``most_rows`` rows."""
    df = materialised(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def join_named(rows: DataFrame, named: DataFrame, key: str, most_rows: int = 500_000, most_keys: int = 2_000_000) -> DataFrame:
    """Inner join of wide ``rows`` with the few that ``named`` tells of, without a shuffle of all ``rows``.

    A table too large for a broadcast still sends hashes of its keys ahead, 8 bytes each,
    so that only rows with a partner are shuffled and sorted.  Beyond ``most_keys`` all are.
    """
    named = materialised(named)
    size = named.count()
    if size <= most_rows:
        return rows.join(F.broadcast(named), key)
    if size <= most_keys:
        hashes = named.select(F.xxhash64(key).alias("key_hash")).distinct()
        rows = rows.withColumn("key_hash", F.xxhash64(key)).join(F.broadcast(hashes), "key_hash", "left_semi").drop("key_hash")
    return rows.join(named, key)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the user sets by the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
