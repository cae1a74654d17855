"""Row numbers within a group that do not put a whole group in one task.

``row_number().over(Window.partitionBy(k).orderBy(...))`` sends every row of a
key to one task.  When one shop holds a third of a table, that task holds a
third of the table.  :func:`number_within` instead range-partitions on
``(keys, order)`` so a hot key spreads over many tasks, sorts each task's rows,
and numbers them from their position in the task plus the count of the key's
rows in earlier tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.session import checkpoint_dir


def number_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "rank",
    kind: str = "int",
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 … within each ``keys`` group in ``order`` (which must be total).

    Without ``keys`` the whole table is numbered.

    Steps: one range shuffle on ``(keys, order)``; a sort inside each task, so
    each key's rows in a task are one contiguous, ordered run; a row index from
    ``monotonically_increasing_id`` (consecutive within a task).  That numbered
    set is checkpointed to the session's checkpoint folder, so the per-task
    counts and the final numbering read the very same rows, even if a task is
    re-run after an executor loss.  The counts table has one row per (task,
    key) pair, at most tasks + keys rows; it is joined back without a hint, so
    the planner broadcasts it when it is small.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*[F.col(k) for k in keys], *order)
        .sortWithinPartitions(*[F.col(k) for k in keys], *order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    runs = ranged.groupBy("_task", *keys).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))
    ).drop("_size")
    return (
        ranged.join(offsets, ["_task", *keys])
        .withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast(kind))
        .drop("_task", "_idx", "_first", "_offset")
    )
