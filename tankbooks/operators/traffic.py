"""Customer traffic: journal rows per weekday and opening hour, the heat map and peak hours.

Counts are journal *rows*, so a ticket with change or a split payment counts
more than once, as the shop's traffic screen does.  The dense grids are built
with one aggregate per shop over a fixed set of cells (7 weekdays, 13 hours),
so no spine table or second pass over the journal is needed.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankbooks.functions.clock import (
    FIRST_HOUR,
    LAST_HOUR,
    WEEKDAYS,
    clock_hour,
    day_ts,
    hour_label,
    weekday_es,
)

HOURS = list(range(FIRST_HOUR, LAST_HOUR + 1))


def business_hours(live: DataFrame, first: int = FIRST_HOUR, last: int = LAST_HOUR) -> DataFrame:
    """Live rows with a readable date and time in opening hours, with hour and Spanish weekday.

    Opening hours run from ``first``:00 to ``last``:59 (09:00 to 21:59 by
    default).  The hour is read from the time text and filtered first; the
    timestamp is built once, for the rows that pass.
    """
    hour = clock_hour("sale_time")
    return (
        live.filter(F.col("sale_date").isNotNull() & hour.between(first, last))
        .select("row_id", "store_id", day_ts("sale_date", "sale_time").alias("ts"))
        .select("row_id", "store_id", "ts", F.hour("ts").alias("hour"), weekday_es("ts").alias("weekday"))
    )


def traffic_counts(hours: DataFrame) -> DataFrame:
    """Rows per shop, weekday and hour (only cells with rows)."""
    return hours.groupBy("store_id", "weekday", "hour").agg(F.count(F.lit(1)).alias("n"))


def traffic_heatmap(counts: DataFrame) -> DataFrame:
    """Dense weekday x hour grid per shop, Monday to Sunday and 9 to 21, gaps filled with 0.

    One ``pivot`` over the (small) per-cell counts, on a weekday-and-hour cell
    name with the 91 names given up front, gives every shop its whole grid in
    a single aggregate; ``inline`` turns it into seven rows.  There is no spine
    join and no second pass to list the shops.
    """
    names = [f"{w}_{h}" for w in WEEKDAYS for h in HOURS]
    cell = F.concat_ws("_", F.col("weekday"), F.col("hour").cast("string"))
    grid = counts.withColumn("cell", cell).groupBy("store_id").pivot("cell", names).agg(F.sum("n"))
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(w).alias("weekday"),
                    *[
                        F.coalesce(F.col(f"`{w}_{h}`"), F.lit(0)).cast("bigint").alias(f"h{h}")
                        for h in HOURS
                    ],
                )
                for w in WEEKDAYS
            ]
        )
    )
    return grid.select("store_id", rows)


def hourly_traffic(hours: DataFrame) -> DataFrame:
    """Rows per shop and opening hour, all thirteen hours present for each shop with traffic.

    A single aggregate counts each hour with ``count_if`` and ``inline`` emits
    the thirteen rows, so hours without rows get 0 without a spine join.
    """
    per_store = hours.groupBy("store_id").agg(
        *[F.count_if(F.col("hour") == h).alias(f"n{h}") for h in HOURS]
    )
    rows = F.inline(
        F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"n{h}").alias("n")) for h in HOURS])
    )
    return per_store.select("store_id", rows).select(
        "store_id", F.col("hour").cast("int").alias("hour"), F.col("n").cast("bigint").alias("n")
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Busiest and quietest hour per shop (ties to the earliest hour), with a 12-hour label."""
    picks = hourly.groupBy("store_id").agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("hour"), F.col("n"))).alias("busiest"),
        F.min(F.struct(F.col("n").alias("k"), F.col("hour"), F.col("n"))).alias("quietest"),
    )
    rows = F.inline(
        F.array(
            F.struct(F.lit("busiest").alias("kind"), F.col("busiest.hour").alias("hour"),
                     F.col("busiest.n").alias("n")),
            F.struct(F.lit("quietest").alias("kind"), F.col("quietest.hour").alias("hour"),
                     F.col("quietest.n").alias("n")),
        )
    )
    return picks.select("store_id", rows).select(
        "store_id", "kind", "hour", hour_label("hour").alias("label"), "n"
    )


def traffic_change(hours: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows per shop, weekday and hour from ``start`` to ``end`` beside the period before.

    The period before has as many days and ends the day before ``start``.  Daily means
    divide by how often the weekday occurs in the period; they are NULL if it does not.
    Each shop with traffic in either period gets the whole grid.
    """
    length = (end - start).days + 1
    day = F.to_date("ts")

    def occurrences(first: dt.date) -> Column:
        n = Counter((first + dt.timedelta(i)).weekday() for i in range(length))
        return F.array(*[F.lit(n[i] or None).cast("int") for i in range(7)])

    cells = (
        hours.filter(day.between(start - dt.timedelta(length), end))
        .groupBy("store_id", (F.weekday("ts") * 24 + F.col("hour")).alias("cell"))
        .agg(F.count_if(day >= start).alias("n"), F.count_if(day < start).alias("n_before"))
    )
    grids = cells.groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("cell", F.struct("n", "n_before")))).alias("counts"))
    spots = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(h).alias("hour")) for d in range(7) for h in HOURS])
    grid = grids.select("store_id", "counts", F.inline(spots))
    found = grid.withColumn("found", F.try_element_at("counts", F.col("day") * 24 + F.col("hour")))
    n, before = (F.coalesce(F.col(f"found.{c}"), F.lit(0)).cast("bigint") for c in ("n", "n_before"))
    return found.select(
        "store_id",
        F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.col("day") + 1).alias("weekday"),
        "hour",
        n.alias("n"),
        before.alias("n_before"),
        (n / F.get(occurrences(start), F.col("day"))).alias("per_day"),
        (before / F.get(occurrences(start - dt.timedelta(length)), F.col("day"))).alias("per_day_before"),
    )
