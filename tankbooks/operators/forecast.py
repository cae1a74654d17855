"""Tank run-out forecast: when each shop's tank will fall below the low mark.

The book level (ledger in, dispensed litres out) is projected forward at the
shop's recent daily draw.  The draw is the mean of dispensed litres per
calendar day over a trailing window ending at ``as_of`` (days without sales
count as zero), and deliveries over the same window are reported beside it,
so a planner can see both how fast water leaves and how often it arrives.
No future deliveries are assumed: the forecast answers "when must the next
tanker come".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.operators.journal import _as_date
from tankbooks.operators.ledger import LOW_LEVEL, tank_level

# Days of history behind the daily draw.
WINDOW_DAYS = 28


def tank_runout_forecast(
    journal: DataFrame,
    ledger: DataFrame,
    as_of: str | dt.date = "2024-12-31",
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Per shop: level at the end of ``as_of``, trailing daily draw and deliveries, days until
    the first day that ends below the mark, and that date.

    Undated rows count towards the level.  ``days_to_low`` is 0 when the level is already under the mark and NULL when
    the shop drew no water in the window (no run-out in sight).
    """
    end = _as_date(as_of)
    start = F.date_sub(end, window_days - 1)
    levels = tank_level(
        ledger.filter(F.col("entry_date").isNull() | (F.col("entry_date") <= F.lit(end))),
        journal.filter(F.col("sale_date").isNull() | (F.col("sale_date") <= F.lit(end))),
    )
    draw = (
        journal.filter(tags.tank_rule("status") & F.col("sale_date").between(start, end))
        .groupBy("store_id")
        .agg(F.sum("litres").alias("drawn"))
    )
    delivered = (
        ledger.filter(
            tags.is_delivery("concept")
            & (F.col("litres") > 0)
            & F.col("entry_date").between(start, end)
        )
        .groupBy("store_id")
        .agg(F.sum("litres").alias("delivered"), F.count(F.lit(1)).alias("deliveries"))
    )
    daily_draw = F.coalesce(F.col("drawn"), F.lit(0)).cast("double") / F.lit(window_days)
    above = F.col("level").cast("double") - F.lit(LOW_LEVEL)
    days = (
        F.when(above < 0, F.lit(0))
        .when(daily_draw > 0, F.floor(above / daily_draw) + 1)
        .cast("int")
    )
    return (
        levels.select("store_id", "level")
        .join(draw, "store_id", "left")
        .join(delivered, "store_id", "left")
        .select(
            "store_id",
            F.lit(end).alias("as_of"),
            "level",
            daily_draw.alias("daily_draw_litres"),
            (F.coalesce(F.col("delivered"), F.lit(0)).cast("double") / F.lit(window_days)).alias(
                "daily_delivered_litres"
            ),
            F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
            days.alias("days_to_low"),
            F.date_add(F.lit(end), days).alias("runout_date"),
        )
    )
