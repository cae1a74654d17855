"""The tank ledger: deliveries, expenses, deposits and calibrations, and the tank level.

Only the concept text tells the kinds apart.  The tank level is everything the
ledger brought in minus the litres the journal handed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.text import FX, MONEY, parse_decimal, parse_ymd_date
from tankbooks.operators.catalog import with_rate
from tankbooks.operators.ranking import number_within

# Tank level below which a shop must order water, in litres.
LOW_LEVEL = 200


def ingest_tank_ledger(raw: DataFrame) -> DataFrame:
    """Typed ledger: real dates or NULL, cost 0 when unreadable, litres and rate NULL."""
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        parse_ymd_date("entry_date").alias("entry_date"),
        "entry_time",
        parse_decimal("litres", MONEY).alias("litres"),
        F.coalesce(parse_decimal("cost_ves", MONEY), F.lit(0).cast(MONEY)).alias("cost_ves"),
        "concept",
        parse_decimal("rate", FX).alias("rate"),
    )


def tag_ledger(ledger: DataFrame) -> DataFrame:
    """Overlapping kind flags from the concept text."""
    return ledger.select(
        "row_id",
        "store_id",
        tags.is_expense("concept").alias("is_expense"),
        tags.is_deposit("concept").alias("is_deposit"),
        tags.is_water_cost("concept").alias("is_water_cost"),
        tags.is_delivery("concept").alias("is_delivery"),
    )


def latest_litre_cost(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Dollar cost of a litre from each shop's latest delivery (calibrations included).

    "Latest" is the greatest date, NULL dates first, then the greatest row_id.
    The pick is a ``max_by`` aggregate, which combines map-side: no sort and no
    per-shop window.
    """
    deliv = tags.is_delivery("concept")
    order = F.struct(F.col("entry_date").isNotNull(), F.col("entry_date"), F.col("row_id"))
    latest = ledger.groupBy("store_id").agg(
        F.max_by(
            F.when(deliv, F.struct("cost_ves", "rate", "litres")), F.when(deliv, order)
        ).alias("d")
    )
    with_r = with_rate(latest, rates)
    r = F.when(F.col("d.rate") > 0, F.col("d.rate").cast("double")).otherwise(F.col("r"))
    litres = F.col("d.litres")
    cost = F.when(
        litres.isNotNull() & (litres > 0),
        F.col("d.cost_ves").cast("double") / r / litres.cast("double"),
    ).otherwise(F.lit(0.0))
    return with_r.select("store_id", cost.alias("cost_per_litre_usd"))


def delivery_history(ledger: DataFrame) -> DataFrame:
    """Each shop's deliveries, calibrations included, rank 1 newest (NULL dates last)."""
    deliveries = ledger.filter(tags.is_delivery("concept")).select(
        "store_id", "row_id", "entry_date", "litres", "cost_ves", "concept"
    )
    ranked = number_within(
        deliveries,
        ["store_id"],
        [F.col("entry_date").desc_nulls_last(), F.col("row_id").desc()],
    )
    return ranked.select("store_id", "rank", "row_id", "entry_date", "litres", "cost_ves", "concept")


def tank_level(ledger: DataFrame, journal: DataFrame, low: float = LOW_LEVEL) -> DataFrame:
    """Book tank level per shop: ledger litres in, minus litres of rows whose water has left.

    Ledger litres in and dispensed journal litres out are stacked into one
    table of movements and summed per shop in a single aggregate (map-side
    partial sums, one shuffle), so every shop present in either table gets a
    row and no join is needed.
    """
    moves_in = ledger.select(
        "store_id",
        F.col("litres").alias("litres_in"),
        F.lit(None).cast(MONEY).alias("litres_out"),
    )
    moves_out = journal.select(
        "store_id",
        F.lit(None).cast(MONEY).alias("litres_in"),
        F.when(tags.tank_rule("status"), F.col("litres")).alias("litres_out"),
    )
    sums = moves_in.unionByName(moves_out).groupBy("store_id").agg(
        F.sum("litres_in").alias("litres_in"), F.sum("litres_out").alias("litres_out")
    )
    return level_from_sums(sums, low)


def level_from_sums(df: DataFrame, low: float = LOW_LEVEL) -> DataFrame:
    """Finish a per-shop table of ``litres_in`` and ``litres_out`` sums into the level report.

    ``is_low`` flags a level under ``low`` litres.
    """
    zero = F.lit(0).cast("decimal(28,4)")
    lin = F.coalesce(F.col("litres_in"), zero).cast("decimal(28,4)")
    lout = F.coalesce(F.col("litres_out"), zero).cast("decimal(28,4)")
    level = (lin - lout).cast("decimal(28,4)")
    return df.select(
        "store_id",
        lin.alias("litres_in"),
        lout.alias("litres_out"),
        level.alias("level"),
        (level < F.lit(low)).alias("is_low"),
    )


def tank_level_history(ledger: DataFrame, journal: DataFrame) -> DataFrame:
    """Book tank level per shop at the end of every day with a movement.

    Undated movements count from the start.  Movements are summed per shop and day
    first, so the running total's window holds one row per calendar day.
    """
    zero = F.lit(0).cast(MONEY)
    litres = F.coalesce(F.col("litres"), zero)
    moves = ledger.select("store_id", F.col("entry_date").alias("day"), litres.alias("litres_in"), zero.alias("litres_out")).unionByName(
        journal.filter(tags.tank_rule("status")).select(
            "store_id", F.col("sale_date").alias("day"), zero.alias("litres_in"), litres.alias("litres_out")
        )
    )
    days = moves.groupBy("store_id", "day").agg(F.sum("litres_in").alias("litres_in"), F.sum("litres_out").alias("litres_out"))
    so_far = Window.partitionBy("store_id").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    level = F.sum(F.col("litres_in") - F.col("litres_out")).over(so_far)
    return days.withColumn("level", level.cast("decimal(28,4)")).filter(F.col("day").isNotNull()).select(
        "store_id", "day", "litres_in", "litres_out", "level"
    )
