"""Supply purchases of stocked goods (bottles, caps, ice) and their average cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions.text import FX, MONEY, parse_decimal, parse_int, parse_ymd_date, strip_ws
from tankbooks.operators.catalog import with_rate


def ingest_supply_purchases(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Typed purchases with each purchase's dollar cost at its own rate.

    The rate falls back to the shop's current rate when blank, and a rate of 0
    is read as 1.  The shop rates are joined by size-checked planning (see
    :func:`with_rate`); they have one row per shop.
    """
    parsed = raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        parse_ymd_date("purchase_date").alias("purchase_date"),
        strip_ws("sku").alias("sku"),
        parse_int("qty").alias("qty"),
        F.coalesce(parse_decimal("cost_ves", MONEY), F.lit(0).cast(MONEY)).alias("cost_ves"),
        parse_decimal("rate", FX).alias("rate"),
    )
    return with_dollar_cost(parsed, rates)


def with_dollar_cost(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """``purchases`` with ``cost_usd``: the cost at the purchase's own rate, else at the shop's current one."""
    r = (
        F.when(F.col("rate").isNull(), F.col("r"))
        .when(F.col("rate") == 0, F.lit(1.0))
        .otherwise(F.col("rate").cast("double"))
    )
    return with_rate(purchases, rates).select(
        "row_id", "store_id", "purchase_date", "sku", "qty", "cost_ves", "rate",
        (F.col("cost_ves").cast("double") / r).alias("cost_usd"),
    )


def sku_costs(purchases: DataFrame) -> DataFrame:
    """All-time weighted average dollar cost per shop and SKU (0 unless units were bought)."""
    agg = purchases.groupBy("store_id", "sku").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
    )
    return agg.select(
        "store_id",
        "sku",
        "qty",
        "cost_usd",
        F.when(F.col("qty") > 0, F.col("cost_usd") / F.col("qty")).otherwise(F.lit(0.0)).alias(
            "unit_cost_usd"
        ),
    )
