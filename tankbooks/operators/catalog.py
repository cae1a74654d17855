"""Catalogue and settings: products per shop, the current exchange rate, the cap SKU.

Products are keyed by name within a shop.  A name listed again further down
the sheet takes the later listing's values but keeps its first position, which
orders the sales screen.  A shop's catalogue is a product sheet: it grows
with the number of shops, not with sales, so a per-shop window over one row
per product name stays small in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.functions.text import MONEY, contains_ci, parse_decimal_comma, strip_ws

# Flag texts that mean "tracks stock", compared after trim and upper-case.
STOCK_FLAGS = ["SI", "SÍ", "YES", "TRUE"]
# Rate used by a shop whose settings hold no readable rate (bolivares per dollar).
DEFAULT_RATE = 60.0
# Floor applied to any configured rate.
MIN_RATE = 1.0
# Settings key holding the current rate, and the category shown for products without one.
RATE_KEY = "TASA_DIA"
OTHER_CATEGORY = "💧 Otros"


def ingest_catalog(raw: DataFrame) -> DataFrame:
    """One row per shop and product name: last listing's values, first listing's position.

    ``position`` is the 1-based rank of the name's first ``row_id`` within its shop.
    """
    named = raw.withColumn("name", strip_ws("name")).filter(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    sku = strip_ws("sku")
    parsed = named.select(
        "store_id",
        "name",
        "row_id",
        F.when(F.coalesce(sku, F.lit("")) == "", F.col("name")).otherwise(sku).alias("sku"),
        parse_decimal_comma("price_ves", MONEY).alias("price_ves"),
        parse_decimal_comma("litres", MONEY).alias("litres"),
        F.coalesce(strip_ws("category"), F.lit("")).alias("category"),
        F.col("image"),
        F.coalesce(F.upper(strip_ws("tracks_stock")).isin(*STOCK_FLAGS), F.lit(False)).alias(
            "tracks_stock"
        ),
    )
    values = ["sku", "price_ves", "litres", "category", "image", "tracks_stock"]
    per_name = parsed.groupBy("store_id", "name").agg(
        F.max_by(F.struct(*values), F.col("row_id")).alias("v"),
        F.min("row_id").alias("first_row"),
    )
    w = Window.partitionBy("store_id").orderBy("first_row")
    return per_name.select(
        "store_id",
        "name",
        *[F.col(f"v.{c}").alias(c) for c in values],
        F.row_number().over(w).cast("bigint").alias("position"),
    )


def current_rate(settings: DataFrame) -> DataFrame:
    """Each shop's rate: the last readable 'TASA_DIA' value, 60 when none, at least 1."""
    value = F.regexp_replace(strip_ws("value"), ",", ".")
    parsed = F.when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), value).try_cast("double")
    candidate = (strip_ws("key") == F.lit(RATE_KEY)) & parsed.isNotNull()
    latest = F.max_by(F.when(candidate, parsed), F.when(candidate, F.col("row_id")))
    return settings.groupBy("store_id").agg(
        F.greatest(F.coalesce(latest, F.lit(DEFAULT_RATE)), F.lit(MIN_RATE)).alias("rate")
    )


def with_rate(df: DataFrame, rates: DataFrame, name: str = "r") -> DataFrame:
    """Attach each row's shop rate as column ``name`` (60 for a shop without settings).

    ``rates`` has one row per shop.  It is joined without a broadcast hint: the
    planner broadcasts it when its measured size is under the broadcast
    threshold (and AQE re-plans from runtime sizes), and falls back to a
    sort-merge join otherwise.  Callers join it after aggregating, so it
    usually meets another per-shop table rather than raw rows.
    """
    r = rates.select("store_id", F.col("rate").alias(name))
    return df.join(r, "store_id", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(DEFAULT_RATE))
    )


def cap_sku(catalog: DataFrame) -> DataFrame:
    """SKU of the last product (by position) whose name contains 'tapa', or NULL."""
    is_cap = contains_ci("name", "tapa")
    return catalog.groupBy("store_id").agg(
        F.max_by(F.when(is_cap, F.col("sku")), F.when(is_cap, F.col("position"))).alias("sku")
    )


def stocked_skus(catalog: DataFrame) -> DataFrame:
    """Stock-tracked SKUs per shop, each with the name of its last product by position."""
    return (
        catalog.filter(F.col("tracks_stock"))
        .groupBy("store_id", "sku")
        .agg(F.max_by("name", "position").alias("name"))
    )


def catalog_by_category(catalog: DataFrame) -> DataFrame:
    """Names per category in catalogue order; a blank category is '💧 Otros'."""
    cat = F.when(F.coalesce(strip_ws("category"), F.lit("")) == "", F.lit(OTHER_CATEGORY)).otherwise(
        F.col("category")
    )
    return (
        catalog.withColumn("category", cat)
        .groupBy("store_id", "category")
        .agg(
            F.array_sort(F.collect_list(F.struct("position", "name"))).alias("items"),
            F.min("position").alias("first_position"),
        )
        .select(
            "store_id",
            "category",
            F.transform("items", lambda x: x["name"]).alias("names"),
            "first_position",
        )
    )
