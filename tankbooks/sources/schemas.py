"""Schemas of the raw sheet exports (all text but the ids) and of the form tables."""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_IDS = [T.StructField("row_id", T.LongType()), T.StructField("store_id", T.LongType())]

RAW_JOURNAL = T.StructType(
    _IDS
    + _text(
        "sale_date", "sale_time", "seller", "details", "amount", "currency",
        "rate", "method", "reference", "litres", "status",
    )
)
RAW_TANK_LEDGER = T.StructType(
    _IDS + _text("entry_date", "entry_time", "litres", "cost_ves", "concept", "rate")
)
RAW_SUPPLY_PURCHASES = T.StructType(
    _IDS + _text("purchase_date", "purchase_time", "sku", "qty", "cost_ves", "rate")
)
RAW_CATALOG = T.StructType(
    _IDS + _text("name", "sku", "price_ves", "litres", "category", "image", "tracks_stock")
)
RAW_SHOP_SETTINGS = T.StructType(_IDS + _text("key", "value"))

RAW = {
    "journal": RAW_JOURNAL,
    "tank_ledger": RAW_TANK_LEDGER,
    "supply_purchases": RAW_SUPPLY_PURCHASES,
    "catalog": RAW_CATALOG,
    "shop_settings": RAW_SHOP_SETTINGS,
}

MONEY = T.DecimalType(18, 4)
FX = T.DecimalType(18, 6)

JOURNAL = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_time", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", FX),
        T.StructField("method", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("litres", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("seller", T.StringType()),
        T.StructField("is_mixed", T.BooleanType()),
        T.StructField("method1", T.StringType()),
        T.StructField("amount1", MONEY),
        T.StructField("ref1", T.StringType()),
        T.StructField("method2", T.StringType()),
        T.StructField("amount2", MONEY),
        T.StructField("ref2", T.StringType()),
        T.StructField("change_ves", MONEY),
        T.StructField("deferred", T.BooleanType()),
        T.StructField("customer", T.StringType()),
    ]
)

TICKET_LINES = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("pending_qty", T.LongType()),
    ]
)

FORM_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("litres", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("measured", MONEY),
    ]
)
