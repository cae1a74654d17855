"""Items sold: parsing the journal's item text, units per name and per SKU.

The till writes a ticket's goods as text, ``2x Recarga Botellón 20L, 1x Tapa``,
and every unit count in the books is read back from that text.  The parsing
rules are the till's own, quirks included: tokens are split on ', ', a token
holding 'Vuelto' or 'Cliente:' is skipped (so a change row loses its first
item and a pending row its last), and '(Cobro incl. Pendientes)' stays stuck to
the last name.  It all runs as ``posexplode`` plus string functions in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.text import contains_ci, strip_ws
from tankbooks.operators.journal import journal_range

ITEM_SEPARATOR = ", "
QTY_MARK = "x "
# Text of a token that is never counted as an item (case-sensitive, per token).
SKIP_TOKENS = ["Vuelto", "Cliente:"]
QTY_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def item_of_token(tok: Column) -> Column:
    """``qty, name, raw_name`` of one token of an item text; NULL where the till counts no item."""
    counted = tok.contains(QTY_MARK)
    for s in SKIP_TOKENS:
        counted = counted & ~tok.contains(s)
    left = F.substring_index(tok, QTY_MARK, 1)
    qty = F.when(left.rlike(QTY_TEXT), strip_ws(left)).try_cast("bigint")
    # raw_name cuts the token after trimming it whole, so a space after 'x ' survives.
    whole = strip_ws(tok)
    raw_name = F.when(F.instr(whole, QTY_MARK) > 0, F.substr(whole, F.instr(whole, QTY_MARK) + 2))
    name = strip_ws(F.substr(tok, F.instr(tok, QTY_MARK) + 2))
    item = F.struct(qty.alias("qty"), name.alias("name"), raw_name.alias("raw_name"))
    return F.when(counted & qty.isNotNull(), item)


def explode_items(live: DataFrame) -> DataFrame:
    """One row per counted item token of each live row: qty, trimmed name and raw name."""
    toks = live.filter(F.col("details").isNotNull()).select(
        "row_id",
        "store_id",
        "sale_date",
        F.posexplode(F.split(F.col("details"), ITEM_SEPARATOR, -1)).alias("pos", "tok"),
    )
    return (
        toks.filter(F.col("tok").contains(QTY_MARK))
        .withColumn("item", item_of_token(F.col("tok")))
        .filter(F.col("item").isNotNull())
        .select("row_id", F.col("pos").cast("int").alias("pos"), "store_id", "sale_date", "item.*")
    )


def row_units(details: F.Column | str = "details") -> F.Column:
    """Units a journal row's item text states, by the same token rules as :func:`explode_items`.

    Computed with higher-order functions on the row's own token array, so a
    per-day unit total needs no explode and no join back to the row.
    """
    d = F.col(details) if isinstance(details, str) else details
    toks = F.split(d, ITEM_SEPARATOR, -1)

    def counted(t):
        ok = t.contains(QTY_MARK)
        for s in SKIP_TOKENS:
            ok = ok & ~t.contains(s)
        return ok & F.substring_index(t, QTY_MARK, 1).rlike(QTY_TEXT)

    qtys = F.transform(
        F.filter(toks, counted), lambda t: strip_ws(F.substring_index(t, QTY_MARK, 1)).try_cast("bigint")
    )
    total = F.aggregate(qtys, F.lit(0).cast("bigint"), lambda acc, q: acc + F.coalesce(q, F.lit(0)))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def product_units(
    items: DataFrame,
    start: str | dt.date = "2024-01-01",
    end: str | dt.date = "2024-12-31",
) -> DataFrame:
    """Units per shop and parsed name over a date range, with no catalogue check."""
    return (
        journal_range(items, start, end)
        .groupBy("store_id", "name")
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )


def product_ranking(units: DataFrame) -> DataFrame:
    """Best sellers per shop: rank 1 has most units, ties by name in code-point order.

    The window runs after aggregation, over one row per shop and item name:
    its partitions hold a shop's distinct names (the catalogue plus the few
    variants the till's text produces), never its sales rows.
    """
    w = Window.partitionBy("store_id").orderBy(F.desc("units"), F.col("name").asc())
    return units.select("store_id", F.row_number().over(w).alias("rank"), "name", "units")


def match_items(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items whose raw name is exactly a catalogue name of the same shop, with that product's SKU.

    The catalogue side is small (it grows with the number of shops); the planner
    broadcasts it by its measured size and falls back to a shuffle join.
    """
    cat = catalog.select("store_id", F.col("name").alias("raw_name"), "sku")
    return items.join(cat, ["store_id", "raw_name"], "inner").select(
        "row_id", "pos", "store_id", F.col("raw_name").alias("name"), "sku", "qty"
    )


def match_units(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units per catalogue product: ``store_id, name, sku, qty``.

    Items are summed per shop and raw name first, so the catalogue meets one row per
    name, however often a best seller was sold.
    """
    sold = items.groupBy("store_id", F.col("raw_name").alias("name")).agg(F.sum("qty").alias("qty"))
    return sold.join(catalog.select("store_id", "name", "sku"), ["store_id", "name"])


def is_new_bottle(name: F.Column | str = "name") -> F.Column:
    """A new bottle: the name holds 'botellón' but not 'recarga' (case-folded, accents kept)."""
    return contains_ci(name, "botellón") & ~contains_ci(name, "recarga")


def component_usage(matched: DataFrame, caps: DataFrame) -> DataFrame:
    """Caps used by new bottles sold: one per bottle, credited to the shop's cap SKU."""
    bottles = (
        matched.filter(is_new_bottle("name"))
        .groupBy("store_id")
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )
    return bottles.join(caps.filter(F.col("sku").isNotNull()), "store_id", "inner").select(
        "store_id", "sku", "units"
    )


def sku_units(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """All-time units per catalogue SKU and shop, 0 for SKUs never sold."""
    skus = catalog.select("store_id", "sku").distinct()
    sold = matched.groupBy("store_id", "sku").agg(F.sum("qty").alias("sold"))
    return skus.join(sold, ["store_id", "sku"], "left").select(
        "store_id", "sku", F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("units")
    )


def sku_units_with_caps(units: DataFrame, usage: DataFrame) -> DataFrame:
    """:func:`sku_units` plus the caps used by new bottles on each shop's cap SKU row."""
    caps = usage.select("store_id", "sku", F.col("units").alias("caps"))
    return units.join(caps, ["store_id", "sku"], "left").select(
        "store_id",
        "sku",
        (F.col("units") + F.coalesce(F.col("caps"), F.lit(0))).cast("bigint").alias("units"),
    )


# Share of all units a name needs to be reported as a chain-wide best seller.
HEAVY_SHARE = 0.01


def approx_product_ranking(items: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Chain-wide best-selling names: every name holding at least ``share`` of all units.

    One pass over the items: the hash aggregate combines units map-side, so each
    task sends at most one partial count per distinct name, however skewed the
    shops are.  The total is a one-row aggregate over those per-name counts (not
    a second scan of the journal).  Counts are exact, so ``units_est`` is within
    any tolerance and names well under the share never appear.
    """
    per_name = items.groupBy("name").agg(F.sum("qty").alias("units"))
    total = per_name.agg(F.sum("units").alias("total"))
    return (
        per_name.crossJoin(total)
        .filter(F.col("units") >= F.col("total") * F.lit(share))
        .select("name", F.col("units").cast("double").alias("units_est"))
    )


# What a pending order and a partly collected one add to the item text.
CUSTOMER_TEXT = " (Cliente: "
PREPAID_TEXT = " (Cobro incl. Pendientes)"
# An item's start: its quantity at the beginning of the text or after a comma.
ITEM_START = r"(^|, )([0-9]{1,18}x )"


def item_count_audit(live: DataFrame) -> DataFrame:
    """Per shop and name, the units sold beside the units that the till counts.

    The till cuts the item text at every comma and skips some parts; here an item runs
    to the next quantity, so names may hold commas and change or customer texts lose
    no item.
    """
    text = F.substring_index(strip_ws("details"), CUSTOMER_TEXT, 1)
    text = F.when(text.endswith(PREPAID_TEXT), F.left(text, F.length(text) - len(PREPAID_TEXT))).otherwise(text)
    parts = F.split(F.regexp_replace(text, ITEM_START, "\u0001$2"), "\u0001")
    item = F.explode(F.slice(parts, 2, F.size(parts)))
    sold = live.filter(tags.is_transaction("details") & F.col("details").isNotNull()).select("store_id", item.alias("item"))
    sold = sold.select(
        "store_id",
        strip_ws(F.expr("substr(item, instr(item, 'x ') + 2)")).alias("name"),
        F.substring_index("item", "x ", 1).cast("bigint").alias("sold"),
        F.lit(0).cast("bigint").alias("till"),
    )
    till = explode_items(live).select("store_id", "name", F.lit(0).cast("bigint").alias("sold"), F.col("qty").alias("till"))
    return sold.unionByName(till).groupBy("store_id", "name").agg(
        F.sum("sold").alias("sold_units"), F.sum("till").alias("till_units")
    )
