"""The owner's dashboard: one row per shop with the headline figure of every screen.

The journal is read once.  :func:`sales_by_item` credits each row's amounts to the group of
its first item, so one aggregate holds the sums of all rows beside the units of all items,
and every figure is a sum over its few rows per shop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.clock import clock_hour
from tankbooks.operators import finance, items
from tankbooks.operators.catalog import with_rate
from tankbooks.operators.ledger import level_from_sums
from tankbooks.operators.purchases import sku_costs
from tankbooks.operators.traffic import HOURS

WEEK = dt.timedelta(7)


def _day(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def sales_by_item(journal: DataFrame, as_of: dt.date) -> DataFrame:
    """Sums of the whole journal per shop and item name, for the day, the week and all time.

    Amounts, litres and counts of a row stand beside its first item, or beside no name
    where its text holds none.  They mean something only summed over all names of a shop.
    """
    live, amount, date = tags.is_live("status"), F.col("amount"), F.col("sale_date")
    week = live & date.between(_day(as_of - WEEK), _day(as_of))
    today = live & (date == _day(as_of))
    foreign, divisa = tags.is_foreign("method"), tags.is_divisa("method")
    sums = {
        "litres_out": F.when(tags.tank_rule("status"), F.col("litres")),
        "usd": F.when(live & foreign, amount), "ves": F.when(live & ~foreign, amount),
        "day_usd": F.when(today & foreign, amount), "day_ves": F.when(today & ~foreign, amount),
        "week_usd": F.when(week & divisa, amount), "week_ves": F.when(week & ~divisa, amount),
        "n_live": live.cast("long"),
        "n_pending": (live & tags.is_pending_exact("status")).cast("long"),
        "n_day": (today & tags.is_transaction("details")).cast("long"),
    }
    rows = journal.select(
        "store_id", *(value.alias(name) for name, value in sums.items()),
        live.alias("live"), week.alias("week"), F.when(week, clock_hour("sale_time")).alias("hour"),
        F.posexplode_outer(F.split("details", items.ITEM_SEPARATOR, -1)).alias("pos", "token"),
    )
    first = F.coalesce("pos", F.lit(0)) == 0
    item = F.when(F.col("live"), items.item_of_token(F.col("token")))
    return rows.withColumn("item", item).groupBy("store_id", "item.name", "item.raw_name").agg(
        F.sum("item.qty").alias("qty"), F.sum(F.when(F.col("week"), F.col("item.qty"))).alias("week_qty"),
        *(F.sum(F.when(first, F.col(name))).alias(name) for name in sums),
        *(F.count_if(first & (F.col("hour") == hour)).alias(f"hour_{hour}") for hour in HOURS),
    )


def _shop_sums(sales: DataFrame, ledger: DataFrame, purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """All sums of the three journals, one row per shop that any of them names."""
    first, last = _day(as_of - WEEK), _day(as_of)
    paid, cost = F.col("entry_date").between(first, last), F.col("cost_ves")
    spent = ledger.groupBy("store_id").agg(
        F.sum("litres").alias("litres_in"),
        F.sum(F.when(~tags.is_deposit("concept"), cost)).alias("out_ves"),
        F.sum(F.when(paid & tags.is_water_cost("concept"), cost)).alias("week_water_ves"),
        F.sum(F.when(paid & tags.is_expense("concept"), cost)).alias("week_expense_ves"),
    )
    bought = purchases.groupBy("store_id").agg(
        F.sum("cost_usd").alias("supplies_usd"),
        F.sum(F.when(F.col("purchase_date").between(first, last), F.col("cost_usd"))).alias("week_supplies_usd"),
    )
    parts = sales.drop("name", "raw_name", "qty", "week_qty").unionByName(spent, True).unionByName(bought, True)
    return parts.groupBy("store_id").agg(*(F.sum(c).alias(c) for c in parts.columns if c != "store_id"))


def owner_dashboard(
    sales: DataFrame, ledger: DataFrame, purchases: DataFrame, catalog: DataFrame, rates: DataFrame, as_of: dt.date
) -> DataFrame:
    """Headline figures per shop from :func:`sales_by_item` and the other typed tables.

    The week is ``as_of`` and the seven days before.  A shop without a figure has 0, and no
    name or hour.
    """

    def dollars(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    def converted(name: str) -> Column:
        return dollars(name) / F.col("r")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    sums = with_rate(_shop_sums(sales, ledger, purchases, as_of), rates)
    levels = level_from_sums(sums).select("store_id", "level", "is_low")
    busiest = F.array_max(F.array(*(F.struct(F.col(f"hour_{h}").alias("n"), F.lit(-h).alias("hour")) for h in HOURS)))
    week_profit = (
        dollars("week_usd") + converted("week_ves") - converted("week_water_ves") - converted("week_expense_ves")
        - dollars("week_supplies_usd")
    )
    cash = dollars("usd") + converted("ves") - converted("out_ves") - dollars("supplies_usd")
    names = sales.where("week_qty is not null").groupBy("store_id", "name").agg((-F.sum("week_qty")).alias("fewest"))
    best = names.groupBy("store_id").agg(F.min(F.struct("fewest", "name"))["name"].alias("best_seller"))
    units = items.sku_units(items.match_units(sales.where("qty is not null"), catalog), catalog)
    stock = finance.stock_board(catalog, sku_costs(purchases), units, rates)
    out = stock.groupBy("store_id").agg(F.count_if(F.col("on_hand") <= 0).alias("products_out"))
    return (
        sums.join(levels, "store_id").join(best, "store_id", "left").join(out, "store_id", "left").select(
            "store_id", "level", "is_low", count("n_pending").alias("pending_orders"),
            (dollars("day_usd") + converted("day_ves")).alias("day_usd"), count("n_day").alias("day_transactions"),
            week_profit.alias("week_profit_usd"), "best_seller",
            F.when(F.col("n_live") > 0, cash).otherwise(0.0).alias("cash_usd"), count("products_out").alias("products_out"),
            F.when(busiest["n"] > 0, -busiest["hour"]).cast("int").alias("busiest_hour"),
        )
    )
