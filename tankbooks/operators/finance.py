"""Money reports: profit and loss, cash position, price per litre, cash reconciliation, stock and pricing.

Each journal is reduced to one row per shop (or shop and month) with
conditional sums before anything is joined; bolivar sums are divided by the
shop's current rate once, on that small result.  Sales and ledger totals use
the *current* rate, so history is restated when the rate moves; purchases keep
the rate they were paid at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.text import contains_ci
from tankbooks.operators.catalog import with_rate
from tankbooks.operators.items import is_new_bottle
from tankbooks.operators.journal import _as_date

DEC = "decimal(28,4)"


def _zero() -> F.Column:
    return F.lit(0).cast(DEC)


def _dsum(cond: F.Column | None, value: str) -> F.Column:
    v = F.col(value) if cond is None else F.when(cond, F.col(value))
    return F.coalesce(F.sum(v), _zero()).cast(DEC)


def _as_double(c: str) -> F.Column:
    return F.coalesce(F.col(c), _zero()).cast("double")


def _pnl_parts(
    live: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    by,
    date_cols: tuple[str, str, str],
) -> DataFrame:
    """Union of per-group partial sums from the three journals (NULL where a journal has no part).

    ``by`` maps a journal's date column to its grouping columns.
    """
    jd, ld, pd_ = date_cols
    divisa = tags.is_divisa("method")
    sales = live.groupBy(*by(jd)).agg(
        _dsum(divisa, "amount").alias("usd_side"),
        _dsum(~divisa, "amount").alias("ves_side"),
    )
    costs = ledger.groupBy(*by(ld)).agg(
        _dsum(tags.is_water_cost("concept"), "cost_ves").alias("water_ves"),
        _dsum(tags.is_expense("concept"), "cost_ves").alias("expense_ves"),
    )
    supplies = purchases.groupBy(*by(pd_)).agg(F.sum("cost_usd").alias("supplies_usd"))
    return sales.unionByName(costs, allowMissingColumns=True).unionByName(
        supplies, allowMissingColumns=True
    )


def _finish_pnl(parts: DataFrame, rates: DataFrame, keys: list[str]) -> DataFrame:
    per = parts.groupBy(*keys).agg(
        F.sum("usd_side").alias("usd_side"),
        F.sum("ves_side").alias("ves_side"),
        F.sum("water_ves").alias("water_ves"),
        F.sum("expense_ves").alias("expense_ves"),
        F.sum("supplies_usd").alias("supplies_usd"),
    )
    d = _as_double
    revenue = d("usd_side") + d("ves_side") / F.col("r")
    water = d("water_ves") / F.col("r")
    expenses = d("expense_ves") / F.col("r")
    supplies = F.coalesce(F.col("supplies_usd"), F.lit(0.0))
    return with_rate(per, rates).select(
        *keys,
        revenue.alias("revenue_usd"),
        water.alias("water_usd"),
        expenses.alias("expenses_usd"),
        supplies.alias("supplies_usd"),
        (revenue - water - expenses - supplies).alias("profit_usd"),
    )


def profit_and_loss(
    journal: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    start: str | dt.date = "2024-01-01",
    end: str | dt.date = "2024-12-31",
) -> DataFrame:
    """Per shop, in dollars over ``[start, end]``: revenue, water, expenses, supplies, profit.

    Revenue counts live rows and only 'divisa' methods as dollars ('$' does not
    count here).  Every shop present in any of the three journals gets a row,
    zeros when nothing falls in range.  Each journal is read once: the range
    and kind tests sit inside conditional sums, so the same pass also lists
    the shops.
    """
    s, e = _as_date(start), _as_date(end)
    divisa = tags.is_divisa("method")
    sale_in = tags.is_live("status") & F.col("sale_date").between(s, e)
    sales = journal.groupBy("store_id").agg(
        _dsum(sale_in & divisa, "amount").alias("usd_side"),
        _dsum(sale_in & ~divisa, "amount").alias("ves_side"),
    )
    led_in = F.col("entry_date").between(s, e)
    costs = ledger.groupBy("store_id").agg(
        _dsum(led_in & tags.is_water_cost("concept"), "cost_ves").alias("water_ves"),
        _dsum(led_in & tags.is_expense("concept"), "cost_ves").alias("expense_ves"),
    )
    supplies = purchases.groupBy("store_id").agg(
        F.sum(F.when(F.col("purchase_date").between(s, e), F.col("cost_usd"))).alias("supplies_usd")
    )
    parts = sales.unionByName(costs, allowMissingColumns=True).unionByName(
        supplies, allowMissingColumns=True
    )
    return _finish_pnl(parts, rates, ["store_id"])


def monthly_profit_and_loss(
    live: DataFrame, ledger: DataFrame, purchases: DataFrame, rates: DataFrame
) -> DataFrame:
    """Profit and loss per shop and calendar month, for months with any dated row."""
    parts = _pnl_parts(
        live.filter(F.col("sale_date").isNotNull()),
        ledger.filter(F.col("entry_date").isNotNull()),
        purchases.filter(F.col("purchase_date").isNotNull()),
        lambda c: ["store_id", F.trunc(F.col(c), "month").alias("month")],
        ("sale_date", "entry_date", "purchase_date"),
    )
    return _finish_pnl(parts, rates, ["store_id", "month"])


def _cash_parts(journal: DataFrame, ledger: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per shop all-time sums for the cash position and litre economics, one pass per journal."""
    foreign = tags.is_foreign("method")
    live = tags.is_live("status")
    sales = journal.groupBy("store_id").agg(
        _dsum(live & foreign, "amount").alias("usd_side"),
        _dsum(live & ~foreign, "amount").alias("ves_side"),
        F.count_if(live).alias("n_live"),
        _dsum(tags.history_rule("status"), "litres").alias("litres"),
    )
    outflow = ledger.groupBy("store_id").agg(
        _dsum(~contains_ci("concept", "depósito"), "cost_ves").alias("out_ves")
    )
    supplies = purchases.groupBy("store_id").agg(F.sum("cost_usd").alias("supplies_usd"))
    return (
        sales.unionByName(outflow, allowMissingColumns=True)
        .unionByName(supplies, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(
            F.sum("usd_side").alias("usd_side"),
            F.sum("ves_side").alias("ves_side"),
            F.sum("n_live").alias("n_live"),
            F.sum("litres").alias("litres"),
            F.sum("out_ves").alias("out_ves"),
            F.sum("supplies_usd").alias("supplies_usd"),
        )
    )


def _revenue() -> F.Column:
    return _as_double("usd_side") + _as_double("ves_side") / F.col("r")


def cash_position(
    journal: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """All-time dollars per shop: revenue less non-deposit ledger costs and supply purchases.

    Dollar methods here are 'divisa' or '$'.  Cash is 0 for a shop with no live
    journal row, even if it spent money.  Every shop present in any of the
    three journals gets a row.
    """
    revenue = _revenue()
    out = _as_double("out_ves") / F.col("r")
    sup = F.coalesce(F.col("supplies_usd"), F.lit(0.0))
    cash = F.when(F.coalesce(F.col("n_live"), F.lit(0)) > 0, revenue - out - sup).otherwise(
        F.lit(0.0)
    )
    return with_rate(_cash_parts(journal, ledger, purchases), rates).select(
        "store_id",
        revenue.alias("revenue_usd"),
        out.alias("outflow_usd"),
        sup.alias("supplies_usd"),
        cash.alias("cash_usd"),
    )


def litre_economics(
    journal: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    litre_cost: DataFrame,
) -> DataFrame:
    """Per shop: dispensed litres, revenue per litre, latest cost per litre and the markup.

    All revenue counts, prepaid and non-water goods included, so the price per
    litre is a shop-level average rather than a water price.  Litres and
    revenue come from the same pass over the journal.
    """
    lit_ = F.coalesce(F.col("litres"), _zero()).cast(DEC)
    price = F.when(lit_ > 0, _revenue() / lit_.cast("double")).otherwise(F.lit(0.0))
    cost = F.coalesce(F.col("cost_per_litre_usd"), F.lit(0.0))
    return (
        with_rate(_cash_parts(journal, ledger, purchases), rates)
        .join(litre_cost, "store_id", "left")
        .select(
            "store_id",
            lit_.alias("litres"),
            price.alias("price_per_litre"),
            cost.alias("cost_per_litre"),
            F.when(cost > 0, (price - cost) / cost * 100).alias("markup_pct"),
        )
    )


TENDERS = [("cash", "cash_ves"), ("foreign", "cash_usd"), ("card", "card_ves")]


def reconcile_cash(counts: DataFrame, live: DataFrame) -> DataFrame:
    """Per counted shop-day and tender: journal total, counted total, exact difference, verdict.

    The latest count (highest ``count_id``) of a shop-day wins.  The journal is
    reduced to one row per shop and day before the join.
    """
    latest = counts.groupBy("store_id", "day").agg(
        F.max_by(F.struct("cash_ves", "cash_usd", "card_ves"), F.col("count_id")).alias("c")
    )
    expected = (
        live.filter(F.col("sale_date").isNotNull())
        .groupBy("store_id", F.col("sale_date").alias("day"))
        .agg(
            _dsum(tags.is_cash("method"), "amount").alias("cash"),
            _dsum(tags.is_foreign("method"), "amount").alias("foreign"),
            _dsum(tags.is_card("method"), "amount").alias("card"),
        )
    )
    joined = latest.join(expected, ["store_id", "day"], "left")
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("tender"),
                    F.coalesce(F.col(t), _zero()).cast(DEC).alias("expected"),
                    F.col(f"c.{c}").cast("decimal(18,4)").alias("counted"),
                )
                for t, c in TENDERS
            ]
        )
    )
    out = joined.select("store_id", "day", rows)
    diff = (F.col("counted") - F.col("expected")).cast(DEC)
    return out.select(
        "store_id",
        "day",
        "tender",
        "expected",
        "counted",
        diff.alias("diff"),
        F.when(diff == 0, "balanced").when(diff > 0, "over").otherwise("short").alias("verdict"),
    )


def stock_board(
    catalog: DataFrame, costs: DataFrame, units: DataFrame, rates: DataFrame
) -> DataFrame:
    """Per stock-tracked product: units on hand (bought - sold), unit cost, dollar price, markup."""
    tracked = catalog.filter(F.col("tracks_stock")).select("store_id", "name", "sku", "price_ves")
    price = F.col("price_ves").cast("double") / F.col("r")
    cost = F.coalesce(F.col("unit_cost_usd"), F.lit(0.0))
    return (
        with_rate(tracked, rates)
        .join(costs.select("store_id", "sku", "qty", "unit_cost_usd"), ["store_id", "sku"], "left")
        .join(units.select("store_id", "sku", F.col("units").alias("sold")), ["store_id", "sku"], "left")
        .select(
            "store_id",
            "name",
            "sku",
            (F.coalesce(F.col("qty"), F.lit(0)) - F.coalesce(F.col("sold"), F.lit(0)))
            .cast("bigint")
            .alias("on_hand"),
            cost.alias("unit_cost_usd"),
            price.alias("price_usd"),
            F.when((price > 0) & (cost > 0), (price - cost) / cost * 100).alias("markup_pct"),
        )
    )


def product_unit_cost(
    catalog: DataFrame, costs: DataFrame, litre_cost: DataFrame, caps: DataFrame
) -> DataFrame:
    """Dollar cost of one unit of each product: its water, plus bottle and cap purchase costs.

    New bottles add their own average cost and the cap's; other names with
    'tapa' add their own; other goods add nothing beyond water.
    """
    unit = costs.select("store_id", "sku", "unit_cost_usd")
    own = unit.withColumnRenamed("unit_cost_usd", "own_cost")
    cap = caps.select("store_id", F.col("sku").alias("cap_sku")).join(
        unit.select("store_id", F.col("sku").alias("cap_sku"), F.col("unit_cost_usd").alias("cap_cost")),
        ["store_id", "cap_sku"],
        "left",
    )
    water = F.when(
        F.col("litres") > 0,
        F.col("litres").cast("double") * F.coalesce(F.col("cost_per_litre_usd"), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    own_c = F.coalesce(F.col("own_cost"), F.lit(0.0))
    cap_c = F.coalesce(F.col("cap_cost"), F.lit(0.0))
    extra = (
        F.when(is_new_bottle("name"), own_c + cap_c)
        .when(contains_ci("name", "tapa"), own_c)
        .otherwise(F.lit(0.0))
    )
    return (
        catalog.select("store_id", "name", "sku", "litres")
        .join(own, ["store_id", "sku"], "left")
        .join(cap.select("store_id", "cap_cost"), "store_id", "left")
        .join(litre_cost, "store_id", "left")
        .select("store_id", "name", (water + extra).alias("cost_usd"))
    )


# Markups the pricing screen suggests over unit cost.
MARKUPS = {"plus_30": 1.30, "plus_50": 1.50}


def price_suggestions(catalog: DataFrame, unit_cost: DataFrame, rates: DataFrame) -> DataFrame:
    """Each product's dollar price beside its unit cost marked up by 30% and 50%."""
    return (
        with_rate(catalog.select("store_id", "name", "price_ves"), rates)
        .join(unit_cost, ["store_id", "name"], "left")
        .select(
            "store_id",
            "name",
            "cost_usd",
            (F.col("price_ves").cast("double") / F.col("r")).alias("price_usd"),
            *[(F.col("cost_usd") * F.lit(m)).alias(k) for k, m in MARKUPS.items()],
        )
    )
