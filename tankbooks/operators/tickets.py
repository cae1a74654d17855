"""Journal lines put back together: tickets, customers' open orders, reused payment proofs.

The till gives every line of a ticket the same shop, date, time and seller, and
writes a pending order's customer into its item text.  Everything here is a
grouped aggregate that combines map-side, so a hot shop or reference shrinks
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.text import MONEY, contains_ci, strip_ws
from tankbooks.operators.journal import JOURNAL_COLUMNS

DEC = "decimal(28,4)"
TICKET = ["store_id", "sale_date", "sale_time", "seller"]
# Text before the customer's name in a pending order's details.
CUSTOMER_MARK = "(Cliente: "
# Reference text of a tender that has none.
NO_REFERENCE = "N/A"


def rebuild_tickets(live: DataFrame) -> DataFrame:
    """One row per ticket: its lines, what was paid in each currency, its litres.

    ``live`` may hold copies and re-sent lines: lines that agree on everything but
    ``row_id`` count once.  Change lowers the amount paid.
    """
    lines = live.groupBy(*[c for c in JOURNAL_COLUMNS if c != "row_id"]).agg(F.min("row_id").alias("row_id"))
    foreign = tags.is_foreign("method")
    zero = F.lit(0).cast(MONEY)
    return lines.groupBy(*TICKET).agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(foreign, F.col("amount")).otherwise(zero)).cast(DEC).alias("paid_usd"),
        F.sum(F.when(foreign, zero).otherwise(F.col("amount"))).cast(DEC).alias("paid_ves"),
        F.sum(F.coalesce(F.col("litres"), zero)).cast(DEC).alias("litres"),
        F.max(contains_ci("details", "complemento mixto")).alias("is_split"),
    ).select("first_row_id", *TICKET, "lines", "paid_usd", "paid_ves", "litres", "is_split")


def pending_orders(live: DataFrame) -> DataFrame:
    """Orders waiting to be collected, with the customer's name in upper case.

    The name is what follows the first '(Cliente: ', up to the last ')' if there is one.
    """
    rest = F.expr(f"substr(details, instr(details, '{CUSTOMER_MARK}') + {len(CUSTOMER_MARK)})")
    tail = F.length(F.substring_index(rest, ")", -1))
    name = F.when(rest.contains(")"), F.left(rest, F.length(rest) - tail - 1)).otherwise(rest)
    return live.filter(tags.is_pending_exact("status") & F.col("details").contains(CUSTOMER_MARK)).select(
        "row_id", "store_id", F.upper(strip_ws(name)).alias("customer"), "litres", "sale_date"
    )


def customer_backlog(orders: DataFrame) -> DataFrame:
    """Per shop and customer: open orders, their litres and the date of the oldest."""
    return orders.groupBy("store_id", "customer").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("litres"), F.lit(0)).cast(DEC).alias("litres"),
        F.min("sale_date").alias("oldest"),
    )


def reused_payment_references(live: DataFrame) -> DataFrame:
    """Mobile payments whose reference and amount appear on two or more tickets.

    ``live`` may hold copies: they belong to the same ticket.
    """
    reference = strip_ws("reference")
    proofs = (
        live.filter(tags.is_mobile("method") & (F.col("amount") > 0))
        .select(reference.alias("reference"), "amount", *TICKET)
        .filter(~F.col("reference").isin("", NO_REFERENCE))
        .distinct()
    )
    per_shop = proofs.groupBy("reference", "amount", "store_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")
    )
    return (
        per_shop.groupBy("reference", "amount")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count(F.lit(1)).alias("stores"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter("tickets >= 2")
    )
