"""Posting forms to the journals: checkout tickets, tanker deliveries, expenses, deposits,
supply purchases and tank readings.

The till posts one ticket at a time; here a whole batch of forms is posted as
one Spark job with the till's rules.  Tickets and their lines meet on
``ticket_id`` (a uniform key); the catalogue and the shop rates are small
per-shop tables that the planner broadcasts by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.clock import clock_text
from tankbooks.functions.text import MONEY, blank
from tankbooks.operators.catalog import with_rate
from tankbooks.operators.ranking import number_within

# Tender methods that need a payment reference.
REFERENCED_METHODS = ["Punto de Venta", "Pago Móvil"]
# Longest payment reference the till accepts.
MAX_REFERENCE = 10
# The promotion: two refills of this product paid in dollars cost 1 USD.
PROMO_NAME = "Recarga Botellón 20L"
PROMO_QTY = 2
PROMO_USD = 1
# Smallest tanker delivery the form accepts, in litres.
MIN_DELIVERY_LITRES = 2000

# Reference written when a tender has none, and the one a change row carries.
NO_REF = "N/A"
CHANGE_REF = "Salida Caja"


def ticket_facts(tickets: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per ticket with lines: the per-ticket sums every checkout rule needs.

    Lines meet their ticket on ``ticket_id`` and the shop's catalogue on
    ``(store_id, name)``; a single ``groupBy("ticket_id")`` then yields the
    validation counts, the priced totals and item texts, and the now/later
    split.  Validation, pricing, the default tender, the split and posting
    all read this one aggregate.
    """
    cat = catalog.select(
        "store_id", "name", "position", "price_ves", F.col("litres").alias("unit_litres"),
        F.lit(True).alias("known"),
    )
    ln = (
        lines.join(tickets.select("ticket_id", "store_id", "deferred"), "ticket_id")
        .join(cat, ["store_id", "name"], "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
    )
    q = F.col("qty")
    counted = q != 0
    deferred = F.col("deferred")
    priced = (q > 0) & F.col("known")
    now = F.when(priced, q - F.col("pending_qty"))
    later = F.when(priced, F.col("pending_qty"))
    return ln.groupBy("ticket_id").agg(
        F.count_if(q > 0).alias("n_positive"),
        F.count_if(counted & ~F.col("known")).alias("n_unknown"),
        F.count_if(q < 0).alias("n_negative"),
        F.count_if(
            counted & deferred & ((F.col("pending_qty") < 0) | (F.col("pending_qty") > q))
        ).alias("n_bad_pending"),
        F.coalesce(F.sum(F.when(counted & deferred, F.col("pending_qty"))), F.lit(0)).alias(
            "pending"
        ),
        F.count_if(priced).alias("n_priced"),
        _qty_sum("price_ves", F.when(priced, q)).alias("total_ves"),
        _qty_sum("unit_litres", F.when(priced, q)).alias("litres"),
        _joined_items(F.when(priced, q)).alias("items"),
        F.max(F.when(priced & (F.col("name") == PROMO_NAME) & (q == PROMO_QTY), True)).alias(
            "has_promo_line"
        ),
        _joined_items(now).alias("items_now"),
        _side_litres(now).alias("litres_now"),
        _joined_items(later).alias("items_later"),
        _side_litres(later).alias("litres_later"),
    )


def _or_zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _error() -> F.Column:
    n = _or_zero
    deferred = F.col("deferred")
    too_long = F.coalesce(F.length("ref1") > MAX_REFERENCE, F.lit(False)) | F.coalesce(
        F.length("ref2") > MAX_REFERENCE, F.lit(False)
    )
    refd1 = F.coalesce(F.col("method1").isin(*REFERENCED_METHODS), F.lit(False))
    refd2 = F.coalesce(F.col("method2").isin(*REFERENCED_METHODS), F.lit(False))
    return (
        F.when(n("n_positive") == 0, "empty")
        .when(n("n_unknown") > 0, "unknown_product")
        .when(
            (n("n_negative") > 0) | (n("n_bad_pending") > 0) | too_long | (F.col("change_ves") < 0),
            "out_of_range",
        )
        .when(deferred & (n("pending") > 0) & blank("customer"), "no_customer")
        .when(deferred & (n("pending") == 0), "nothing_pending")
        .when(~F.col("is_mixed") & refd1 & blank("ref1"), "missing_reference")
        .when(
            F.col("is_mixed") & ((refd1 & blank("ref1")) | (refd2 & blank("ref2"))),
            "missing_split_reference",
        )
    )


def validate_tickets(tickets: DataFrame, facts: DataFrame) -> DataFrame:
    """Each ticket's first failed rule, or NULL; payment is never compared with the total."""
    return tickets.join(facts, "ticket_id", "left").select(
        "ticket_id", "store_id", _error().alias("error")
    )


def _item_text(qty: F.Column) -> F.Column:
    return F.concat(qty.cast("string"), F.lit("x "), F.col("name"))


def _joined_items(qty: F.Column) -> F.Column:
    """'<qty>x <name>' of lines with ``qty`` > 0, in catalogue order, joined by ', ' (NULL if none)."""
    listed = F.array_sort(
        F.collect_list(F.when(qty > 0, F.struct(F.col("position"), _item_text(qty).alias("t"))))
    )
    return F.when(F.size(listed) > 0, F.array_join(F.transform(listed, lambda x: x["t"]), ", "))


def _qty_sum(value: str, qty: F.Column) -> F.Column:
    return F.coalesce(
        F.sum(F.when(qty > 0, F.coalesce(F.col(value), F.lit(0)) * qty)), F.lit(0)
    ).cast(MONEY)


def _side_litres(qty: F.Column) -> F.Column:
    """Litres of one side of a split; pending above the quantity makes the other side negative."""
    return F.coalesce(F.sum(F.coalesce(F.col("unit_litres"), F.lit(0)) * qty), F.lit(0)).cast(MONEY)


def price_tickets(tickets: DataFrame, facts: DataFrame) -> DataFrame:
    """Per ticket with a priced line: bolivar total, litres and item text in catalogue order."""
    return (
        facts.filter(F.col("n_priced") > 0)
        .join(tickets.select("ticket_id", "store_id"), "ticket_id")
        .select("ticket_id", "store_id", "total_ves", "litres", "items")
    )


def default_tender(tickets: DataFrame, facts: DataFrame) -> DataFrame:
    """The till's proposed first-tender amount: 0 for split payments, the promotion or 0 for
    dollar cash, else the bolivar total."""
    promo = (F.col("n_priced") == 1) & F.coalesce(F.col("has_promo_line"), F.lit(False))
    amount = (
        F.when(F.col("is_mixed"), F.lit(0))
        .when(F.col("method1") == "Divisa", F.when(promo, F.lit(PROMO_USD)).otherwise(F.lit(0)))
        .otherwise(F.col("total_ves"))
    )
    return (
        facts.filter(F.col("n_priced") > 0)
        .join(tickets.select("ticket_id", "is_mixed", "method1"), "ticket_id")
        .select("ticket_id", amount.cast(MONEY).alias("default_amount"))
    )


def split_deferred(tickets: DataFrame, facts: DataFrame) -> DataFrame:
    """Deferred tickets' goods split into what leaves now and what is collected later."""
    return (
        facts.filter(F.col("n_priced") > 0)
        .join(tickets.filter(F.col("deferred")).select("ticket_id"), "ticket_id", "left_semi")
        .select("ticket_id", "items_now", "litres_now", "items_later", "litres_later")
    )


def _ref(c: str) -> F.Column:
    return F.when(blank(c), F.lit(NO_REF)).otherwise(F.col(c))


def post_tickets(
    tickets: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Journal rows (one to three per valid ticket, with ``line_no``) for a batch of tickets.

    Row order: the main row; a prepaid row when goods are taken now and later;
    a change row for dollar cash with change; the second tender of a split
    payment.  The rows of a ticket are built as one array and exploded, so the
    job is a single pass after the per-ticket aggregates.
    """
    facts = ticket_facts(tickets, lines, catalog)
    t = with_rate(tickets.join(facts, "ticket_id"), rates).filter(_error().isNull())
    has_later = F.col("deferred") & F.col("items_later").isNotNull()
    all_later = has_later & F.col("items_now").isNull()
    part_later = has_later & F.col("items_now").isNotNull()
    customer = F.concat(F.col("items_later"), F.lit(" (Cliente: "), F.coalesce(F.col("customer"), F.lit("")), F.lit(")"))
    main_details = (
        F.when(all_later, customer)
        .when(part_later, F.concat(F.col("items_now"), F.lit(" (Cobro incl. Pendientes)")))
        .otherwise(F.col("items"))
    )
    main_litres = (
        F.when(all_later, F.col("litres_later"))
        .when(part_later, F.col("litres_now"))
        .otherwise(F.col("litres"))
    )
    cur1 = tags.currency_of_method("method1")
    cur2 = tags.currency_of_method("method2")
    zero = F.lit(0).cast(MONEY)

    def row(keep, details, amount, currency, method, reference, litres, status):
        return F.struct(
            keep.alias("keep"),
            details.alias("details"),
            amount.cast(MONEY).alias("amount"),
            currency.alias("currency"),
            method.alias("method"),
            reference.alias("reference"),
            litres.cast(MONEY).alias("litres"),
            status.alias("status"),
        )

    rows = F.array(
        row(F.lit(True), main_details, F.col("amount1"), cur1, F.col("method1"), _ref("ref1"),
            main_litres, F.when(all_later, "Pendiente").otherwise("Activa")),
        row(part_later, customer, zero, cur1, F.lit("Adelantado"), F.lit(NO_REF),
            F.col("litres_later"), F.lit("Pendiente")),
        row(~F.col("is_mixed") & (F.col("method1") == "Divisa") & (F.col("change_ves") > 0),
            F.concat(F.lit("Vuelto ("), main_details, F.lit(")")), -F.col("change_ves"), F.lit("VES"),
            F.lit("Efectivo"), F.lit(CHANGE_REF), zero, F.lit("Activa")),
        row(F.col("is_mixed") & F.coalesce(F.col("amount2") > 0, F.lit(False)), F.lit("Complemento Mixto"),
            F.col("amount2"), cur2, F.col("method2"), _ref("ref2"), zero,
            F.when(all_later, "Pendiente").otherwise("Activa")),
    )
    kept = F.filter(rows, lambda r: r["keep"])
    exploded = t.select(
        "ticket_id", "store_id", "ts", "seller", "r",
        F.posexplode(kept).alias("i", "p"),
    )
    return exploded.select(
        "ticket_id",
        (F.col("i") + 1).cast("int").alias("line_no"),
        "store_id",
        F.to_date("ts").alias("sale_date"),
        clock_text("ts").alias("sale_time"),
        "seller",
        F.col("p.details").alias("details"),
        F.col("p.amount").alias("amount"),
        F.col("p.currency").alias("currency"),
        F.col("r").alias("rate"),
        F.col("p.method").alias("method"),
        F.col("p.reference").alias("reference"),
        F.col("p.litres").alias("litres"),
        F.col("p.status").alias("status"),
    )


# --- ledger and purchase forms ----------------------------------------------------------

# Concept texts the ledger forms write: expense and deposit prefixes, calibration surplus and shortfall.
EXPENSE_PREFIX = "GASTO/NÓMINA: "
DEPOSIT_PREFIX = "DEPÓSITO: "
SURPLUS = "AJUSTE/CALIBRACIÓN: Sobrante detectado"
SHORTFALL = "MERMA/CALIBRACIÓN: Faltante de agua"


def _in_ves(rate_col: str = "r") -> F.Column:
    """The form amount in bolivares: dollars times the shop rate, bolivars as given."""
    return F.when(
        F.col("currency") == "USD", F.col("amount").cast("double") * F.col(rate_col)
    ).otherwise(F.col("amount").cast("double")).cast(MONEY)


def _ledger_row(df: DataFrame, litres: F.Column, cost: F.Column, concept: F.Column) -> DataFrame:
    return df.select(
        "entry_id",
        "store_id",
        F.to_date("ts").alias("entry_date"),
        clock_text("ts").alias("entry_time"),
        litres.cast(MONEY).alias("litres"),
        cost.cast(MONEY).alias("cost_ves"),
        concept.alias("concept"),
        F.col("r").alias("rate"),
    )


def post_deliveries(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Tanker deliveries of at least 2000 litres with a non-negative bolivar cost."""
    ok = entries.filter(
        (F.col("kind") == "delivery")
        & (F.col("litres") >= MIN_DELIVERY_LITRES)
        & (F.col("amount") >= 0)
    )
    return _ledger_row(
        with_rate(ok, rates), F.col("litres"), F.col("amount"), F.coalesce(F.col("text"), F.lit(""))
    )


def post_expenses(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Payroll and expenses above 0 as 'GASTO/NÓMINA: …' rows in bolivares."""
    ok = with_rate(entries.filter((F.col("kind") == "expense") & (F.col("amount") > 0)), rates)
    concept = F.concat(F.lit(EXPENSE_PREFIX), F.coalesce(F.col("text"), F.lit("")))
    return _ledger_row(ok, F.lit(0), _in_ves(), concept)


def post_deposits(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Cash deposits and transfers above 0 as 'DEPÓSITO: <kind> (Ref: <ref>)' rows in bolivares."""
    ok = with_rate(entries.filter((F.col("kind") == "deposit") & (F.col("amount") > 0)), rates)
    concept = F.concat(
        F.lit(DEPOSIT_PREFIX),
        F.coalesce(F.col("text"), F.lit("")),
        F.lit(" (Ref: "),
        F.coalesce(F.col("reference"), F.lit("")),
        F.lit(")"),
    )
    return _ledger_row(ok, F.lit(0), _in_ves(), concept)


def post_purchases(entries: DataFrame, stocked: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchases of a shop's stock-tracked SKUs (exact match), qty >= 1, cost in bolivares."""
    ok = entries.filter(
        (F.col("kind") == "purchase") & (F.col("qty") >= 1) & (F.col("amount") >= 0)
    ).join(stocked.select("store_id", "sku"), ["store_id", "sku"], "left_semi")
    return with_rate(ok, rates).select(
        "entry_id",
        "store_id",
        F.to_date("ts").alias("purchase_date"),
        clock_text("ts").alias("purchase_time"),
        "sku",
        "qty",
        _in_ves().alias("cost_ves"),
        F.col("r").alias("rate"),
    )


def post_calibrations(entries: DataFrame, levels: DataFrame, rates: DataFrame) -> DataFrame:
    """Calibration rows bringing the book level to each measured reading, in reading order."""
    return compare_readings(entries, levels, rates).filter(F.col("litres") != 0)


def compare_readings(entries: DataFrame, levels: DataFrame, rates: DataFrame) -> DataFrame:
    """One ledger row for each measured reading, with the litres it corrects, 0 included.

    Each reading is compared with the shop's previous reading in the batch, the
    first with the book level.  The previous reading is found by numbering
    readings within the shop (skew-proof, see :func:`number_within`) and
    joining each to its predecessor, not by a per-shop window.
    """
    readings = entries.filter((F.col("kind") == "reading") & F.col("measured").isNotNull()).select(
        "entry_id", "store_id", "ts", "measured"
    )
    numbered = number_within(readings, ["store_id"], [F.col("ts"), F.col("entry_id")], "k")
    prev = numbered.select(
        "store_id", (F.col("k") + 1).alias("k"), F.col("measured").alias("prev_measured")
    )
    lvl = levels.select("store_id", F.col("level").alias("book_level"))
    compared = (
        numbered.join(prev, ["store_id", "k"], "left")
        .join(lvl, "store_id", "left")
        .withColumn(
            "delta",
            (
                F.col("measured")
                - F.coalesce(F.col("prev_measured"), F.col("book_level"), F.lit(0))
            ).cast(MONEY),
        )
    )
    concept = F.when(F.col("delta") > 0, F.lit(SURPLUS)).otherwise(F.lit(SHORTFALL))
    return _ledger_row(with_rate(compared, rates), F.col("delta"), F.lit(0), concept)
