"""Each report as a function of ``(spark, folder)``: read the folder's tables, return the result.

These are the entry points a scheduler or notebook calls.  Each returns a lazy
DataFrame over the whole tables of ``folder``; the caller decides whether to
write, show or collect it.  In place of a folder, each also takes :class:`TypedBooks`, the
tables that ``ingest_all_job`` wrote, and then parses nothing again.  Date parameters default to the shop's reporting
year (2024) and its last day; pass others to report another period.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tankbooks.operators import (
    catalog,
    finance,
    forecast,
    items,
    journal,
    ledger,
    posting,
    sales,
    status,
    tickets,
    traffic,
)
from tankbooks.plans.books import Books
from tankbooks.sources.headers import canonical_cells
from tankbooks.sources.schemas import RAW

YEAR_START = "2024-01-01"
YEAR_END = "2024-12-31"
AS_OF = "2024-12-31"
WEEK_START = "2024-12-24"


def _books(spark: SparkSession, folder: str | Books) -> Books:
    return folder if isinstance(folder, Books) else Books(spark, folder)


# --- ingest -----------------------------------------------------------------

def ingest_journal(spark: SparkSession, folder: str) -> DataFrame:
    """The typed sales journal: one row per distinct row id, dates, amounts, rates and litres
    parsed, text kept as typed.
    """
    return _books(spark, folder).journal


def ingest_tank_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The typed tank ledger: deliveries, expenses, deposits and calibrations with parsed dates,
    litres, costs and rates.
    """
    return _books(spark, folder).ledger


def ingest_supply_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Typed supply purchases with each purchase's dollar cost at its own rate (shop rate when
    blank, 1 when 0).
    """
    return _books(spark, folder).purchases


def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's catalogue: one row per product name, last listing's values, first listing's
    position.
    """
    return _books(spark, folder).catalog


def current_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's current exchange rate (bolivares per dollar) from its settings sheet."""
    return _books(spark, folder).rates


def live_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Journal rows that are not void: the base of every sales report."""
    return _books(spark, folder).live


def journal_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, counts of the export's defects: repeated rows, unreadable dates, amounts and
    litres, odd statuses.
    """
    return journal.journal_quality(_books(spark, folder).tables.journal)


def resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines sent twice: groups of distinct rows of one shop equal in every text column but
    the row id.
    """
    return journal.resent_lines(_books(spark, folder).tables.journal)


def resolve_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all five sheet exports, each with its cells by canonical column name."""
    root = _books(spark, folder).folder
    sheets = [canonical_cells(spark.read.parquet(f"{root}/{name}.parquet"), name) for name in RAW]
    return reduce(DataFrame.unionByName, sheets)


# --- journal slices and tags -------------------------------------------------

def dispensed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each journal row's litres and whether its water has left, under the tank rule and the sales-
    history rule.
    """
    return _books(spark, folder).journal_rows(journal.dispensed_sales)


def pending_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders still waiting to be collected (status exactly 'Pendiente')."""
    return _books(spark, folder).live_rows(journal.pending_deliveries)


def voidable_sales(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Live rows that may still be voided on ``as_of``: dated that day, the two before, or later."""
    return _books(spark, folder).live_rows(lambda live: journal.voidable_sales(live, as_of))


def journal_range(
    spark: SparkSession, folder: str, start: str = WEEK_START, end: str = AS_OF
) -> DataFrame:
    """Journal rows dated between ``start`` and ``end`` inclusive, voids included, as ranged
    reports see them.
    """
    return _books(spark, folder).journal_rows(
        lambda rows: journal.journal_range(rows, start, end).select(
            "row_id", "store_id", "sale_date", "sale_time", "details", "amount", "method",
            "litres", "status",
        )
    )


def customer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and customer: orders paid but not collected, and since when."""
    return tickets.customer_backlog(_books(spark, folder).live_rows(tickets.pending_orders))


def rebuild_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines put back together into tickets, with what each was worth."""
    return tickets.rebuild_tickets(journal.live_journal(_books(spark, folder).lines))


def reused_payment_references(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile payment references used with the same amount on more than one ticket."""
    return tickets.reused_payment_references(journal.live_journal(_books(spark, folder).lines))


def day_detail(spark: SparkSession, folder: str, day: str = AS_OF) -> DataFrame:
    """One day's live journal lines per shop, as the daily screen lists them."""
    return _books(spark, folder).live_rows(lambda live: journal.day_detail(live, day))


def tag_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Independent payment-method flags per journal row: mobile, cash, card, foreign."""
    return _books(spark, folder).journal_rows(journal.tag_methods)


def tag_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flags for change rows and for rows that count as a customer transaction."""
    return _books(spark, folder).journal_rows(journal.tag_sale_rows)


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every live amount in dollars and bolivares at the shop's current rate."""
    from tankbooks.operators.money import convert_currency as convert

    b = _books(spark, folder)
    return convert(b.live, b.rates)


def tag_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping kind flags per ledger row: expense, deposit, water cost, delivery."""
    return ledger.tag_ledger(_books(spark, folder).ledger)


# --- items ---------------------------------------------------------------------

def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and product-name tokens parsed from each live row's item text, with the till's
    quirks.
    """
    return _books(spark, folder).items


def product_units(
    spark: SparkSession, folder: str, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Units per shop and parsed item name over a date range, with no catalogue check."""
    live = _books(spark, folder).live_rows(
        lambda rows: journal.journal_range(rows, start, end).select("row_id", "store_id", "sale_date", "details")
    )
    return items.product_units(items.explode_items(live), start, end)


def weekly_product_units(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Units per shop and item name on ``as_of`` and the seven days before."""
    week = dt.date.fromisoformat(as_of) - dt.timedelta(7)
    return product_units(spark, folder, week.isoformat(), as_of)


def item_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and item name: units sold beside the units that the till counts."""
    return items.item_count_audit(_books(spark, folder).live)


def product_ranking(
    spark: SparkSession, folder: str, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Best sellers per shop over a date range: rank 1 has most units, ties by name."""
    return items.product_ranking(product_units(spark, folder, start, end))


def match_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed items whose raw name is exactly a catalogue name of the shop, with its SKU."""
    return _books(spark, folder).matched


def component_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Caps used up by new bottles sold, credited to each shop's cap SKU."""
    b = _books(spark, folder)
    return items.component_usage(b.product_units, b.caps)


def sku_units(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units per catalogue SKU and shop, 0 when never sold."""
    return _books(spark, folder).sku_units


def sku_units_with_caps(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units per catalogue SKU with one cap added per new bottle sold."""
    b = _books(spark, folder)
    return items.sku_units_with_caps(b.sku_units, items.component_usage(b.product_units, b.caps))


def approx_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-wide best-selling item names: every name with at least 1% of all units."""
    return items.approx_product_ranking(_books(spark, folder).items)


# --- catalogue -------------------------------------------------------------------

def stocked_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs each shop tracks stock for, with the name of the last product listing it."""
    return catalog.stocked_skus(_books(spark, folder).catalog)


def cap_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's cap SKU: the last catalogue product whose name contains 'tapa'."""
    return _books(spark, folder).caps


def catalog_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's product names grouped by category in catalogue order."""
    return catalog.catalog_by_category(_books(spark, folder).catalog)


# --- costs and money ---------------------------------------------------------------

def sku_costs(spark: SparkSession, folder: str) -> DataFrame:
    """All-time weighted average dollar cost per shop and SKU."""
    return _books(spark, folder).sku_costs


def latest_litre_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's dollar cost of a litre from its latest tanker delivery (calibrations count)."""
    return _books(spark, folder).litre_cost


def delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's deliveries and calibrations, rank 1 newest."""
    return ledger.delivery_history(_books(spark, folder).ledger)


def tank_level(spark: SparkSession, folder: str) -> DataFrame:
    """Litres in each shop's tank by the books: ledger litres in minus litres handed over."""
    b = _books(spark, folder)
    return ledger.tank_level(b.ledger, b.journal)


def tank_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Litres in, litres out and book tank level per shop and day."""
    b = _books(spark, folder)
    moves = b.journal_rows(lambda rows: rows.select("row_id", "store_id", "sale_date", "litres", "status"))
    return ledger.tank_level_history(b.ledger, moves)


def profit_and_loss(
    spark: SparkSession, folder: str, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Per shop profit and loss in dollars over a date range."""
    b = _books(spark, folder)
    return finance.profit_and_loss(b.journal, b.ledger, b.purchases, b.rates, start, end)


def monthly_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss per shop and calendar month over the whole history."""
    b = _books(spark, folder)
    return finance.monthly_profit_and_loss(b.live, b.ledger, b.purchases, b.rates)


def cash_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's all-time cash in dollars: revenue less ledger outflows and supply purchases."""
    b = _books(spark, folder)
    return finance.cash_position(b.journal, b.ledger, b.purchases, b.rates)


def litre_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop revenue per dispensed litre against the latest cost per litre, with the markup."""
    b = _books(spark, folder)
    return finance.litre_economics(b.journal, b.ledger, b.purchases, b.rates, b.litre_cost)


def reconcile_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Counted cash, dollars and card total against the journal per shop and day: balanced, over or
    short.
    """
    b = _books(spark, folder)
    return finance.reconcile_cash(b.tables.cash_counts, b.live)


def stock_board(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-tracked product: units on hand, unit cost, dollar price and markup."""
    b = _books(spark, folder)
    return finance.stock_board(b.catalog, b.sku_costs, b.sku_units, b.rates)


def product_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar cost of one unit of each product: its water, plus bottle and cap purchase costs."""
    b = _books(spark, folder)
    return finance.product_unit_cost(b.catalog, b.sku_costs, b.litre_cost, b.caps)


def price_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's dollar price beside its unit cost marked up 30% and 50%."""
    b = _books(spark, folder)
    unit = finance.product_unit_cost(b.catalog, b.sku_costs, b.litre_cost, b.caps)
    return finance.price_suggestions(b.catalog, unit, b.rates)


# --- daily sales -----------------------------------------------------------------------

def method_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, day and payment bucket: sum and count of live journal rows."""
    return sales.method_totals(_books(spark, folder).live)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and day: takings in dollars and the number of customer transactions."""
    b = _books(spark, folder)
    return sales.daily_summary(b.live, b.rates)


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and day: takings, transactions, sums per method and units sold."""
    b = _books(spark, folder)
    return sales.daily_close(b.live, b.rates)


def chain_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-wide takings and transactions per day, each shop at its own rate."""
    b = _books(spark, folder)
    return sales.chain_daily_totals(sales.daily_summary(b.live, b.rates))


def exchange_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and month: takings at the rate of each sale against today's rate."""
    b = _books(spark, folder)
    return sales.exchange_effect(b.live, b.rates)


# --- traffic -------------------------------------------------------------------------------

def _open_hours(b: Books, start: str | None, end: str | None) -> DataFrame:
    """Live rows in opening hours, of the full history or between two dates."""

    def rowwise(live: DataFrame) -> DataFrame:
        if start or end:
            live = journal.journal_range(live, start or "0001-01-01", end or "9999-12-31")
        return traffic.business_hours(live)

    return b.live_rows(rowwise)


def traffic_change(spark: SparkSession, folder: str, start: str = WEEK_START, end: str = AS_OF) -> DataFrame:
    """Per shop, weekday and hour: traffic between two dates beside the equally long period before."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    before = first - (last - first) - dt.timedelta(1)
    return traffic.traffic_change(_open_hours(_books(spark, folder), before.isoformat(), end), first, last)


def business_hours(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Live rows with a readable date and time in opening hours, with hour and Spanish weekday."""
    return _open_hours(_books(spark, folder), start, end)


def traffic_counts(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Journal rows per shop, weekday and opening hour."""
    return traffic.traffic_counts(_open_hours(_books(spark, folder), start, end))


def traffic_heatmap(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Dense weekday by hour grid of journal rows per shop."""
    hours = _open_hours(_books(spark, folder), start, end)
    return traffic.traffic_heatmap(traffic.traffic_counts(hours))


def hourly_traffic(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Journal rows per shop and opening hour, every hour 9 to 21 present."""
    return traffic.hourly_traffic(_open_hours(_books(spark, folder), start, end))


def peak_hours(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Each shop's busiest and quietest opening hour with a 12-hour label."""
    hourly = traffic.hourly_traffic(_open_hours(_books(spark, folder), start, end))
    return traffic.peak_hours(hourly)


# --- posting forms -------------------------------------------------------------------------

def _ticket_facts(b: Books) -> DataFrame:
    return posting.ticket_facts(b.tables.tickets, b.tables.ticket_lines, b.catalog)


def validate_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Each checkout ticket's first failed rule, or NULL when it may be posted."""
    b = _books(spark, folder)
    return posting.validate_tickets(b.tables.tickets, _ticket_facts(b))


def price_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket's cart priced from the catalogue: bolivar total, litres, item text."""
    b = _books(spark, folder)
    return posting.price_tickets(b.tables.tickets, _ticket_facts(b))


def default_tender(spark: SparkSession, folder: str) -> DataFrame:
    """The first-tender amount the till proposes for each ticket."""
    b = _books(spark, folder)
    return posting.default_tender(b.tables.tickets, _ticket_facts(b))


def split_deferred(spark: SparkSession, folder: str) -> DataFrame:
    """Deferred tickets' goods split into what leaves now and what is collected later."""
    b = _books(spark, folder)
    return posting.split_deferred(b.tables.tickets, _ticket_facts(b))


def post_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The one to three journal rows each valid ticket of the batch posts."""
    b = _books(spark, folder)
    return posting.post_tickets(b.tables.tickets, b.tables.ticket_lines, b.catalog, b.rates)


def post_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Tank ledger rows for tanker delivery forms (at least 2000 litres, cost not negative)."""
    b = _books(spark, folder)
    return posting.post_deliveries(b.tables.form_entries, b.rates)


def post_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Tank ledger rows in bolivares for payroll and expense forms."""
    b = _books(spark, folder)
    return posting.post_expenses(b.tables.form_entries, b.rates)


def post_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Tank ledger rows in bolivares for cash deposit and transfer forms."""
    b = _books(spark, folder)
    return posting.post_deposits(b.tables.form_entries, b.rates)


def post_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows for supply forms of stock-tracked SKUs, cost in bolivares."""
    b = _books(spark, folder)
    return posting.post_purchases(b.tables.form_entries, catalog.stocked_skus(b.catalog), b.rates)


def post_calibrations(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration rows that bring the book tank level to each measured reading."""
    b = _books(spark, folder)
    levels = ledger.tank_level(b.ledger, b.journal)
    return posting.post_calibrations(b.tables.form_entries, levels, b.rates)


# --- status requests and settings --------------------------------------------------------

def _requested_journal(b: Books) -> DataFrame:
    """The typed journal rows that a status request names, only those de-duplicated and parsed."""
    ids = b.tables.status_requests.select("row_id").distinct()
    return journal.ingest_journal(b.tables.journal.join(ids, "row_id", "left_semi"))


def void_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Journal rows voided by the batch of void requests."""
    b = _books(spark, folder)
    return status.void_sales(b.tables.status_requests, _requested_journal(b))


def mark_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Pending journal rows marked collected by the batch of delivery requests."""
    b = _books(spark, folder)
    return status.mark_delivered(b.tables.status_requests, _requested_journal(b))


def apply_status_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose status the request batch changes, judged in request order."""
    b = _books(spark, folder)
    return status.apply_status_requests(b.tables.status_requests, _requested_journal(b))


def rejected_status_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Void and delivery requests that were turned down, with the rule they failed."""
    b = _books(spark, folder)
    return status.rejected_status_requests(b.tables.status_requests, _requested_journal(b))


def upsert_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the new rate value and the settings row it replaces (NULL when appended)."""
    b = _books(spark, folder)
    return status.upsert_rate(b.tables.form_entries, b.tables.shop_settings)


# --- planning ------------------------------------------------------------------------------

def tank_runout_forecast(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per shop, the day the book tank level falls below the low mark at the recent daily draw."""
    b = _books(spark, folder)
    return forecast.tank_runout_forecast(b.journal, b.ledger, as_of)
