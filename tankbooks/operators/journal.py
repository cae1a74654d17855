"""The sales journal: ingest, live rows, status rules, slices and row tags.

A ticket makes one to three journal rows.  Exports may repeat a row exactly
(same ``row_id``); those copies count once everywhere.  Voided rows stay in the
journal with an ``ANULADA: <reason>`` status and drop out of every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.text import (
    FX,
    MONEY,
    blank,
    parse_decimal,
    parse_ymd_date,
    plain_decimal_text,
)

JOURNAL_COLUMNS = [
    "row_id", "store_id", "sale_date", "sale_time", "seller", "details", "amount",
    "currency", "rate", "method", "reference", "litres", "status",
]


def _as_date(d: str | dt.date) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def parse_journal(raw: DataFrame) -> DataFrame:
    """Typed journal columns from the all-text export, without removing repeats.

    sale_date is a real year-month-day date or NULL; amount is a plain decimal
    or 0; rate and litres are plain decimals or NULL.  Text columns are kept
    exactly as typed.
    """
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        parse_ymd_date("sale_date").alias("sale_date"),
        "sale_time",
        "seller",
        "details",
        F.coalesce(parse_decimal("amount", MONEY), F.lit(0).cast(MONEY)).alias("amount"),
        "currency",
        parse_decimal("rate", FX).alias("rate"),
        "method",
        "reference",
        parse_decimal("litres", MONEY).alias("litres"),
        "status",
    )


# Rows that one task sorts at most, about; a journal of more has more tasks than the session's shuffles.
ROWS_OF_A_TASK = 500_000


def sorting_tasks(raw: DataFrame, rows: int | None = None) -> int | None:
    """Tasks that must share the rows of ``raw``, or None where the session's shuffle partitions suffice.

    Their number is fixed, so without this a task's memory would grow with the journal.
    Counting the rows of a Parquet table reads no column of it.  ``rows`` is their number where
    it is known already.
    """
    tasks = -(-(raw.count() if rows is None else rows) // ROWS_OF_A_TASK)
    return tasks if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _copies_together(rows: DataFrame, tasks: int | None) -> DataFrame:
    return rows.repartition("row_id") if tasks is None else rows.repartition(tasks, "row_id")


def distinct_rows(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``row_id``: exact repeated rows of the export count once.

    Rows sharing a ``row_id`` are exact copies, so grouping on the id and
    taking any copy's values is enough.  ``max`` is used as that pick because
    it is deterministic (``first`` is not): Catalyst may then push a semi-join
    on ``row_id`` (such as "only the requested rows") below this aggregate, and
    unused columns are pruned from it.  Text makes this an aggregate over sorted
    rows.  They are shuffled on ``row_id`` first, so a task sorts one shuffle
    partition instead of all it has read of a large file.  ``tasks`` is what
    :func:`sorting_tasks` gives for the table.
    """
    return _one_of_each(_copies_together(raw, tasks), "row_id")


def _one_of_each(rows: DataFrame, *keys: str) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*rows.columns)


def ingest_journal(raw: DataFrame, tasks: int | None = None, by_shop: bool = False) -> DataFrame:
    """The typed sales journal: one row per distinct ``row_id``; no row is dropped for bad values.

    Cells are parsed after the shuffle, so the parsing of one large file is shared out too.

    ``by_shop`` is for tables stored by shop.  It adds ``month``, the first day of the row's
    month, and one shuffle both brings copies together, which agree in their shop too, and
    deals out the rows in ranges of shop and id: small shops share a task, a large one has
    several.  The sort that removes copies then leaves each shop's rows in order of month and id.
    """
    if not by_shop:
        return _one_of_each(parse_journal(_copies_together(raw, tasks)), "row_id")
    ranges = ["store_id", "row_id"]
    dealt = raw.repartitionByRange(*ranges) if tasks is None else raw.repartitionByRange(tasks, *ranges)
    typed = parse_journal(dealt).withColumn("month", F.trunc("sale_date", "month"))
    return _one_of_each(typed, "store_id", "month", "row_id")


def live_journal(journal: DataFrame) -> DataFrame:
    """Rows that are not void (status NULL or without 'anulada' in any case)."""
    return journal.filter(tags.is_live("status"))


def dispensed_sales(journal: DataFrame) -> DataFrame:
    """Every row with its litres and whether its water has left, under both rules.

    ``tank_rule`` feeds the tank level: pending and void rows hold their water.
    ``history_rule`` feeds sales history: live rows not exactly 'PENDIENTE'.
    """
    return journal.select(
        "row_id",
        "store_id",
        "litres",
        tags.tank_rule("status").alias("tank_rule"),
        tags.history_rule("status").alias("history_rule"),
    )


def pending_deliveries(live: DataFrame) -> DataFrame:
    """Paid orders waiting to be collected: status exactly 'PENDIENTE' after trim and upper-case."""
    return live.filter(tags.is_pending_exact("status")).select(
        "row_id", "store_id", "details", "sale_date", "sale_time"
    )


def voidable_sales(live: DataFrame, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Live rows dated ``as_of`` or the two days before, or later; NULL dates never qualify."""
    first = F.date_sub(_as_date(as_of), 2)
    rows = live.filter(F.col("sale_date") >= first)
    if "month" in live.columns:
        rows = rows.filter(F.col("month") >= F.trunc(first, "month"))
    return rows.select(
        "row_id", "store_id", "sale_date", "sale_time", "details", "amount", "method"
    )


def journal_range(
    journal: DataFrame,
    start: str | dt.date = "2024-12-24",
    end: str | dt.date = "2024-12-31",
    date_col: str = "sale_date",
) -> DataFrame:
    """Rows whose parsed date lies in ``[start, end]``; NULL dates drop out.

    On a journal written with its ``month`` (the first day of the row's month), the
    matching month range is added too, so the scan skips other months.
    """
    s, e = _as_date(start), _as_date(end)
    rows = journal.filter(F.col(date_col).between(s, e))
    if "month" in journal.columns:
        rows = rows.filter(F.col("month").between(F.trunc(s, "month"), F.trunc(e, "month")))
    return rows


def day_detail(live: DataFrame, day: str | dt.date = "2024-12-31") -> DataFrame:
    """One day's live lines as the daily screen lists them."""
    return journal_range(live, day, day).select(
        "row_id", "store_id", "sale_time", "seller", "details", "amount", "currency", "method"
    )


def tag_methods(journal: DataFrame) -> DataFrame:
    """Independent method flags; 'Efectivo $' is both cash and foreign, 'Adelantado' none."""
    return journal.select(
        "row_id",
        "store_id",
        tags.is_mobile("method").alias("is_mobile"),
        tags.is_cash("method").alias("is_cash"),
        tags.is_card("method").alias("is_card"),
        tags.is_foreign("method").alias("is_foreign"),
    )


def tag_sale_rows(journal: DataFrame) -> DataFrame:
    """Change rows and customer-transaction rows (prepaid rows are transactions)."""
    return journal.select(
        "row_id",
        "store_id",
        tags.is_change("details").alias("is_change"),
        tags.is_transaction("details").alias("is_transaction"),
    )


# Statuses the till writes; anything else is a hand edit.
KNOWN_STATUSES = ["Activa", "Pendiente", "Entregada"]
# Start of a void status, followed by the reason.
VOID_PREFIX = "ANULADA: "


def journal_quality(raw: DataFrame) -> DataFrame:
    """Per-shop defect counts of the raw export.

    One shuffle groups the copies of each ``row_id`` (counting them), and a
    second, tiny one sums per store.  Both aggregates combine map-side, so a
    shop with a third of the rows costs no more than any other.
    """
    copies = raw.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("store_id").alias("store_id"),
        F.max("sale_date").alias("sale_date"),
        F.max("amount").alias("amount"),
        F.max("litres").alias("litres"),
        F.max("status").alias("status"),
    )
    missing = blank("status")
    odd = (
        ~missing
        & ~F.col("status").isin(*KNOWN_STATUSES)
        & ~F.col("status").startswith(VOID_PREFIX)
    )
    out = copies.groupBy("store_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(parse_ymd_date("sale_date").isNull()).alias("bad_date"),
        F.count_if(plain_decimal_text("amount").isNull()).alias("bad_amount"),
        F.count_if(plain_decimal_text("litres").isNull()).alias("bad_litres"),
        F.count_if(missing).alias("missing_status"),
        F.count_if(F.coalesce(odd, F.lit(False))).alias("odd_status"),
    )
    return out.select(
        "store_id",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "bad_date",
        "bad_amount",
        "bad_litres",
        "missing_status",
        "odd_status",
    )


RAW_TEXT_COLUMNS = [
    "sale_date", "sale_time", "seller", "details", "amount", "currency",
    "rate", "method", "reference", "litres", "status",
]


def resent_lines(raw: DataFrame) -> DataFrame:
    """Groups of distinct rows of one shop that agree on every raw text column.

    Grouping treats NULL as equal to NULL and compares text exactly.  Counting
    and the lowest id are both combinable aggregates, so even a group holding a
    large share of the rows is reduced map-side before the shuffle.
    """
    return (
        distinct_rows(raw, sorting_tasks(raw))
        .groupBy("store_id", *RAW_TEXT_COLUMNS)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("store_id", "first_row_id", "copies")
    )
