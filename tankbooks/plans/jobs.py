"""Write jobs: ingest exports into typed tables, post form batches, apply requests.

Every job reads its inputs, computes with the operators, and writes once.
Reruns are safe: an ingest replaces the exported rows of its shops and leaves
posted ones; posting jobs skip forms already posted (their id is stored with the posted
row); status and settings jobs write a new snapshot beside their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.operators import catalog as cat_ops
from tankbooks.operators import journal as jr
from tankbooks.operators import ledger as led
from tankbooks.operators import posting, purchases, status
from tankbooks.sources.readers import read_export, read_table
from tankbooks.sources.schemas import RAW
from tankbooks.sources.writers import (
    JOURNAL_LAYOUT,
    LEDGER_LAYOUT,
    POSTED,
    PURCHASES_LAYOUT,
    append_with_new_ids,
    existing_table,
    replace_exported,
    rows_in_touched_partitions,
    write_snapshot,
    write_table,
)


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def ingest_journal_job(
    spark: SparkSession, source: str, table: str, fmt: str = "csv", store_id: int | None = None
) -> None:
    """Export → typed journal, one row per ``row_id``, partitioned by store.

    ``store_id`` names the shop of a one-shop export that has no ``store_id`` column.
    """
    raw = read_export(spark, source, "journal", fmt, store_id)
    replace_exported(jr.ingest_journal(raw, jr.sorting_tasks(raw), by_shop=True), table, JOURNAL_LAYOUT, dealt=True)


def ingest_tank_ledger_job(
    spark: SparkSession, source: str, table: str, fmt: str = "csv", store_id: int | None = None
) -> None:
    """Export → typed tank ledger, partitioned by store."""
    typed = led.ingest_tank_ledger(read_export(spark, source, "tank_ledger", fmt, store_id))
    replace_exported(typed.withColumn("month", _month("entry_date")), table, LEDGER_LAYOUT)


def ingest_supply_purchases_job(
    spark: SparkSession,
    source: str,
    settings_source: str,
    table: str,
    fmt: str = "csv",
    store_id: int | None = None,
) -> None:
    """Export → typed purchases with dollar cost, partitioned by store."""
    rates = cat_ops.current_rate(read_export(spark, settings_source, "shop_settings", fmt, store_id))
    typed = purchases.ingest_supply_purchases(
        read_export(spark, source, "supply_purchases", fmt, store_id), rates
    )
    replace_exported(typed, table, PURCHASES_LAYOUT)


def write_typed_tables(raw: dict[str, DataFrame], typed: str, journal_rows: int | None = None) -> None:
    """Type the five sheets, given by table name, and write them under ``typed``.

    The rows of each shop in a sheet replace what that shop exported before; other shops'
    rows stay, and so does a sheet that a shop hasn't exported this time.  ``journal_rows``
    saves counting the raw journal again.
    """
    def out(name: str) -> str:
        return f"{typed.rstrip('/')}/{name}"

    rates = cat_ops.current_rate(raw["shop_settings"])
    write_table(rates, out("rates"), ["store_id"])
    write_table(raw["shop_settings"], out("settings"), ["store_id"])
    journal = jr.ingest_journal(raw["journal"], jr.sorting_tasks(raw["journal"], journal_rows), by_shop=True)
    replace_exported(journal, out("journal"), JOURNAL_LAYOUT, dealt=True)
    ledger = led.ingest_tank_ledger(raw["tank_ledger"]).withColumn("month", _month("entry_date"))
    replace_exported(ledger, out("tank_ledger"), LEDGER_LAYOUT)
    bought = purchases.ingest_supply_purchases(raw["supply_purchases"], rates)
    replace_exported(bought, out("supply_purchases"), PURCHASES_LAYOUT)
    write_table(cat_ops.ingest_catalog(raw["catalog"]), out("catalog"), ["store_id"])


def ingest_all_job(spark: SparkSession, exports: str, typed: str) -> None:
    """Ingest the five sheet exports of ``exports`` (``<table>.parquet``) into typed tables under ``typed``.

    All tables are partitioned by shop; ``settings`` are as exported.  Reports
    then read these with :class:`tankbooks.plans.books.TypedBooks`: the text is
    parsed and de-duplicated once, and date-ranged reports skip other months.
    """
    write_typed_tables({name: read_table(spark, exports, name) for name in RAW}, typed)


def ingest_catalog_job(
    spark: SparkSession, source: str, table: str, fmt: str = "csv", store_id: int | None = None
) -> None:
    """Export → cleaned catalogue, one row per shop and name, partitioned by store."""
    raw = read_export(spark, source, "catalog", fmt, store_id)
    write_table(cat_ops.ingest_catalog(raw), table, ["store_id"])


def _conform(rows: DataFrame, table: DataFrame | None) -> DataFrame:
    """Cast ``rows`` columns that the table already has to the table's types (e.g. rate)."""
    if table is None:
        return rows
    types = {f.name: f.dataType for f in table.schema.fields}
    return rows.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in rows.columns]
    )


def post_tickets_job(
    spark: SparkSession,
    tickets: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    rates: DataFrame,
    journal_table: str,
    quarantine: str,
) -> None:
    """Post a ticket batch to the journal table.

    Invalid tickets go to ``quarantine`` with their error (once, however often
    the batch is rerun).  Posted rows carry
    ``ticket_id`` and ``line_no``; tickets already in the journal are skipped,
    so rerunning a batch appends nothing twice.  That check reads only the shop
    and month partitions the batch writes to.  New rows get ``row_id`` values
    above the journal's highest, ordered by ticket and line.
    """
    facts = posting.ticket_facts(tickets, lines, catalog)
    errors = posting.validate_tickets(tickets, facts).filter(F.col("error").isNotNull())
    held = existing_table(spark, quarantine)
    if held is not None:
        errors = errors.join(held.select("ticket_id"), "ticket_id", "left_anti")
    errors.write.mode("append").parquet(quarantine)
    posted = posting.post_tickets(tickets, lines, catalog, rates)
    journal = existing_table(spark, journal_table)
    if journal is not None and "ticket_id" in journal.columns:
        touched = rows_in_touched_partitions(
            journal, posted.withColumn("month", _month("sale_date")), ["store_id", "month"]
        )
        done = touched.filter(F.col("ticket_id").isNotNull()).select("ticket_id").distinct()
        posted = posted.join(done, "ticket_id", "left_anti")
    base = journal if journal is not None else posted.select(F.lit(0).cast("bigint").alias("row_id"))
    rows = append_with_new_ids(
        _conform(posted, journal), base, "row_id", F.col("ticket_id") * 4 + F.col("line_no")
    ).withColumns({"month": _month("sale_date"), "origin": F.lit(POSTED)})
    write_table(rows, journal_table, JOURNAL_LAYOUT, mode="append", cluster_by=["row_id"])


def post_ledger_job(spark: SparkSession, rows: DataFrame, ledger_table: str) -> None:
    """Append posted ledger (or purchase) rows, keyed by ``entry_id``, skipping ones already posted."""
    table = existing_table(spark, ledger_table)
    purchase = "purchase_date" in rows.columns
    date_col = "purchase_date" if purchase else "entry_date"
    parts = PURCHASES_LAYOUT if purchase else LEDGER_LAYOUT
    rows = rows.withColumn("origin", F.lit(POSTED))
    if purchase:
        paid_at = F.when(F.col("rate") == 0, 1.0).otherwise(F.col("rate").cast("double"))
        rows = rows.withColumn("cost_usd", F.col("cost_ves").cast("double") / paid_at)
    else:
        rows = rows.withColumn("month", _month(date_col))
    if table is not None and "entry_id" in table.columns:
        touched = rows_in_touched_partitions(table, rows, parts)
        done = touched.filter(F.col("entry_id").isNotNull()).select("entry_id").distinct()
        rows = rows.join(done, "entry_id", "left_anti")
    base = table if table is not None else rows.select(F.lit(0).cast("bigint").alias("row_id"))
    out = append_with_new_ids(_conform(rows, table), base, "row_id", F.col("entry_id"))
    write_table(out, ledger_table, parts, mode="append", cluster_by=["row_id"])


def post_calibrations_job(
    spark: SparkSession, entries: DataFrame, rates: DataFrame, journal_table: str, ledger_table: str, readings: str
) -> None:
    """Bring the book tank level to the readings in ``entries``, each of them once.

    Every reading is first kept in the table ``readings`` with the litres it corrects,
    0 included: a reading that needed no ledger row is then known on a rerun too, and is
    not compared with a level that has moved since.  Corrections missing in the ledger
    are appended from there, so a run that stopped in between is completed by the next.
    """
    known = existing_table(spark, readings)
    if known is not None:
        entries = entries.join(known.select("entry_id"), "entry_id", "left_anti")
    levels = led.tank_level(existing_table(spark, ledger_table), existing_table(spark, journal_table))
    posting.compare_readings(entries, levels, rates).write.mode("append").parquet(readings)
    post_ledger_job(spark, spark.read.parquet(readings).filter("litres <> 0"), ledger_table)


def apply_status_requests_job(
    spark: SparkSession,
    requests: DataFrame,
    journal_table: str,
    snapshot: str,
    rejected: str,
) -> None:
    """Apply void and delivery requests: write the new journal snapshot and the rejected requests."""
    journal = spark.read.option("mergeSchema", True).parquet(journal_table)
    typed = journal.select(*jr.JOURNAL_COLUMNS)
    judged = status.judge_requests(requests, typed)
    judged.filter(~F.col("accepted")).select(
        "request_id", "store_id", "row_id", "kind", "reason", "requested_at", "rule"
    ).write.mode("errorifexists").parquet(rejected)
    changes = status.apply_status_requests(requests, typed)
    write_snapshot(
        status.apply_to_journal(journal, changes), snapshot, journal_table, JOURNAL_LAYOUT, ["row_id"]
    )


def upsert_rate_job(
    spark: SparkSession, entries: DataFrame, settings_table: str, snapshot: str
) -> None:
    """Apply rate forms to the settings sheet and write the result as a new snapshot."""
    settings = spark.read.parquet(settings_table)
    upserts = status.upsert_rate(entries, settings)
    write_snapshot(status.settings_after_upsert(settings, upserts), snapshot, settings_table)
