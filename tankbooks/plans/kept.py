"""Books that keep what was posted, whatever the next export says.

A shop's sheets are exported again and again, while tickets, entry forms, voids and
collected orders are posted here.  So exported rows and posted forms are never mixed on
disk.  Forms lie in batches beside the typed tables, and :class:`KeptBooks` puts both
together when a report reads them:

* a status request is judged against the exported row it names, at each reading, so a new
  export brings no void sale back, and a request may arrive before its row;
* posted tickets follow the exported rows and are numbered from there on, so no two
  journal rows share an id;
* a batch counts as a whole once its mark is written.  One that stopped half way is not
  seen by any report; running it again writes it anew, beside what was left.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.functions import tags
from tankbooks.functions.text import FX
from tankbooks.operators import catalog as cat_ops
from tankbooks.operators import finance, ledger, posting, purchases, status
from tankbooks.operators import journal as jr
from tankbooks.operators.ranking import number_within
from tankbooks.plans.books import TypedBooks
from tankbooks.plans.jobs import ingest_all_job
from tankbooks.session import fresh_folder
from tankbooks.sources.readers import Tables
from tankbooks.sources.runs import Runs
from tankbooks.sources.writers import EXPORTED

#: Columns of the tables that batches of forms fill.
KEPT = {
    "sales": "ticket_id long, line_no int, ts timestamp_ntz, store_id long, sale_date date, sale_time string, seller string, "
    "details string, amount decimal(18,4), currency string, rate double, method string, reference string, litres decimal(18,4), status string",
    "invalid_tickets": "ticket_id long, store_id long, error string",
    "requests": "request_id long, store_id long, row_id long, kind string, reason string, requested_at timestamp_ntz",
    "rejected_requests": "request_id long, store_id long, row_id long, kind string, rule string",
    "ledger": "entry_id long, store_id long, entry_date date, entry_time string, litres decimal(18,4), cost_ves decimal(18,4), concept string, rate double",
    "readings": "entry_id long, store_id long, entry_date date, entry_time string, litres decimal(18,4), cost_ves decimal(18,4), concept string, rate double",
    "purchases": "entry_id long, store_id long, purchase_date date, purchase_time string, sku string, qty long, cost_ves decimal(18,4), rate double",
    "rates": "entry_id long, store_id long, ts timestamp_ntz, kind string, amount decimal(18,4)",
    "rejected_forms": "entry_id long, store_id long, kind string",
}


class KeptBooks(TypedBooks):
    """The typed tables of ``typed`` together with the forms posted to it.

    ``runs`` is given by a run that posts a batch, whose own rows then count too.
    """

    def __init__(self, spark: SparkSession, typed: str, forms: str = "", runs: Runs | None = None):
        super().__init__(spark, typed, forms)
        self.runs = runs or Runs(spark, f"{self.typed}/forms")

    def kept(self, name: str) -> DataFrame:
        """The rows that finished batches added to a table of forms."""
        return self.runs.read(name, KEPT[name])

    @cached_property
    def exported(self) -> DataFrame:
        """Journal rows as the last export of each shop shows them."""
        return self._read("journal").where(F.col("origin") == EXPORTED).select(*jr.JOURNAL_COLUMNS, "month")

    @cached_property
    def posted(self) -> DataFrame:
        """Rows of posted tickets, numbered in the order of posting above the highest exported row."""
        top = self.exported.agg(F.coalesce(F.max("row_id"), F.lit(0)).alias("top"))
        order = [F.col("ts"), F.col("ticket_id"), F.col("line_no")]
        numbered = number_within(self.kept("sales"), [], order, "place", "bigint").crossJoin(top)
        return numbered.withColumns({"row_id": F.col("top") + F.col("place"), "month": F.trunc("sale_date", "month")}).drop("top", "place", "ts")

    @cached_property
    def changes(self) -> DataFrame:
        """New statuses of exported rows, as ``row_id, new_status``.

        Requests are judged once, however often the journal is read.  Their outcome is
        written, so the planner knows its size: few changes are sent to the journal's rows,
        and only many make it shuffle the journal.
        """
        table = fresh_folder(self.spark, "changes")
        changes = status.apply_status_requests(self.kept("requests"), self.exported).select("row_id", "new_status")
        changes.write.parquet(table)
        return self.spark.read.schema(changes.schema).parquet(table)

    @cached_property
    def full_journal(self) -> DataFrame:
        """All journal rows with the status they have now, ``exported_status``, and the ticket of posted ones."""
        exported = self.exported.join(self.changes, "row_id", "left").select(
            *(c for c in self.exported.columns if c != "status"),
            F.coalesce("new_status", "status").alias("status"), F.col("status").alias("exported_status"),
        )
        posted = self.posted.withColumns({"rate": F.col("rate").cast(FX), "exported_status": F.lit(None).cast("string")})
        return exported.unionByName(posted, allowMissingColumns=True)

    @cached_property
    def journal(self) -> DataFrame:
        return self.full_journal.select(*jr.JOURNAL_COLUMNS, "month")

    @cached_property
    def settings(self) -> DataFrame:
        exported = self._read("settings")
        return status.settings_after_upsert(exported, status.upsert_rate(self.kept("rates"), exported))

    @cached_property
    def rates(self) -> DataFrame:
        return cat_ops.current_rate(self.settings)

    def _with_posted(self, exported: DataFrame, posted: DataFrame) -> DataFrame:
        """Exported sheet rows and posted ones, which take ids above the highest exported one."""
        top = exported.agg(F.coalesce(F.max("row_id"), F.lit(0)).alias("top"))
        numbered = number_within(posted, [], [F.col("entry_id")], "place", "bigint").crossJoin(top)
        posted = numbered.withColumns({"row_id": F.col("top") + F.col("place"), "rate": F.col("rate").cast(FX)})
        return exported.unionByName(posted.select(*(c for c in exported.columns if c in posted.columns)), allowMissingColumns=True)

    @cached_property
    def ledger(self) -> DataFrame:
        exported = self._read("tank_ledger").where(F.col("origin") == EXPORTED).drop("origin", "month")
        return self._with_posted(exported, self.kept("ledger").union(self.kept("readings").where("litres <> 0")))

    @cached_property
    def purchases(self) -> DataFrame:
        exported = self._read("supply_purchases").where(F.col("origin") == EXPORTED).drop("origin", "cost_usd")
        return purchases.with_dollar_cost(self._with_posted(exported, self.kept("purchases")), self.rates)


def _none_handled(forms: DataFrame, key: str, *handled: DataFrame) -> DataFrame:
    return reduce(lambda rest, done: rest.join(done.select(key), key, "left_anti"), handled, forms)


def post_forms_job(
    spark: SparkSession,
    typed: str,
    batch: str,
    tickets: DataFrame | None = None,
    lines: DataFrame | None = None,
    entries: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> None:
    """Post a batch of forms to the books in ``typed``, all or none of them.

    The order is that of a day's closing: new exchange rates, status requests, tickets,
    deliveries with expenses, deposits and purchases, and tank readings last, each with
    the effect of those before.  Rejected forms are kept beside the posted ones with the
    rule they failed.  A form that an earlier batch handled is left out, and a batch that
    is complete is not run again, so any run can be repeated.
    """
    before = KeptBooks(spark, typed)
    if before.runs.has(batch):
        return
    run = before.runs.begin()

    def write(name: str, rows: DataFrame) -> None:
        run.write(name, KEPT[name], rows)

    def now() -> KeptBooks:
        return KeptBooks(spark, typed, runs=run)

    if entries is not None:
        done = [before.kept(name) for name in ("rates", "ledger", "purchases", "readings", "rejected_forms")]
        entries = _none_handled(entries, "entry_id", *done)
        write("rates", entries.where("kind = 'rate' and amount is not null"))
    if requests is not None:
        requests = _none_handled(requests, "request_id", before.kept("requests"))
        write("requests", requests)
        judged = status.judge_requests(now().kept("requests"), before.exported).where(~F.col("accepted") & (F.col("rule") != "unknown_row"))
        write("rejected_requests", judged.join(requests.select("request_id"), "request_id", "left_semi"))
    if tickets is not None and lines is not None:
        books = now()
        tickets = _none_handled(tickets, "ticket_id", before.kept("sales"), before.kept("invalid_tickets"))
        errors = posting.validate_tickets(tickets, posting.ticket_facts(tickets, lines, books.catalog)).where("error is not null")
        write("invalid_tickets", tickets.select("ticket_id", "store_id").join(errors.select("ticket_id", "error"), "ticket_id"))
        rows = posting.post_tickets(tickets, lines, books.catalog, books.rates)
        write("sales", rows.join(tickets.select("ticket_id", "ts"), "ticket_id"))
    if entries is not None:
        books = now()
        bought = posting.post_purchases(entries, cat_ops.stocked_skus(books.catalog), books.rates)
        write("purchases", bought)
        posts = [posting.post_deliveries, posting.post_expenses, posting.post_deposits]
        booked = reduce(DataFrame.unionByName, [post(entries, books.rates) for post in posts])
        write("ledger", booked)
        books = now()
        read = posting.compare_readings(entries, ledger.tank_level(books.ledger, books.journal), books.rates)
        write("readings", read)
        books = now()
        write("rejected_forms", _none_handled(entries, "entry_id", *(books.kept(name) for name in ("rates", "ledger", "purchases", "readings"))))
    run.finish(batch)


def where_shops_stand(books: KeptBooks) -> DataFrame:
    """One row per shop: rows in its books, orders to be collected, tank level and cash."""

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("store_id").agg(F.count("*").alias(name))

    waiting = F.count_if(tags.is_pending_exact("status")).alias("pending_orders")
    sales = books.journal.groupBy("store_id").agg(F.count("*").alias("journal_rows"), waiting)
    tables = [
        sales, count(books.ledger, "ledger_rows"), count(books.purchases, "purchase_rows"),
        ledger.tank_level(books.ledger, books.journal).select("store_id", "level"),
        finance.cash_position(books.journal, books.ledger, books.purchases, books.rates).select("store_id", "cash_usd"),
    ]
    joined = reduce(lambda one, other: one.join(other, "store_id", "full"), tables)
    numbers = ["journal_rows", "ledger_rows", "purchase_rows", "pending_orders"]
    return joined.select(
        "store_id", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers),
        F.coalesce("level", F.lit(0)).cast("decimal(28,4)").alias("level"), F.coalesce("cash_usd", F.lit(0.0)).alias("cash_usd"),
    )


def post_all_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's exports into fresh books, post every waiting form, and show where each shop stands."""
    typed = fresh_folder(spark, "books")
    ingest_all_job(spark, folder, typed)
    forms = Tables(spark, folder)
    post_forms_job(spark, typed, "all", forms.tickets, forms.ticket_lines, forms.form_entries, forms.status_requests)
    return where_shops_stand(KeptBooks(spark, typed, folder))


def post_tickets_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole journal after the folder's tickets are posted, each new row with its ticket."""
    typed = fresh_folder(spark, "books")
    ingest_all_job(spark, folder, typed)
    forms = Tables(spark, folder)
    post_forms_job(spark, typed, "tickets", forms.tickets, forms.ticket_lines)
    journal = KeptBooks(spark, typed, folder).full_journal
    new = [F.col("ticket_id"), F.col("line_no")]
    first, *others = jr.JOURNAL_COLUMNS
    return journal.select(first, *new, *others).withColumn("rate", F.col("rate").cast("double"))


def journal_by_source(books: KeptBooks) -> DataFrame:
    """Every journal row under the id it came with: its row in the export, or its ticket and line."""
    posted = F.col("ticket_id").isNotNull()
    return books.full_journal.select(
        F.when(posted, "ticket").otherwise("export").alias("source"), F.coalesce("ticket_id", "row_id").alias("id"),
        F.coalesce("line_no", F.lit(0)).alias("line_no"), "store_id", "sale_date", "details", "amount", "method", "litres",
        "exported_status", "status",
    )
