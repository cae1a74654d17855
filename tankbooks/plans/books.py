"""The shared intermediate tables every report starts from, derived lazily from one folder.

``Books(spark, folder)`` reads the raw sheet exports and form tables of
``folder`` and exposes the cleaned tables (typed journal, live rows, catalogue,
rates, parsed items …) as DataFrames.  Nothing is computed until an action
runs; Catalyst then prunes each report down to the columns it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankbooks.operators import catalog, items, journal, ledger, purchases
from tankbooks.sources.readers import Tables
from tankbooks.sources.schemas import RAW
from tankbooks.sources.writers import EXPORTED, existing_table


class Books:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)

    # --- cleaned sheets ----------------------------------------------------
    @cached_property
    def sorting_tasks(self) -> int | None:
        return journal.sorting_tasks(self.tables.journal)

    @cached_property
    def journal(self) -> DataFrame:
        return journal.ingest_journal(self.tables.journal, self.sorting_tasks)

    @cached_property
    def lines(self) -> DataFrame:
        """The typed journal as exported: a row may occur several times."""
        return journal.parse_journal(self.tables.journal)

    def journal_rows(self, rowwise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``rowwise`` of the typed journal, each journal row counted once.

        ``rowwise`` filters and maps single rows and keeps ``row_id``.  It runs before
        copies are removed, so only what it keeps is shuffled.
        """
        return journal.distinct_rows(rowwise(self.lines), self.sorting_tasks)

    def live_rows(self, rowwise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """:meth:`journal_rows` of the rows that are not void."""
        return self.journal_rows(lambda rows: rowwise(journal.live_journal(rows)))

    @cached_property
    def live(self) -> DataFrame:
        return journal.live_journal(self.journal)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.ingest_tank_ledger(self.tables.tank_ledger)

    @cached_property
    def rates(self) -> DataFrame:
        return catalog.current_rate(self.tables.shop_settings)

    @cached_property
    def purchases(self) -> DataFrame:
        return purchases.ingest_supply_purchases(self.tables.supply_purchases, self.rates)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.ingest_catalog(self.tables.catalog)

    # --- derived ----------------------------------------------------------------
    @cached_property
    def items(self) -> DataFrame:
        return items.explode_items(self.live)

    @cached_property
    def matched(self) -> DataFrame:
        return items.match_items(self.items, self.catalog)

    @cached_property
    def caps(self) -> DataFrame:
        return catalog.cap_sku(self.catalog)

    @cached_property
    def sku_costs(self) -> DataFrame:
        return purchases.sku_costs(self.purchases)

    @cached_property
    def product_units(self) -> DataFrame:
        return items.match_units(self.items, self.catalog)

    @cached_property
    def sku_units(self) -> DataFrame:
        return items.sku_units(self.product_units, self.catalog)

    @cached_property
    def litre_cost(self) -> DataFrame:
        return ledger.latest_litre_cost(self.ledger, self.rates)


class TypedBooks(Books):
    """The same tables read from the typed, partitioned tables that ``ingest_all_job`` writes.

    ``typed`` holds ``journal``, ``tank_ledger``, ``supply_purchases``,
    ``catalog`` and ``rates``; ``forms`` holds the form tables (tickets, entries,
    counts, requests).  The journal has a ``month`` column by which its
    files are sorted, so date-ranged reports skip other months at the scan.
    """

    def __init__(self, spark: SparkSession, typed: str, forms: str):
        super().__init__(spark, forms)
        self.typed = typed.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        df = existing_table(self.spark, f"{self.typed}/{name}")
        if df is None:
            df = self._without_rows(name)
        return df.withColumn("store_id", df["store_id"].cast("bigint"))

    def _without_rows(self, name: str) -> DataFrame:
        """The table of an export without rows, which leaves no file that tells its columns."""
        def sheet(table: str) -> DataFrame:
            return self.spark.createDataFrame([], RAW[table])

        rates = catalog.current_rate(sheet("shop_settings"))
        tables = {
            "journal": lambda: journal.ingest_journal(sheet("journal")),
            "tank_ledger": lambda: ledger.ingest_tank_ledger(sheet("tank_ledger")),
            "supply_purchases": lambda: purchases.ingest_supply_purchases(sheet("supply_purchases"), rates),
            "catalog": lambda: catalog.ingest_catalog(sheet("catalog")),
            "settings": lambda: sheet("shop_settings"),
            "rates": lambda: rates,
        }
        return tables[name]().withColumns({"origin": F.lit(EXPORTED), "month": F.lit(None).cast("date")})

    @cached_property
    def journal(self) -> DataFrame:
        return self._read("journal")

    @property
    def lines(self) -> DataFrame:
        return self.journal

    def journal_rows(self, rowwise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return rowwise(self.journal)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("tank_ledger")

    @cached_property
    def rates(self) -> DataFrame:
        return self._read("rates")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._read("supply_purchases")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._read("catalog")
