"""The owner's dashboard of all shops, written for a day from books that are cleaned already."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tankbooks.operators import dashboard
from tankbooks.plans.books import Books, TypedBooks
from tankbooks.plans.jobs import ingest_all_job
from tankbooks.session import fresh_folder

AS_OF = "2024-12-31"


def write_dashboard(books: Books, table: str, as_of: str = AS_OF) -> DataFrame:
    """Write the dashboard for ``as_of`` below ``table`` and return it; a rerun replaces that day's.

    Several figures start from the sums per item name, so those few rows are written once
    and read by each, instead of the journal.
    """
    spark, day = books.spark, dt.date.fromisoformat(as_of)
    sums, path = dashboard.sales_by_item(books.journal, day), fresh_folder(spark, "sales-by-item")
    sums.write.parquet(path)
    sales = spark.read.schema(sums.schema).parquet(path)
    shops = dashboard.owner_dashboard(sales, books.ledger, books.purchases, books.catalog, books.rates, day)
    shops.write.mode("overwrite").parquet(f"{table}/as_of={as_of}")
    return spark.read.schema(shops.schema).parquet(f"{table}/as_of={as_of}")


def owner_dashboard(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """One row per shop with the headline figure of every screen, from the folder's exports."""
    typed = fresh_folder(spark, "books")
    ingest_all_job(spark, folder, typed)
    return write_dashboard(TypedBooks(spark, typed, folder), fresh_folder(spark, "dashboard"), as_of)
