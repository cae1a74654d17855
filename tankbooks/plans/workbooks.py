"""Load every shop's own workbook into the typed tables, and report what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tankbooks.plans.books import TypedBooks
from tankbooks.plans.jobs import write_typed_tables
from tankbooks.session import fresh_folder
from tankbooks.sources.schemas import RAW
from tankbooks.sources.workbooks import read_workbooks
from tankbooks.sources.writers import EXPORTED


def load_workbooks(spark: SparkSession, workbooks: str, typed: str, shop: int | None = None) -> DataFrame:
    """Load the workbooks below ``workbooks``, or that of one shop, into the typed tables under ``typed``.

    A shop's rows replace those it sent before.  Returns one row per shop and sheet: rows in
    its files, rows now in the table, those without a readable date, and the sum of their
    amounts (the exchange rate for settings).
    """
    staged = fresh_folder(spark, "workbooks")
    sales = Observation()
    for table in RAW:
        rows = read_workbooks(spark, workbooks, table, shop)
        if table == "journal":
            rows = rows.observe(sales, F.count("*").alias("rows"))
        rows.write.parquet(f"{staged}/{table}")
    raw = {table: spark.read.schema(schema).parquet(f"{staged}/{table}") for table, schema in RAW.items()}
    write_typed_tables(raw, typed, sales.get["rows"])
    books = TypedBooks(spark, typed, workbooks)
    loaded = {
        "journal": (books.journal.where(F.col("origin") == EXPORTED), "sale_date", "amount"),
        "tank_ledger": (books.ledger.where(F.col("origin") == EXPORTED), "entry_date", "cost_ves"),
        "supply_purchases": (books.purchases.where(F.col("origin") == EXPORTED), "purchase_date", "cost_ves"),
        "catalog": (books.catalog, None, "price_ves"),
        "shop_settings": (books.rates, None, "rate"),
    }

    def arrived(table: str) -> DataFrame:
        rows, date, amount = loaded[table]
        undated = F.lit(None).cast("long") if date is None else F.count_if(F.col(date).isNull())
        sent = raw[table].groupBy("store_id").agg(F.count("*").alias("raw_rows"))
        kept = rows.groupBy("store_id").agg(
            F.count("*").alias("loaded_rows"), undated.alias("undated_rows"), F.sum(amount).cast("double").alias("total")
        )
        none = F.lit(None if date is None else 0).cast("long")
        return sent.join(kept, "store_id", "left").select(
            "store_id", F.lit(table).alias("sheet"), "raw_rows", F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
            F.coalesce("undated_rows", none).alias("undated_rows"), F.coalesce("total", F.lit(0.0)).alias("total"),
        )

    return reduce(DataFrame.unionByName, map(arrived, RAW))
