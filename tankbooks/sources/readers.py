"""Readers for sheet exports and form tables.

Sheet exports are read with an explicit all-text schema: no type inference, so
a cell like '7,5' or 'n/d' reaches the parser as typed, and a large export is
never scanned twice to guess types.  Parquet readers project only the columns
an operator uses, so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tankbooks.sources.headers import resolve_headers
from tankbooks.sources.schemas import FORM_ENTRIES, RAW, TICKET_LINES, TICKETS

# Row ids set aside for one shop; they also hold the ids of a file read in 512 parts.
SHOP_IDS = 2**42

FORM_SCHEMAS = {"tickets": TICKETS, "ticket_lines": TICKET_LINES, "form_entries": FORM_ENTRIES}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    The five sheets are read with their all-text schema and the form tables
    with theirs; any other table is read as stored.
    """
    path = os.path.join(folder, f"{name}.parquet")
    schema = RAW.get(name) or FORM_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        stored = spark.read.parquet(path).schema
        if all(f.name in stored.names for f in schema.fields):
            return spark.read.parquet(path).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
            )
        return resolve_headers(reader.parquet(path), name) if name in RAW else reader.parquet(path)
    return reader.parquet(path)


def _json_columns(spark: SparkSession, path: str) -> StructType:
    """Text columns for the keys of a JSON-lines export, in the order its fullest line has them.

    Schema inference would sort them by name, and some columns are known by position only.
    """
    keys = spark.read.text(path).select(F.json_object_keys("value").alias("keys"))
    found = keys.agg(
        F.max_by("keys", F.size("keys")).alias("fullest"), F.flatten(F.collect_set("keys")).alias("others")
    ).first()
    return StructType([StructField(k, StringType()) for k in dict.fromkeys([*(found.fullest or []), *found.others])])


def read_export(
    spark: SparkSession, path: str, table: str, fmt: str = "csv", store_id: int | None = None
) -> DataFrame:
    """Read a sheet export (CSV with a header row, JSON lines, or Parquet) as canonical text columns.

    No type inference.  Headers are resolved by :func:`resolve_headers`.  When the
    export has no ``row_id``, the sheet position is taken from the read order with
    ``monotonically_increasing_id``, which increases along a file.  Several files are
    read in no fixed order, so they need a ``row_id`` column; without it they are
    refused.  A one-shop export without a ``store_id`` column gets ``store_id``, and its
    new row ids start at ``store_id * SHOP_IDS``, so shops never share one.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    elif fmt == "json":
        raw = spark.read.schema(_json_columns(spark, path)).json(path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    out = resolve_headers(raw, table)
    if "store_id" not in raw.columns and store_id is not None:
        out = out.withColumn("store_id", F.lit(store_id).cast("bigint"))
    if "row_id" not in raw.columns:
        if len(raw.inputFiles()) > 1:
            raise ValueError(f"{path} has several files and no row_id column to order their rows")
        out = out.withColumn("row_id", F.monotonically_increasing_id() + 1 + (store_id or 0) * SHOP_IDS)
    return out


# Sheet names of a shop's workbook export, by canonical table.
WORKBOOK_SHEETS = {
    "journal": "sales",
    "tank_ledger": "ledger",
    "supply_purchases": "purchases",
    "catalog": "products",
    "shop_settings": "settings",
}


def read_workbook(
    spark: SparkSession, folder: str, fmt: str = "csv", store_id: int | None = None
) -> dict[str, DataFrame]:
    """The five sheets of a workbook export folder (``sales.csv``, ``ledger.csv`` …) as canonical text tables."""
    ext = {"csv": "csv", "json": "json", "parquet": "parquet"}[fmt]
    return {
        table: read_export(spark, os.path.join(folder, f"{sheet}.{ext}"), table, fmt, store_id)
        for table, sheet in WORKBOOK_SHEETS.items()
    }


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).journal``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
