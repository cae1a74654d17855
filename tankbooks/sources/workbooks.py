"""Read one sheet from the workbooks of all shops at once, whatever headers each file has.

A shop's workbook is the folder ``store_id=<id>``, with a folder ``sheet=<name>`` of one or
more CSV files for each sheet (:data:`WORKBOOK_SHEETS` has the names).  Every file begins with
its own header row.  A first pass finds these rows, which tell where each column lies in which
file; the second reads the cells by position, so thousands of shops need no job of their own.
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankbooks.session import fresh_folder
from tankbooks.sources.headers import ALIASES, DEFAULTS, header_sources
from tankbooks.sources.readers import SHOP_IDS, WORKBOOK_SHEETS
from tankbooks.sources.schemas import RAW

#: Row ids for one file; a shop's ids hold 512 files.
FILE_IDS = 2**33
FILES = "file string, store_id long, number int, headers array<string>, places array<int>"


def _header_rows(lines: DataFrame, table: str) -> DataFrame:
    """One row per file with its headers, and the place of each canonical column among them."""
    names = sorted({name for accepted in ALIASES[table].values() for name in accepted})

    @F.udf("headers array<string>, places array<int>")
    def read_headers(line):
        headers = next(csv.reader([line.lstrip("\ufeff")]))
        if not set(names) & set(headers):
            return None
        return [h or None for h in headers], [None if h is None else headers.index(h) for h in header_sources(headers, table).values()]

    # Few other lines name a column, so hardly any are sorted for the aggregate.
    naming = lines.where(F.exists(F.array(*map(F.lit, names)), lambda n: F.contains("value", n)))
    start = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    first = naming.select("value", F.col("_metadata.file_path").alias("file"), start.alias("start")).groupBy("file").agg(
        F.min_by("value", "start").alias("line")
    )
    store = F.regexp_extract("file", "/store_id=([0-9]+)/", 1).cast("long")
    in_shop = Window.partitionBy("store_id").orderBy("file")
    return (
        first.select("file", store.alias("store_id"), read_headers("line").alias("found"))
        .select("file", "store_id", (F.row_number().over(in_shop) - 1).alias("number"), "found.*")
    )


def read_workbooks(spark: SparkSession, folder: str, table: str, shop: int | None = None) -> DataFrame:
    """The sheet ``table`` of every workbook below ``folder``, or of one shop's, as canonical text columns.

    Without a ``row_id`` column, rows are numbered by file name and position within their
    shop.  A file without a known header is refused.
    """
    path = f"{folder.rstrip('/')}/store_id={'*' if shop is None else shop}/sheet={WORKBOOK_SHEETS[table]}"
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:  # no shop has this sheet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RAW[table])
    found = fresh_folder(spark, "headers")
    _header_rows(lines, table).write.parquet(found)
    files = spark.read.schema(FILES).parquet(found)
    width = files.agg(F.coalesce(F.max(F.size("headers")), F.lit(1))).first()[0]
    columns = [f"c{i}" for i in range(width)]
    rows = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        .options(header=False, multiLine=True, escape='"', nullValue="\0")  # an empty text in quotes isn't NULL
        .csv(path)
        .select(F.array(*columns).alias("cells"), F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
        .join(files, "file", "left")
    )
    refused = F.raise_error(F.concat(F.lit("no known header in "), "file"))
    headers = F.when(F.col("places").isNull(), refused).otherwise(F.col("headers"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get(headers, i))
    data = rows.where(~F.col("cells").eqNullSafe(padded))

    def cell(at: int, name: str) -> Column:
        place = F.get("places", F.lit(at))
        return F.when(place.isNull(), F.lit(DEFAULTS.get((table, name)))).otherwise(F.get("cells", place))

    numbered = F.col("store_id") * SHOP_IDS + F.col("number") * FILE_IDS + F.col("place") % FILE_IDS
    ids = {"row_id": F.coalesce(cell(0, "row_id").cast("long"), numbered), "store_id": F.col("store_id")}
    return data.select(*(ids.get(name, cell(at, name)).alias(name) for at, name in enumerate(RAW[table].names)))
