"""Numbering rows within a key without a per-key window, on a skewed made-up table."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tankbooks.operators.ranking import number_within


def test_number_within_equals_row_number(spark):
    rng = random.Random(3)
    # One key holds about a third of the rows, as a hot shop would.
    rows = [(0 if rng.random() < 0.35 else rng.randint(1, 20), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long, id long").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r["k"], r["id"]): r["rank"] for r in number_within(df, ["k"], order).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {(r["k"], r["id"]): r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
