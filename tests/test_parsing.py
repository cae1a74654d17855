"""Lenient cell parsing: plain decimals, calendar dates, integers and times of day."""

import datetime as dt

from tankbooks.functions.clock import day_ts, hour_label, weekday_es
from tankbooks.functions.text import contains_ci, parse_decimal, parse_decimal_comma, parse_int, parse_ymd_date, strip_ws
from pyspark.sql import functions as F


def values(spark, col_fn, texts, dtype="string"):
    df = spark.createDataFrame([(t,) for t in texts], f"t {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("t"))).collect()]


def test_plain_decimal(spark):
    texts = ["12", " 12.50 ", "-3.25", "+4", "7,5", "n/d", "", None, "1e3", "5.", ".5", "NaN", "1 000"]
    got = values(spark, parse_decimal, texts)
    assert [None if v is None else float(v) for v in got] == [
        12, 12.5, -3.25, 4, None, None, None, None, None, None, None, None, None
    ]
    assert float(values(spark, parse_decimal_comma, ["7,5"])[0]) == 7.5


def test_dates(spark):
    texts = ["2024-01-05", "2024-1-5", " 2024-02-29 ", "2023-02-29", "05/01/2024", "ayer", "", None, "12024-1-1", "2024-13-01", "0000-1-1", "0010-1-1", "2000-10-10"]
    got = values(spark, parse_ymd_date, texts)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 2, 29), *[None] * 8, dt.date(10, 1, 1), dt.date(2000, 10, 10)]


def test_integers(spark):
    assert values(spark, parse_int, ["12", " 12 ", "12.0", "-3", "x", None]) == [12, 12, None, -3, None, None]


def test_strip_and_contains(spark):
    assert values(spark, strip_ws, ["\t a b \n", None]) == ["a b", None]
    got = values(spark, lambda c: contains_ci(c, "móvil", "movil"), ["Pago MÓVIL", "pago movil", "Pago Movíl", None])
    assert got == [True, True, False, False]


def test_times_of_day(spark):
    df = spark.createDataFrame(
        [("9:05",), ("09:05:30",), ("21:59",), ("24:00",), ("12:60",), ("7:5",), (" 13:00 ",), (None,), ("noche",)],
        "t string",
    ).withColumn("d", F.lit(dt.date(2024, 1, 1)))
    got = [r[0] for r in df.select(day_ts("d", "t")).collect()]
    assert got == [
        dt.datetime(2024, 1, 1, 9, 5), dt.datetime(2024, 1, 1, 9, 5, 30), dt.datetime(2024, 1, 1, 21, 59),
        None, None, None, dt.datetime(2024, 1, 1, 13, 0), None, None,
    ]


def test_weekday_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 9), (dt.date(2024, 1, 7), 12), (dt.date(2024, 1, 3), 21)], "d date, h int")
    got = [(r[0], r[1]) for r in df.select(weekday_es("d"), hour_label("h")).collect()]
    assert got == [("Lunes", "9:00 AM"), ("Domingo", "12:00 PM"), ("Miércoles", "9:00 PM")]
