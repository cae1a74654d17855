"""The owner's dashboard shows the figures that the single reports give."""

import os

import pytest
from pyspark.sql import functions as F

from tankbooks.operators import dashboard
from tankbooks.plans import reports
from tankbooks.plans.books import Books
from tankbooks.plans.dashboard import owner_dashboard, write_dashboard
from tests.compare import norm

DAY, WEEK = "2024-12-31", ("2024-12-24", "2024-12-31")


def figures(df, *columns):
    return {row["store_id"]: tuple(norm(row[c]) for c in columns) for row in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_figure_is_that_of_its_own_report(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    board = owner_dashboard(spark, path)
    rows = board.collect()
    busy = reports.business_hours(spark, path, *WEEK).groupBy("store_id", "hour").agg(F.count("*").alias("n"))
    want = {
        ("level", "is_low"): (reports.tank_level(spark, path), (0.0, True)),
        ("pending_orders",): (reports.pending_deliveries(spark, path).groupBy("store_id").agg(F.count("*").alias("pending_orders")), (0,)),
        ("day_usd", "day_transactions"): (
            reports.daily_summary(spark, path).where(F.col("day") == DAY)
            .select("store_id", F.col("total_usd").alias("day_usd"), F.col("transactions").alias("day_transactions")), (0.0, 0),
        ),
        ("week_profit_usd",): (reports.profit_and_loss(spark, path, *WEEK).withColumnRenamed("profit_usd", "week_profit_usd"), (0.0,)),
        ("best_seller",): (reports.product_ranking(spark, path, *WEEK).where("rank = 1").withColumnRenamed("name", "best_seller"), (None,)),
        ("cash_usd",): (reports.cash_position(spark, path), (0.0,)),
        ("products_out",): (reports.stock_board(spark, path).where("on_hand <= 0").groupBy("store_id").agg(F.count("*").alias("products_out")), (0,)),
        ("busiest_hour",): (busy.groupBy("store_id").agg((-F.max(F.struct("n", -F.col("hour")))["col2"]).alias("busiest_hour")), (None,)),
    }
    shops = set(figures(reports.cash_position(spark, path)))
    assert len(rows) == len(shops) and {row["store_id"] for row in rows} == shops
    for columns, (report, missing) in want.items():
        found = figures(report, *columns)
        for row in rows:
            got, expected = [norm(row[c]) for c in columns], found.get(row["store_id"], missing)
            assert got == [pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in expected], (row["store_id"], columns)


def test_a_rerun_replaces_the_day_and_other_days_stay(spark, data_root, tmp_path):
    books = Books(spark, os.path.join(data_root, "sf0.001"))
    first = write_dashboard(books, str(tmp_path)).count()
    write_dashboard(books, str(tmp_path), "2024-06-30")
    write_dashboard(books, str(tmp_path))
    days = spark.read.parquet(str(tmp_path)).groupBy("as_of").count().collect()
    assert [row["count"] for row in days] == [first, first]


def test_all_sales_figures_come_from_one_scan_of_the_journal(spark, data_root):
    import datetime as dt

    journal = Books(spark, os.path.join(data_root, "sf0.001")).journal
    plan = dashboard.sales_by_item(journal, dt.date(2024, 12, 31))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
