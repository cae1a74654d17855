"""Properties of the books that must hold whatever the data and the partitioning."""

import datetime as dt

from tankbooks.operators import journal, ledger
from tankbooks.plans import reports
from tests.compare import spark_rows


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ["daily_summary", "method_totals", "product_ranking", "tank_level", "delivery_history",
             "traffic_heatmap", "profit_and_loss", "post_tickets"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            for n in names:
                df = getattr(reports, n)(spark, folder)
                results.setdefault(n, []).append(spark_rows(df, df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n, (a, b) in results.items():
        assert a == b, n


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    got = {}
    try:
        for tz in ("UTC", "America/Caracas", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for n in ("post_tickets", "apply_status_requests", "business_hours"):
                df = getattr(reports, n)(spark, folder)
                got.setdefault(n, []).append(spark_rows(df, df.columns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n, runs in got.items():
        assert all(r == runs[0] for r in runs), n
