"""Reports whose result has no SQL statement: checked against brute force on rows built here.

All shop rows below are made up for the test.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tankbooks.operators import forecast, items
from tankbooks.plans import reports
from tankbooks.sources.headers import resolve_headers


def test_approx_product_ranking_share_rule(spark):
    rng = random.Random(11)
    names = ["Recarga Botellón 20L"] * 50 + ["Tapa"] * 20 + [f"Raro {i}" for i in range(300)]
    rows = [(i, 0, 1, None, rng.randint(1, 5), rng.choice(names), None) for i in range(5000)]
    it = spark.createDataFrame(rows, "row_id long, pos int, store_id long, sale_date date, qty long, name string, raw_name string")
    got = {r["name"]: r["units_est"] for r in items.approx_product_ranking(it).collect()}
    totals = {}
    for r in rows:
        totals[r[5]] = totals.get(r[5], 0) + r[4]
    all_units = sum(totals.values())
    for name, units in totals.items():
        share = units / all_units
        if share >= 0.01:
            assert got[name] == pytest.approx(units, rel=0.01)
        if share < 0.005:
            assert name not in got


def test_runout_forecast_against_hand_figures(spark):
    as_of = dt.date(2024, 12, 31)
    # Shop 1 draws 100 litres a day for the last 28 days; shop 2 drew nothing; shop 3 is already low.
    journal = spark.createDataFrame(
        [(i, 1, as_of - dt.timedelta(days=i % 28), Decimal(100), "Activa") for i in range(28)]
        + [(100, 1, as_of - dt.timedelta(days=3), Decimal(999), "Pendiente")]
        + [(200, 3, as_of, Decimal(10), "Activa")],
        "row_id long, store_id long, sale_date date, litres decimal(18,4), status string",
    )
    ledger_rows = spark.createDataFrame(
        [(1, 1, as_of - dt.timedelta(days=5), Decimal(5000), "Cisterna"),
         (2, 2, as_of - dt.timedelta(days=40), Decimal(3000), "Cisterna"),
         (3, 3, as_of - dt.timedelta(days=1), Decimal(100), "Cisterna")],
        "row_id long, store_id long, entry_date date, litres decimal(18,4), concept string",
    )
    got = {r["store_id"]: r for r in forecast.tank_runout_forecast(journal, ledger_rows, as_of).collect()}
    # Shop 1: level 5000 - 2800 = 2200; after 20 days it is 200, and a day later below.
    assert got[1]["daily_draw_litres"] == pytest.approx(100) and got[1]["days_to_low"] == 21
    assert got[1]["runout_date"] == as_of + dt.timedelta(days=21)
    assert got[1]["deliveries"] == 1
    earlier = as_of - dt.timedelta(days=10)
    past = {r["store_id"]: r["level"] for r in forecast.tank_runout_forecast(journal, ledger_rows, earlier).collect()}
    assert past[1] == -1800 and past[2] == 3000  # 18 days drawn, the delivery still to come
    assert got[2]["days_to_low"] is None and got[2]["runout_date"] is None
    assert got[3]["days_to_low"] == 0 and got[3]["runout_date"] == as_of


def test_resolve_headers_aliases(spark):
    # Made-up sheet exports under old header names.
    ledger_raw = spark.createDataFrame(
        [("2024-01-01", "08:00", "2000", "400", "Pedro", "40")],
        "Fecha string, Hora string, Litros string, Costo_Divisa string, Notas string, Tasa_Cambio string",
    )
    out = resolve_headers(ledger_raw, "tank_ledger").first()
    assert (out["entry_date"], out["cost_ves"], out["concept"], out["rate"]) == ("2024-01-01", "400", "Pedro", "40")
    catalog_raw = spark.createDataFrame(
        [("Tapa", "T1", "7,5", "0", "Envases", "x.png", "sí")],
        "Producto string, `Código (SKU)` string, Precio_Actual string, Litros string, `Categoría` string, "
        "imagen string, `Controla Stock?` string",
    )
    c = resolve_headers(catalog_raw, "catalog").first()
    assert (c["sku"], c["category"], c["image"], c["tracks_stock"]) == ("T1", "Envases", "x.png", "sí")
    bare = spark.createDataFrame([("Hielo", "50")], "Producto string, Precio_Actual string")
    b = resolve_headers(bare, "catalog").first()
    assert (b["sku"], b["category"], b["tracks_stock"]) == ("Hielo", "💧 Productos Generales", "NO")
    ten = spark.createDataFrame(
        [("2024-01-01", "09:00", "Ana", "1x Tapa", "5", "VES", "50", "Efectivo", "N/A", "0")],
        "Fecha string, Hora string, Vendedor string, Detalles_Compra string, Monto string, Moneda string, "
        "T string, Metodo_Pago string, R string, Total_Litros string",
    )
    j = resolve_headers(ten, "journal").first()
    assert j["status"] is None and j["rate"] == "50" and j["reference"] == "N/A"
    purchases_raw = spark.createDataFrame([("2024-01-01", "09:00", "b20", "3", "10", "")],
                                          "Fecha string, Hora string, Item string, Cantidad string, Costo_Bs string, Tasa_Cambio string")
    p = resolve_headers(purchases_raw, "supply_purchases").first()
    assert p["sku"] == "b20" and p["purchase_time"] == "09:00"


def test_traffic_of_a_date_range_adds_up_to_the_rows_of_the_range(spark, sf001):
    rows = reports.business_hours(spark, sf001).filter("to_date(ts) between '2024-03-01' and '2024-03-31'").count()
    assert rows > 0
    counts = reports.traffic_counts(spark, sf001, "2024-03-01", "2024-03-31")
    hourly = reports.hourly_traffic(spark, sf001, "2024-03-01", "2024-03-31")
    assert [df.agg({"n": "sum"}).first()[0] for df in (counts, hourly)] == [rows, rows]
