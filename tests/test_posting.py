"""Posting checkout tickets and forms: every posting mode, every validation rule.

All tickets, lines and forms here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tankbooks.operators import posting
from tankbooks.sources.schemas import FORM_ENTRIES, TICKET_LINES, TICKETS

TS = dt.datetime(2024, 3, 4, 10, 15, 0)
D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    catalog = spark.createDataFrame(
        [
            (1, "Recarga Botellón 20L", "R20", D(25), D(20), 1),
            (1, "Tapa", "T01", D("7.5"), D(0), 2),
            (1, "Botellón Nuevo", "B20", D(300), D(20), 3),
        ],
        "store_id long, name string, sku string, price_ves decimal(18,4), litres decimal(18,4), position long",
    ).withColumn("tracks_stock", F.col("sku") != "R20")
    rates = spark.createDataFrame([(1, 50.0)], "store_id long, rate double")

    def t(tid, method1, amount1, ref1="", is_mixed=False, method2=None, amount2=None, ref2=None,
          change=0, deferred=False, customer=None):
        return (tid, 1, TS, "Ana", is_mixed, method1, D(amount1), ref1, method2,
                None if amount2 is None else D(amount2), ref2, D(change), deferred, customer)

    tickets = spark.createDataFrame(
        [
            t(1, "Efectivo", 50),
            t(2, "Divisa", 10, change=135),
            t(3, "Pago Móvil", 60, "111", True, "Punto de Venta", 40, "222"),
            t(4, "Efectivo", 75, deferred=True, customer="Sol"),
            t(5, "Efectivo", 20, is_mixed=True, method2="Divisa", amount2=1, deferred=True, customer="Mar"),
            t(6, "Efectivo", 10),
            t(7, "Efectivo", 10),
            t(8, "Pago Móvil", 10, ref1="12345678901"),
            t(9, "Efectivo", 10, deferred=True, customer="  "),
            t(10, "Efectivo", 10, deferred=True, customer="Sol"),
            t(11, "Punto de Venta", 10, ref1=" "),
            t(12, "Efectivo", 10, "", True, "Pago Móvil", 0, None),
            t(13, "Efectivo", 10),
            t(14, "Divisa", 1),
        ],
        TICKETS,
    )
    lines = spark.createDataFrame(
        [
            (1, "Recarga Botellón 20L", 2, 0),
            (2, "Botellón Nuevo", 1, 0),
            (2, "Tapa", 2, 0),
            (3, "Recarga Botellón 20L", 4, 0),
            (4, "Recarga Botellón 20L", 3, 2),
            (5, "Recarga Botellón 20L", 1, 1),
            (6, "Tapa", 0, 0),
            (7, "tapa", 1, 0),
            (8, "Tapa", 1, 0),
            (9, "Tapa", 1, 1),
            (10, "Tapa", 1, 0),
            (11, "Tapa", 1, 0),
            (12, "Tapa", 1, 0),
            (14, "Recarga Botellón 20L", 2, 0),
        ],
        TICKET_LINES,
    )
    facts = posting.ticket_facts(tickets, lines, catalog)
    return {"catalog": catalog, "rates": rates, "tickets": tickets, "lines": lines, "facts": facts}


def test_validation_rules(shop):
    got = {r["ticket_id"]: r["error"] for r in posting.validate_tickets(shop["tickets"], shop["facts"]).collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: None, 5: None,
        6: "empty", 7: "unknown_product", 8: "out_of_range", 9: "no_customer",
        10: "nothing_pending", 11: "missing_reference", 12: "missing_split_reference", 13: "empty",
        14: None,
    }


def test_pricing_and_default_tender(shop):
    priced = {r["ticket_id"]: r for r in posting.price_tickets(shop["tickets"], shop["facts"]).collect()}
    assert priced[2]["items"] == "2x Tapa, 1x Botellón Nuevo"
    assert priced[2]["total_ves"] == D(315) and priced[2]["litres"] == D(20)
    dflt = {r["ticket_id"]: r["default_amount"] for r in posting.default_tender(shop["tickets"], shop["facts"]).collect()}
    assert dflt[1] == D(50) and dflt[2] == D(0) and dflt[3] == D(0) and dflt[14] == D(1)


def test_split_deferred(shop):
    split = {r["ticket_id"]: r for r in posting.split_deferred(shop["tickets"], shop["facts"]).collect()}
    assert (split[4]["items_now"], split[4]["litres_now"]) == ("1x Recarga Botellón 20L", D(20))
    assert (split[4]["items_later"], split[4]["litres_later"]) == ("2x Recarga Botellón 20L", D(40))
    assert split[5]["items_now"] is None and split[5]["litres_now"] == D(0)


def test_post_tickets_rows(shop):
    rows = posting.post_tickets(shop["tickets"], shop["lines"], shop["catalog"], shop["rates"]).collect()
    got = {
        (r["ticket_id"], r["line_no"]): (r["details"], float(r["amount"]), r["currency"], r["method"],
                                         r["reference"], float(r["litres"]), r["status"])
        for r in rows
    }
    assert got == {
        (1, 1): ("2x Recarga Botellón 20L", 50, "VES", "Efectivo", "N/A", 40, "Activa"),
        (2, 1): ("2x Tapa, 1x Botellón Nuevo", 10, "USD", "Divisa", "N/A", 20, "Activa"),
        (2, 2): ("Vuelto (2x Tapa, 1x Botellón Nuevo)", -135, "VES", "Efectivo", "Salida Caja", 0, "Activa"),
        (3, 1): ("4x Recarga Botellón 20L", 60, "VES", "Pago Móvil", "111", 80, "Activa"),
        (3, 2): ("Complemento Mixto", 40, "VES", "Punto de Venta", "222", 0, "Activa"),
        (4, 1): ("1x Recarga Botellón 20L (Cobro incl. Pendientes)", 75, "VES", "Efectivo", "N/A", 20, "Activa"),
        (4, 2): ("2x Recarga Botellón 20L (Cliente: Sol)", 0, "VES", "Adelantado", "N/A", 40, "Pendiente"),
        (5, 1): ("1x Recarga Botellón 20L (Cliente: Mar)", 20, "VES", "Efectivo", "N/A", 20, "Pendiente"),
        (5, 2): ("Complemento Mixto", 1, "USD", "Divisa", "N/A", 0, "Pendiente"),
        (14, 1): ("2x Recarga Botellón 20L", 1, "USD", "Divisa", "N/A", 40, "Activa"),
    }
    r = rows[0]
    assert (str(r["sale_date"]), r["sale_time"], r["rate"]) == ("2024-03-04", "10:15:00", 50.0)


def test_posting_property_litres_and_money(shop):
    """Posted litres equal cart litres; posted amounts equal tenders less change."""
    rows = posting.post_tickets(shop["tickets"], shop["lines"], shop["catalog"], shop["rates"])
    per = {r["ticket_id"]: (float(r["l"]), float(r["a"])) for r in
           rows.groupBy("ticket_id").agg(F.sum("litres").alias("l"), F.sum("amount").alias("a")).collect()}
    priced = {r["ticket_id"]: float(r["litres"]) for r in posting.price_tickets(shop["tickets"], shop["facts"]).collect()}
    for tid, (litres, _) in per.items():
        assert litres == priced[tid]
    assert per[2][1] == 10 - 135 and per[3][1] == 100


def forms(spark, rows):
    return spark.createDataFrame(rows, FORM_ENTRIES)


def test_ledger_forms(spark, shop):
    f = forms(spark, [
        (1, 1, TS, "delivery", D(2000), D(900), None, "Cisterna Sur", None, None, None, None),
        (2, 1, TS, "delivery", D(1999), D(900), None, "small", None, None, None, None),
        (3, 1, TS, "delivery", D(5000), D(-1), None, "negative", None, None, None, None),
        (4, 1, TS, "expense", None, D(10), "USD", "sueldo", None, None, None, None),
        (5, 1, TS, "expense", None, D(0), "VES", "zero", None, None, None, None),
        (6, 1, TS, "deposit", None, D(100), "VES", "Depósito en Cuenta", "77", None, None, None),
        (7, 1, TS, "deposit", None, D(2), "USD", None, None, None, None, None),
        (8, 1, TS, "purchase", None, D(10), "USD", None, None, "T01", 5, None),
        (9, 1, TS, "purchase", None, D(10), "VES", None, None, "R20", 5, None),
        (10, 1, TS, "purchase", None, D(10), "VES", None, None, "T01", 0, None),
        (11, 2, TS, "delivery", D(3000), D(1), None, None, None, None, None, None),
    ])
    deliv = {r["entry_id"]: r for r in posting.post_deliveries(f, shop["rates"]).collect()}
    assert set(deliv) == {1, 11}
    assert deliv[1]["concept"] == "Cisterna Sur" and deliv[11]["concept"] == "" and deliv[11]["rate"] == 60.0
    exp = {r["entry_id"]: r for r in posting.post_expenses(f, shop["rates"]).collect()}
    assert set(exp) == {4} and exp[4]["cost_ves"] == D(500) and exp[4]["concept"] == "GASTO/NÓMINA: sueldo"
    dep = {r["entry_id"]: r for r in posting.post_deposits(f, shop["rates"]).collect()}
    assert dep[6]["concept"] == "DEPÓSITO: Depósito en Cuenta (Ref: 77)" and dep[7]["concept"] == "DEPÓSITO:  (Ref: )"
    assert dep[7]["cost_ves"] == D(100)
    stocked = shop["catalog"].filter("tracks_stock").select("store_id", "sku", "name")
    pur = {r["entry_id"]: r for r in posting.post_purchases(f, stocked, shop["rates"]).collect()}
    assert set(pur) == {8} and pur[8]["cost_ves"] == D(500) and pur[8]["purchase_time"] == "10:15:00"


def test_calibrations_bring_level_to_reading(spark, shop):
    f = forms(spark, [
        (1, 1, TS, "reading", None, None, None, None, None, None, None, D(3700)),
        (2, 1, TS + dt.timedelta(hours=1), "reading", None, None, None, None, None, None, None, D(3750)),
        (3, 1, TS + dt.timedelta(hours=2), "reading", None, None, None, None, None, None, None, D(3750)),
        (4, 2, TS, "reading", None, None, None, None, None, None, None, D(10)),
        (5, 1, TS, "reading", None, None, None, None, None, None, None, None),
    ])
    levels = spark.createDataFrame([(1, D(3720))], "store_id long, level decimal(28,4)")
    got = {r["entry_id"]: (float(r["litres"]), r["concept"]) for r in posting.post_calibrations(f, levels, shop["rates"]).collect()}
    assert got == {
        1: (-20.0, "MERMA/CALIBRACIÓN: Faltante de agua"),
        2: (50.0, "AJUSTE/CALIBRACIÓN: Sobrante detectado"),
        4: (10.0, "AJUSTE/CALIBRACIÓN: Sobrante detectado"),
    }
    # After appending, each shop's level equals its last reading.
    assert 3720 + got[1][0] + got[2][0] == 3750
