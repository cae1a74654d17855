"""A small one-shop workbook exported as CSV with Spanish headers, and its hand-worked figures.

The workbook rows are made up for the test.  They cover a change row, a split
payment, a part-deferred ticket, a void, a hand-typed 'Efectivo $', a delivered
order, an undated row, a calibration, a supplier whose name contains 'gasto',
a purchase without a rate and one with a rate of 0.
"""

import os

import pytest
from pyspark.sql import functions as F

from tankbooks.operators import catalog, finance, items, journal, ledger, purchases, traffic
from tankbooks.sources.readers import read_export

GOLDEN = os.path.join(os.path.dirname(__file__), "golden")


@pytest.fixture(scope="module")
def book(spark):
    def rd(name, table):
        return read_export(spark, os.path.join(GOLDEN, f"{name}.csv"), table, "csv", store_id=1)

    b = {}
    b["rates"] = catalog.current_rate(rd("settings", "shop_settings"))
    b["catalog"] = catalog.ingest_catalog(rd("products", "catalog"))
    b["journal"] = journal.ingest_journal(rd("sales", "journal"))
    b["live"] = journal.live_journal(b["journal"])
    b["ledger"] = ledger.ingest_tank_ledger(rd("ledger", "tank_ledger"))
    b["purchases"] = purchases.ingest_supply_purchases(rd("purchases", "supply_purchases"), b["rates"])
    b["items"] = items.explode_items(b["live"])
    b["matched"] = items.match_items(b["items"], b["catalog"])
    b["caps"] = catalog.cap_sku(b["catalog"])
    b["costs"] = purchases.sku_costs(b["purchases"])
    b["units"] = items.sku_units(b["matched"], b["catalog"])
    b["litre_cost"] = ledger.latest_litre_cost(b["ledger"], b["rates"])
    return b


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_headers_and_catalogue(book):
    cat = {r["name"]: r for r in book["catalog"].collect()}
    assert set(cat) == {"Recarga Botellón 20L", "Botellón Nuevo", "Tapa", "Hielo"}
    assert cat["Recarga Botellón 20L"]["position"] == 1
    assert float(cat["Recarga Botellón 20L"]["price_ves"]) == 25
    assert float(cat["Tapa"]["price_ves"]) == 7.5 and cat["Tapa"]["tracks_stock"]
    assert cat["Hielo"]["tracks_stock"] and cat["Hielo"]["category"] == ""
    assert one(book["rates"])["rate"] == 50
    assert one(book["caps"])["sku"] == "T01"


def test_purchase_costs_use_own_rate(book):
    got = sorted(r["cost_usd"] for r in book["purchases"].collect())
    assert got == pytest.approx([5, 10, 30, 50])


def test_live_and_pending(book):
    assert book["live"].count() == 10
    pend = journal.pending_deliveries(book["live"]).collect()
    assert [r["details"] for r in pend] == ["2x Recarga Botellón 20L (Cliente: Sol)"]


def test_tank_level(book):
    r = one(ledger.tank_level(book["ledger"], book["journal"]))
    assert (float(r["litres_in"]), float(r["litres_out"]), float(r["level"]), r["is_low"]) == (
        3900, 180, 3720, False
    )


def test_product_units_keep_till_quirks(book):
    got = {r["name"]: r["units"] for r in items.product_units(book["items"], "2024-01-01", "2024-01-01").collect()}
    assert got == {
        "Recarga Botellón 20L": 6,
        "Tapa": 4,
        "Botellón Nuevo": 1,
        "Hielo": 1,
        "Hielo)": 1,
        "Recarga Botellón 20L (Cobro incl. Pendientes)": 1,
    }


def test_sku_units_and_caps(book):
    units = {r["sku"]: r["units"] for r in book["units"].collect()}
    assert units == {"R20": 6, "B20": 1, "T01": 5, "H01": 2}
    usage = items.component_usage(book["matched"], book["caps"])
    with_caps = {r["sku"]: r["units"] for r in items.sku_units_with_caps(book["units"], usage).collect()}
    assert with_caps["T01"] == 6 and with_caps["B20"] == 1


def test_profit_cash_and_litres(book):
    b = book
    pnl = one(finance.profit_and_loss(b["journal"], b["ledger"], b["purchases"], b["rates"],
                                      "2024-01-01", "2024-01-02"))
    assert pnl["revenue_usd"] == pytest.approx(12.32)
    assert pnl["water_usd"] == pytest.approx(0)
    assert pnl["expenses_usd"] == pytest.approx(25)
    assert pnl["supplies_usd"] == pytest.approx(65)
    assert pnl["profit_usd"] == pytest.approx(-77.68)
    cash = one(finance.cash_position(b["journal"], b["ledger"], b["purchases"], b["rates"]))
    assert (cash["revenue_usd"], cash["outflow_usd"], cash["supplies_usd"], cash["cash_usd"]) == pytest.approx(
        (13.3, 33, 95, -114.7)
    )
    assert one(b["litre_cost"])["cost_per_litre_usd"] == pytest.approx(0.01)
    econ = one(finance.litre_economics(b["journal"], b["ledger"], b["purchases"], b["rates"], b["litre_cost"]))
    assert float(econ["litres"]) == 180
    assert econ["price_per_litre"] == pytest.approx(0.0738889, rel=1e-5)
    assert econ["markup_pct"] == pytest.approx(638.889, rel=1e-5)


def test_stock_and_prices(book):
    b = book
    board = {r["sku"]: r for r in finance.stock_board(b["catalog"], b["costs"], b["units"], b["rates"]).collect()}
    assert board["B20"]["on_hand"] == 19 and board["B20"]["markup_pct"] == pytest.approx(50)
    assert board["T01"]["on_hand"] == 95 and board["T01"]["markup_pct"] == pytest.approx(200)
    assert board["H01"]["on_hand"] == 18 and board["H01"]["markup_pct"] == pytest.approx(100)
    unit = finance.product_unit_cost(b["catalog"], b["costs"], b["litre_cost"], b["caps"])
    cost = {r["name"]: r["cost_usd"] for r in unit.collect()}
    assert cost["Recarga Botellón 20L"] == pytest.approx(0.2)
    assert cost["Botellón Nuevo"] == pytest.approx(4.25)
    assert cost["Tapa"] == pytest.approx(0.05) and cost["Hielo"] == pytest.approx(0)
    sug = {r["name"]: r for r in finance.price_suggestions(b["catalog"], unit, b["rates"]).collect()}
    assert (sug["Botellón Nuevo"]["plus_30"], sug["Botellón Nuevo"]["plus_50"]) == pytest.approx((5.525, 6.375))


def test_reconcile_cash(spark, book):
    # A made-up closing count for 2 January: cash matches, dollars short by 1, card over by 5.
    counts = spark.createDataFrame(
        [(1, 1, "2024-01-02", 26.0, 0.0, 5.0)],
        "count_id long, store_id long, day string, cash_ves double, cash_usd double, card_ves double",
    ).select("count_id", "store_id", F.to_date("day").alias("day"),
             *[F.col(c).cast("decimal(18,4)").alias(c) for c in ("cash_ves", "cash_usd", "card_ves")])
    got = {r["tender"]: (r["verdict"], float(r["diff"])) for r in finance.reconcile_cash(counts, book["live"]).collect()}
    assert got == {"cash": ("balanced", 0.0), "foreign": ("short", -1.0), "card": ("over", 5.0)}


def test_traffic(book):
    hours = traffic.business_hours(book["live"])
    counts = {(r["weekday"], r["hour"]): r["n"] for r in traffic.traffic_counts(hours).collect()}
    assert counts == {("Lunes", 9): 3, ("Lunes", 12): 2, ("Lunes", 15): 2, ("Martes", 21): 1}
    peaks = {r["kind"]: (r["hour"], r["n"], r["label"]) for r in traffic.peak_hours(traffic.hourly_traffic(hours)).collect()}
    assert peaks == {"busiest": (9, 3, "9:00 AM"), "quietest": (10, 0, "10:00 AM")}
    grid = traffic.traffic_heatmap(traffic.traffic_counts(hours)).collect()
    assert len(grid) == 7
    assert sum(sum(r[f"h{h}"] for h in range(9, 22)) for r in grid) == hours.count()


def test_read_workbook_loads_five_sheets(spark):
    from tankbooks.sources.readers import read_workbook

    wb = read_workbook(spark, GOLDEN, "csv", store_id=1)
    assert {k: v.count() for k, v in wb.items()} == {
        "journal": 11, "tank_ledger": 5, "supply_purchases": 4, "catalog": 6, "shop_settings": 3,
    }
    assert wb["journal"].filter(F.col("status").isNull()).count() == 0


def test_json_export_reads_like_csv(spark, tmp_path):
    csv = read_export(spark, os.path.join(GOLDEN, "sales.csv"), "journal", "csv", store_id=1)
    out = str(tmp_path / "sales.json")
    raw = spark.read.option("header", True).csv(os.path.join(GOLDEN, "sales.csv"))
    raw.write.json(out)
    js = read_export(spark, out, "journal", "json", store_id=1)
    cols = [c for c in csv.columns if c != "row_id"]
    assert sorted(map(tuple, csv.select(*cols).collect()), key=str) == sorted(map(tuple, js.select(*cols).collect()), key=str)
