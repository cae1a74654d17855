"""Write jobs: reruns never duplicate rows, snapshots never overwrite their input."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tankbooks.operators import catalog, journal
from tankbooks.plans import jobs
from tankbooks.operators.journal import JOURNAL_COLUMNS
from tankbooks.sources.readers import read_export
from tankbooks.sources.schemas import RAW, TICKET_LINES, TICKETS

GOLDEN = os.path.join(os.path.dirname(__file__), "golden")


def test_ingest_rerun_replaces_partitions(spark, tmp_path):
    table = str(tmp_path / "journal")
    src = os.path.join(GOLDEN, "sales.csv")
    jobs.ingest_journal_job(spark, src, table, "csv", store_id=1)
    first = spark.read.parquet(table).count()
    jobs.ingest_journal_job(spark, src, table, "csv", store_id=1)
    again = spark.read.parquet(table)
    assert first == again.count() == 11
    assert set(again.columns) >= {"store_id", "month", "row_id", "amount"}


def ticket_batch(spark):
    # A made-up one-shop catalogue and two tickets, one of them invalid.
    cat = spark.createDataFrame(
        [(1, "Tapa", "T01", Decimal("7.5"), Decimal(0), 1, True)],
        "store_id long, name string, sku string, price_ves decimal(18,4), litres decimal(18,4), "
        "position long, tracks_stock boolean",
    )
    rates = spark.createDataFrame([(1, 50.0)], "store_id long, rate double")
    ts = dt.datetime(2024, 5, 1, 9, 0)
    tickets = spark.createDataFrame(
        [(1, 1, ts, "Ana", False, "Efectivo", Decimal(15), "", None, None, None, Decimal(0), False, None),
         (2, 1, ts, "Ana", False, "Punto de Venta", Decimal(15), "", None, None, None, Decimal(0), False, None)],
        TICKETS,
    )
    lines = spark.createDataFrame([(1, "Tapa", 2, 0), (2, "Tapa", 2, 0)], TICKET_LINES)
    return cat, rates, tickets, lines


def test_post_tickets_rerun_appends_nothing_twice(spark, tmp_path):
    cat, rates, tickets, lines = ticket_batch(spark)
    table, quarantine = str(tmp_path / "journal"), str(tmp_path / "quarantine")
    jobs.ingest_journal_job(spark, os.path.join(GOLDEN, "sales.csv"), table, "csv", store_id=1)
    for _ in range(2):
        jobs.post_tickets_job(spark, tickets, lines, cat, rates, table, quarantine)
    j = spark.read.option("mergeSchema", True).parquet(table)
    posted = j.filter(F.col("ticket_id").isNotNull()).collect()
    assert len(posted) == 1 and posted[0]["details"] == "2x Tapa"
    assert posted[0]["row_id"] > 11
    assert j.select("row_id").distinct().count() == j.count()
    held = spark.read.parquet(quarantine)
    assert held.count() == 1
    assert held.filter("ticket_id = 2").select("error").first()[0] == "missing_reference"


def test_snapshot_refuses_its_own_input(spark, tmp_path):
    settings_path = str(tmp_path / "settings")
    spark.createDataFrame([(1, 1, "TASA_DIA", "50")], "row_id long, store_id long, key string, value string") \
        .write.parquet(settings_path)
    entries = spark.createDataFrame([], "entry_id long, store_id long, ts timestamp_ntz, kind string, amount decimal(18,4)")
    with pytest.raises(ValueError):
        jobs.upsert_rate_job(spark, entries, settings_path, settings_path)
    out = str(tmp_path / "settings-2")
    jobs.upsert_rate_job(spark, entries, settings_path, out)
    assert spark.read.parquet(out).count() == 1
    assert catalog.current_rate(spark.read.parquet(out)).first()["rate"] == 50.0


def journal_export(spark, path, dates):
    """A made-up journal export of shop 1, one sale for each date."""
    columns = RAW["journal"].names
    rows = [
        {"row_id": i, "store_id": 1, "sale_date": day, "sale_time": "10:00:00", "amount": "5", "status": "Activa"}
        for i, day in enumerate(dates, 1)
    ]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RAW["journal"]).write.parquet(path)
    return path


def test_a_day_of_jobs_keeps_every_row_once(spark, tmp_path):
    cat, rates, tickets, lines = ticket_batch(spark)
    table, snapshot, bad = (str(tmp_path / name) for name in ("journal", "snapshot", "quarantine"))
    export = journal_export(spark, str(tmp_path / "e1"), ["2024-03-05", "2024-04-05", "n/d"])
    jobs.ingest_journal_job(spark, export, table, "parquet")
    jobs.post_tickets_job(spark, tickets, lines, cat, rates, table, bad)
    requests = spark.createDataFrame(
        [(1, 1, 2, "void", "error", dt.datetime(2024, 4, 6, 20))],
        "request_id long, store_id long, row_id long, kind string, reason string, requested_at timestamp",
    )
    jobs.apply_status_requests_job(spark, requests, table, snapshot, str(tmp_path / "rejected"))
    jobs.post_tickets_job(spark, tickets, lines, cat, rates, snapshot, bad)
    assert sorted(r["row_id"] for r in spark.read.parquet(snapshot).collect()) == [1, 2, 3, 4]

    # The corrected export moves sale 1 out of March and dates sale 3: both old places are then empty.
    corrected = journal_export(spark, str(tmp_path / "e2"), ["2024-04-04", "2024-04-05", "2024-05-02"])
    for _ in range(2):
        jobs.ingest_journal_job(spark, corrected, snapshot, "parquet")
    rows = spark.read.option("mergeSchema", True).parquet(snapshot).orderBy("row_id").collect()
    assert [(r["row_id"], str(r["sale_date"])) for r in rows] == [
        (1, "2024-04-04"), (2, "2024-04-05"), (3, "2024-05-02"), (4, "2024-05-01"),
    ]
    assert [r["ticket_id"] for r in rows] == [None, None, None, 1]


def test_a_reading_is_posted_once_even_if_it_needed_no_row(spark, tmp_path):
    # Made-up shop: 3,750 litres delivered; the tank is read at 3,750, then at 3,700.
    ledger, sales, readings = (str(tmp_path / name) for name in ("ledger", "journal", "readings"))
    delivered = spark.createDataFrame([(1, 1, "2024-05-01", "08:00:00", "3750", "100", "Cisterna", "50")],
                                      "row_id long, store_id long, entry_date string, entry_time string, litres string, cost_ves string, concept string, rate string")
    delivered.write.parquet(str(tmp_path / "export"))
    jobs.ingest_tank_ledger_job(spark, str(tmp_path / "export"), ledger, "parquet")
    jobs.ingest_journal_job(spark, journal_export(spark, str(tmp_path / "e"), ["2024-05-01"]), sales, "parquet")
    at = dt.datetime(2024, 5, 1, 9)
    entries = spark.createDataFrame(
        [(1, 1, at, "reading", Decimal(3750)), (2, 1, at + dt.timedelta(hours=1), "reading", Decimal(3700))],
        "entry_id long, store_id long, ts timestamp_ntz, kind string, measured decimal(18,4)",
    )
    rates = spark.createDataFrame([(1, 50.0)], "store_id long, rate double")
    for _ in range(2):
        jobs.post_calibrations_job(spark, entries, rates, sales, ledger, readings)
    assert [float(r["litres"]) for r in spark.read.parquet(ledger).orderBy("row_id").collect()] == [3750.0, -50.0]


def test_exports_without_row_ids(spark, tmp_path):
    # Made-up old export: the rate, reference and status columns have headers that say nothing.
    header = "Fecha,Hora,Vendedor,Detalles_Compra,Monto,Moneda,x,Metodo_Pago,c,Total_Litros,a"
    row = "2024-05-01,09:00,Ana,1x Tapa,5,Bs,50,Efectivo,77,0,Activa"
    (tmp_path / "one.json").write_text(
        "{" + ", ".join(f'"{k}": "{v}"' for k, v in zip(header.split(","), row.split(","), strict=True)) + "}"
    )
    read = read_export(spark, str(tmp_path / "one.json"), "journal", "json", store_id=2).first()
    assert (read["rate"], read["reference"], read["status"]) == ("50", "77", "Activa")
    folder = tmp_path / "parts"
    folder.mkdir()
    for name in ("a", "b"):
        (folder / f"{name}.csv").write_text(f"{header}\n{row}\n")
    one, other = (read_export(spark, str(folder / "a.csv"), "journal", store_id=shop).first()["row_id"] for shop in (1, 2))
    assert one != other
    with pytest.raises(ValueError, match="row_id"):
        read_export(spark, str(folder), "journal", store_id=1)


def test_a_shop_with_many_months_is_written_to_few_files(spark, tmp_path):
    """Files for each month of each shop would soon outweigh their rows."""
    source, table = str(tmp_path / "export"), tmp_path / "journal"
    journal_export(spark, source, [f"{year}-{month:02}-15" for year in (2022, 2023) for month in range(1, 13)])
    for _ in range(2):
        jobs.ingest_journal_job(spark, source, str(table), "parquet")
        assert len(list(table.rglob("*.parquet"))) <= 4
    assert spark.read.parquet(str(table)).select("month").distinct().count() == 24


def test_an_export_is_shuffled_and_sorted_once_on_its_way_to_the_journal(spark, tmp_path, monkeypatch):
    """Removing copies and bringing each shop's rows together need the same shuffle."""
    plans, parquet = [], DataFrameWriter.parquet

    def write(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        parquet(self, path, *args, **kwargs)

    source = journal_export(spark, str(tmp_path / "export"), ["2024-05-01", "2024-06-01"])
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    jobs.ingest_journal_job(spark, source, str(tmp_path / "journal"), "parquet")
    assert len(re.findall(r"Exchange ", plans[-1])) == len(re.findall(r"\bSort \[", plans[-1])) == 1


@pytest.mark.parametrize("tasks", [None, 7])
def test_rows_dealt_by_shop_are_those_of_the_journal(spark, tasks):
    """Copies, cells without text and a shop with most of the rows; all made up for the test."""
    cells = ["2024-05-01", "10:00", "Ana", "1x Tapa", "7.5", "VES", "50", "Efectivo", None, "0", "Activa"]
    rows = [(i, 1 if i % 5 else i, *cells) for i in range(1, 101)]
    rows += [(200 + i, 2, *(None if i == k else c for k, c in enumerate(cells))) for i in range(len(cells))] + [(300, 3, *[None] * len(cells))]
    raw = spark.createDataFrame(rows + rows[::3], RAW["journal"])
    dealt = journal.ingest_journal(raw, tasks, by_shop=True)
    assert sorted(dealt.select(*JOURNAL_COLUMNS).collect(), key=str) == sorted(journal.ingest_journal(raw, tasks).collect(), key=str)
    assert dealt.where("month is distinct from trunc(sale_date, 'month')").isEmpty()
    assert dealt.where("store_id = 1").select(F.spark_partition_id()).distinct().count() > 1 or tasks is None
    assert journal.ingest_journal(raw.limit(0), tasks, by_shop=True).isEmpty()
