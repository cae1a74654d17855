"""Posted forms and status changes outlast new exports, reruns and stops."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tankbooks.operators import posting
from tankbooks.plans import jobs, kept
from tankbooks.sources.readers import Tables
from tankbooks.sources.schemas import RAW, TICKET_LINES, TICKETS

REQUESTS = "request_id long, store_id long, row_id long, kind string, reason string, requested_at timestamp_ntz"


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def export(spark, folder, days):
    """A made-up shop's export with one sale for each day, a product and a rate."""
    given = {
        "journal": [{"row_id": i, "store_id": 1, "sale_date": day, "amount": "5", "litres": "20", "status": "Activa"} for i, day in enumerate(days, 1)],
        "catalog": [{"row_id": 1, "store_id": 1, "name": "Tapa", "sku": "T01", "price_ves": "7.5", "litres": "0", "tracks_stock": "SI"}],
        "shop_settings": [{"row_id": 1, "store_id": 1, "key": "TASA_DIA", "value": "50"}],
        "tank_ledger": [], "supply_purchases": [],
    }
    for name, rows in given.items():
        columns = RAW[name].names
        spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], RAW[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_void_outlasts_new_exports_and_hits_one_row(spark, tmp_path):
    typed = str(tmp_path / "typed")
    short = export(spark, tmp_path / "short", ["2024-12-30", "2024-12-31"])
    longer = export(spark, tmp_path / "longer", ["2024-12-30", "2024-12-31", "2024-12-31", "2024-12-31"])
    jobs.ingest_all_job(spark, short, typed)
    at = dt.datetime(2024, 12, 31, 20)
    tickets = [(n, 1, at.replace(minute=50 - n), "Ana", False, "Efectivo", Decimal(15), "", None, None, None, Decimal(0), False, None) for n in (7, 8, 9)]
    lines = [(7, "Tapa", 2, 0), (8, "Tapa", 1, 0), (9, "Tapa", 0, 0)]
    requests = [(1, 1, 2, "void", "error", at), (2, 1, 4, "void", "early", at), (3, 1, 4, "void", "twice", at), (4, 1, 1, "void", " ", at)]
    kept.post_forms_job(
        spark, typed, "2024-12-31", spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(lines, TICKET_LINES),
        requests=spark.createDataFrame(requests, REQUESTS),
    )

    def journal():
        return [(r["row_id"], r["status"], r["ticket_id"]) for r in kept.KeptBooks(spark, typed).full_journal.orderBy("row_id").collect()]

    # The later ticket has the smaller id; the empty one was turned down.
    first = [(1, "Activa", None), (2, "ANULADA: error", None), (3, "Activa", 8), (4, "Activa", 7)]
    assert journal() == first
    jobs.ingest_all_job(spark, short, typed)
    assert journal() == first
    for _ in range(2):
        jobs.ingest_all_job(spark, longer, typed)
        assert journal() == [
            (1, "Activa", None), (2, "ANULADA: error", None), (3, "Activa", None), (4, "ANULADA: early", None), (5, "Activa", 8), (6, "Activa", 7),
        ]
    books = kept.KeptBooks(spark, typed)
    assert [(r["ticket_id"], r["store_id"]) for r in books.kept("invalid_tickets").collect()] == [(9, 1)]
    assert [(r["request_id"], r["rule"]) for r in books.kept("rejected_requests").collect()] == [(4, "no_reason")]


def test_few_changed_statuses_do_not_shuffle_the_journal(spark, tmp_path):
    """Made-up requests for a sold row, one without a reason and one for an unknown row."""
    typed, at = str(tmp_path / "typed"), dt.datetime(2024, 12, 31, 20)
    jobs.ingest_all_job(spark, export(spark, tmp_path / "export", ["2024-12-30", "2024-12-31", None]), typed)
    requests = [(1, 1, 2, "void", "error", at), (2, 1, 1, "void", None, at), (3, 1, 9, "void", "error", at)]
    kept.post_forms_job(spark, typed, "requests", requests=spark.createDataFrame(requests, REQUESTS))
    journal = kept.KeptBooks(spark, typed).journal
    assert sorted((r["row_id"], r["status"]) for r in journal.collect()) == [(1, "Activa"), (2, "ANULADA: error"), (3, "Activa")]
    assert "hashpartitioning(row_id" not in journal._jdf.queryExecution().executedPlan().toString()


def test_a_stopped_batch_is_unseen_until_it_is_completed(spark, data_root, tmp_path, monkeypatch):
    folder, typed = f"{data_root}/sf0.001", str(tmp_path / "typed")
    jobs.ingest_all_job(spark, folder, typed)
    forms = Tables(spark, folder)
    everything = (forms.tickets, forms.ticket_lines, forms.form_entries, forms.status_requests)
    before = rows_of(kept.where_shops_stand(kept.KeptBooks(spark, typed)))

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(posting, "compare_readings", stops)
        kept.post_forms_job(spark, typed, "1", *everything)
    assert rows_of(kept.where_shops_stand(kept.KeptBooks(spark, typed))) == before

    kept.post_forms_job(spark, typed, "1", *everything)
    books = kept.KeptBooks(spark, typed)
    after = rows_of(kept.where_shops_stand(books))
    assert after != before
    read = forms.form_entries.where("kind = 'reading' and measured is not null")
    last = {r["store_id"]: r["level"] for r in read.groupBy("store_id").agg(F.max_by("measured", F.struct("ts", "entry_id")).alias("level")).collect()}
    assert last and {row[0]: row[5] for row in after if row[0] in last} == last
    posted = posting.post_tickets(forms.tickets, forms.ticket_lines, books.catalog, books.rates).count()
    assert sum(row[1] for row in after) == sum(row[1] for row in before) + posted
    assert books.ledger.select("row_id").distinct().count() == books.ledger.count()

    kept.post_forms_job(spark, typed, "2", *everything)
    jobs.ingest_all_job(spark, folder, typed)
    assert rows_of(kept.where_shops_stand(kept.KeptBooks(spark, typed))) == after
