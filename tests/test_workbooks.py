"""Workbooks of several shops, made up here, load in one go whatever their headers are."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tankbooks.operators import journal as operators_journal
from tankbooks.plans.books import TypedBooks
from tankbooks.plans.workbooks import load_workbooks
from tankbooks.sources.workbooks import read_workbooks

HEAD = "Fecha,Hora,Vendedor,Detalles_Compra,Monto,Moneda,{rate},Metodo_Pago,{reference},Total_Litros,{status}"
SPANISH = HEAD.format(rate="Tasa", reference="Referencia", status="Estado")
OWN = HEAD.format(rate="Cambio", reference="Ref", status="¿Anulada?")
LEDGER = "row_id,Concepto,Hora,Fecha,Litros,Costo_Divisa,Tasa_Cambio"


def sheet(root, store, name, **files):
    folder = root / f"store_id={store}" / f"sheet={name}"
    folder.mkdir(parents=True, exist_ok=True)
    for file, text in files.items():
        (folder / f"{file}.csv").write_text(text, encoding="utf-8")


def sale(day, details, amount, status="Activa"):
    return f'{day},10:00,Ana,{details},{amount},VES,50,Efectivo,N/A,20,{status}'


def journal(spark, root, shop=None):
    rows = read_workbooks(spark, str(root), "journal", shop).orderBy("row_id").collect()
    return [(r["store_id"], r["sale_date"], r["details"], r["rate"], r["status"]) for r in rows]


def test_rows_keep_the_order_of_files_and_lines_under_any_headers(spark, tmp_path):
    quoted = '"1x Tapa ""azul"", 2x Hielo\nfrío"'
    sheet(tmp_path, 1, "sales", b="\n".join([SPANISH, sale("2024-01-03", "", 3)]), a="\n".join([SPANISH, sale("2024-01-02", quoted, 1), sale("2024-01-01", '""', 2)]))
    sheet(tmp_path, 2, "sales", x="\ufeff" + "\n".join([OWN, sale("2024-01-05", " 1x Tapa", 4, "ANULADA: error"), sale("2024-01-05", "Fecha", 4)]))
    both = journal(spark, tmp_path)
    assert both == [
        (1, "2024-01-02", '1x Tapa "azul", 2x Hielo\nfrío', "50", "Activa"), (1, "2024-01-01", "", "50", "Activa"),
        (1, "2024-01-03", None, "50", "Activa"),
        (2, "2024-01-05", " 1x Tapa", "50", "ANULADA: error"), (2, "2024-01-05", "Fecha", "50", "Activa"),
    ]
    assert journal(spark, tmp_path, shop=2) == both[3:]


def test_loading_a_shop_again_replaces_its_rows_and_no_others(spark, tmp_path):
    books, typed = tmp_path / "workbooks", str(tmp_path / "typed")
    for store in (1, 2):
        sheet(books, store, "sales", a="\n".join([SPANISH, sale("2024-01-02", "1x Tapa", 1), sale("31/01/2024", "1x Tapa", "n/d")]))
        sheet(books, store, "ledger", a="\n".join([LEDGER, f"{store},Agua,10:00,2024-01-02,5000,100,50"]))
        sheet(books, store, "products", a="\n".join(["Producto,Precio_Actual", "Tapa,\"7,5\"", "Tapa,8"]))
        sheet(books, store, "settings", a="\n".join(["Parametro,Valor", "TASA_DIA,50"]))
    sent = {
        (1, "journal", 2, 2, 1, 1.0), (1, "tank_ledger", 1, 1, 0, 100.0), (1, "catalog", 2, 1, None, 8.0), (1, "shop_settings", 1, 1, None, 50.0),
    }
    other = {(2, *row[1:]) for row in sent}
    assert {tuple(row) for row in load_workbooks(spark, str(books), typed).collect()} == sent | other
    sheet(books, 1, "sales", a="\n".join([SPANISH, sale("2024-02-02", "1x Tapa", 6)]))
    for _ in range(2):
        again = {tuple(row) for row in load_workbooks(spark, str(books), typed, shop=1).collect()}
        assert again == sent - {(1, "journal", 2, 2, 1, 1.0)} | {(1, "journal", 1, 1, 0, 6.0)}
        held = TypedBooks(spark, typed, typed).journal.select("store_id", "amount").collect()
        assert sorted(map(tuple, held)) == [(1, Decimal(6)), (2, Decimal(0)), (2, Decimal(1))]
    products = TypedBooks(spark, typed, typed).catalog.collect()
    assert {(p["store_id"], p["sku"], p["category"], p["tracks_stock"]) for p in products} == {(s, "Tapa", "💧 Productos Generales", False) for s in (1, 2)}


def test_rows_are_counted_while_they_are_read(spark, tmp_path, monkeypatch):
    """The staged journal isn't read once more only to tell how many tasks should sort it."""
    counted, frame = [], type(spark.range(0))
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda self: counted.append(self.columns) or count(self))
    monkeypatch.setattr(operators_journal, "ROWS_OF_A_TASK", 1)
    tasks, ingest = [], operators_journal.ingest_journal
    monkeypatch.setattr(operators_journal, "ingest_journal", lambda raw, n=None, **how: tasks.append(n) or ingest(raw, n, **how))
    lines = [sale("2024-01-02", "1x Tapa", n) for n in range(9)]
    sheet(tmp_path / "books", 1, "sales", a="\n".join([SPANISH, *lines]))
    assert [tuple(row) for row in load_workbooks(spark, str(tmp_path / "books"), str(tmp_path / "typed")).collect()] == [(1, "journal", 9, 9, 0, 36.0)]
    assert (counted, tasks[:1]) == ([], [9])


def test_a_file_without_known_headers_is_refused(spark, tmp_path):
    sheet(tmp_path, 1, "sales", a="\n".join([SPANISH, sale("2024-01-02", "1x Tapa", 1)]), b=sale("2024-01-02", "1x Tapa", 1))
    with pytest.raises(PySparkException, match="no known header"):
        journal(spark, tmp_path)
