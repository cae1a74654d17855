"""Reports over the typed, partitioned tables equal the reports over the raw exports."""

import pytest

from tankbooks.operators import items, journal, ledger
from tankbooks.plans import jobs, reports
from tankbooks.plans.books import Books, TypedBooks
from tankbooks.sources.schemas import RAW
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def both(spark, data_root, tmp_path_factory):
    folder = f"{data_root}/sf0.001"
    typed = str(tmp_path_factory.mktemp("typed"))
    jobs.ingest_all_job(spark, folder, typed)
    return Books(spark, folder), TypedBooks(spark, typed, folder)


def same(a, b):
    cols = a.columns
    return spark_rows(a, cols) == spark_rows(b.select(*cols), cols)


def test_headers_of_all_sheets_resolve(both):
    raw, _ = both
    found = reports.resolve_headers(raw.spark, raw.folder)
    counts = {r["sheet"]: r["count"] for r in found.groupBy("sheet").count().collect()}
    assert counts == {name: getattr(raw.tables, name).count() for name in RAW}
    assert found.where("sheet = 'catalog'").first()["cells"]["name"]
