"""Plan checks: no Python UDFs anywhere, date filters reach the scan, narrow scans."""

import re

import pytest

from tankbooks.plans import reports

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
                                  and getattr(getattr(reports, n), "__module__", "") == reports.__name__])
def test_no_python_udf_in_plan(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    text = plan_text(df)
    assert not any(node in text for node in PY_NODES), name


@pytest.mark.parametrize("name, needle", [
    ("pending_deliveries", "PENDIENTE"), ("voidable_sales", "2024-12-29"), ("journal_range", "2024-12-24"),
    ("day_detail", "2024-12-31"), ("product_units", "2024-01-01"), ("product_ranking", "2024-01-01"),
    ("weekly_product_units", "2024-12-24"), ("customer_backlog", "PENDIENTE"),
])
def test_rows_are_filtered_before_the_first_shuffle(spark, sf001, name, needle):
    below = plan_text(getattr(reports, name)(spark, sf001)).rpartition("Exchange")[2]
    condition = below.partition("- Filter")[2].partition("FileScan")[0]
    assert needle in condition


def test_item_units_are_summed_before_they_meet_the_catalogue(spark, sf001):
    lines = plan_text(reports.sku_units(spark, sf001)).splitlines()
    explode = next(i for i, line in enumerate(lines) if "Generate" in line)
    above = [line for line in lines[:explode] if "Join" in line or "Aggregate" in line]
    assert "Aggregate" in above[-1]


@pytest.mark.parametrize("report", [reports.ingest_journal, reports.live_journal])
def test_journal_rows_are_sorted_after_the_shuffle_only(spark, sf001, report):
    """A task that reads a large file must not sort all of it at once."""
    before, after = plan_text(report(spark, sf001)).split("Exchange hashpartitioning(row_id")[::-1]
    assert "Sort" in after and "Sort" not in before


@pytest.mark.parametrize("report", [reports.ingest_journal, reports.live_journal, reports.resent_lines, reports.tag_methods])
def test_a_large_journal_is_sorted_by_more_tasks(spark, sf001, report, monkeypatch):
    """The rows that one task sorts must not grow with the journal."""
    from tankbooks.operators import journal

    rows = spark.read.parquet(f"{sf001}/journal.parquet").count()
    monkeypatch.setattr(journal, "ROWS_OF_A_TASK", rows // 30 + 1)
    assert re.search(r"Exchange hashpartitioning\(row_id#\d+L?, 30\)", plan_text(report(spark, sf001)))
