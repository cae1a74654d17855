"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "journal", "tank_ledger", "supply_purchases", "catalog", "shop_settings", "tickets",
    "ticket_lines", "form_entries", "cash_counts", "status_requests",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return 0.0 if f == 0 else float(f"{f:.8g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=_key)


def diff(a, b, limit=5):
    """First differing rows of two sorted row lists (empty when equal)."""
    if a == b:
        return []
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return [("spark", r) for r in only_a] + [("duckdb", r) for r in only_b] or [("count", len(a), len(b))]
