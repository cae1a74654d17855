"""Item-text parsing: the till's token rules, checked against a plain Python reading of them."""

import re

from pyspark.sql import functions as F

from tankbooks.operators.items import explode_items, row_units

QTY = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def brute_force(details):
    out = []
    if details is None:
        return out
    for pos, tok in enumerate(details.split(", ")):
        if "x " not in tok or "Vuelto" in tok or "Cliente:" in tok:
            continue
        left, right = tok.split("x ", 1)
        if not QTY.match(left):
            continue
        whole = tok.strip()
        raw = whole.split("x ", 1)[1] if "x " in whole else None
        out.append((pos, int(left.strip()), right.strip(), raw))
    return out


# Made-up item texts, including the awkward ones the till produces or cashiers type.
TEXTS = [
    "2x Recarga Botellón 20L, 1x Tapa",
    "Vuelto (1x Botellón Nuevo, 2x Tapa, 1x Hielo)",
    "1x Recarga Botellón 20L, 3x Hielo (Cliente: Sol)",
    "1x Recarga Botellón 20L (Cobro incl. Pendientes)",
    "2.5x Tapa, 2x Max x 3, x Hielo, -1x Tapa, +2x Tapa",
    "1x  Tapa ,  3x Hielo",
    "Complemento Mixto",
    "",
    None,
    "12x Botellón Nuevo c/ Asa, 1x Sello, 1x Agua, 1x Hielo 2kg, 1x Tapa, 1x Tapa Rosca 5L, "
    "1x A, 1x B, 1x C, 1x D, 1x E, 1x F",
    "1x Recarga, con coma, 2x Tapa",
    "1x Recarga Botellón 20L (Cliente: José 🚰 de la Esquina, Apto 4x 5)",
]


def test_explode_items_matches_brute_force(spark):
    rows = [(i, 1, "2024-01-01", t) for i, t in enumerate(TEXTS)]
    live = spark.createDataFrame(rows, "row_id long, store_id long, d string, details string").withColumn(
        "sale_date", F.to_date("d")
    )
    got = sorted(
        (r["row_id"], r["pos"], r["qty"], r["name"], r["raw_name"]) for r in explode_items(live).collect()
    )
    want = sorted(
        (i, pos, q, name, raw) for i, t in enumerate(TEXTS) for pos, q, name, raw in brute_force(t)
    )
    assert got == want


def test_row_units_agrees_with_explode(spark):
    rows = [(i, 1, "2024-01-01", t) for i, t in enumerate(TEXTS)]
    live = spark.createDataFrame(rows, "row_id long, store_id long, d string, details string").withColumn(
        "sale_date", F.to_date("d")
    )
    per_row = {r["row_id"]: r["u"] for r in live.select("row_id", row_units("details").alias("u")).collect()}
    want = {i: sum(q for _, q, _, _ in brute_force(t)) for i, t in enumerate(TEXTS)}
    assert per_row == want
