"""Map the varying header names of sheet exports onto canonical column names.

Shops export their sheets with Spanish headers, older exports use aliases, a
few headers are found by substring, and some journal columns are known only by
position.  Resolution looks at the header *names* once, then builds a single
``select`` with aliases, so it costs nothing per row.  A column is picked by
which header is present, never by coalescing values from several columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.sources.schemas import RAW

# Canonical column -> header names accepted for it, first present wins.
ALIASES: dict[str, dict[str, list[str]]] = {
    "journal": {
        "sale_date": ["sale_date", "Fecha"],
        "sale_time": ["sale_time", "Hora"],
        "seller": ["seller", "Vendedor"],
        "details": ["details", "Detalles_Compra"],
        "amount": ["amount", "Monto"],
        "currency": ["currency", "Moneda"],
        "rate": ["rate", "Tasa", "Tasa_Cambio"],
        "method": ["method", "Metodo_Pago"],
        "reference": ["reference", "Referencia"],
        "litres": ["litres", "Total_Litros"],
        "status": ["status", "Estado"],
    },
    "tank_ledger": {
        "entry_date": ["entry_date", "Fecha"],
        "entry_time": ["entry_time", "Hora"],
        "litres": ["litres", "Litros"],
        "cost_ves": ["cost_ves", "Costo_Bs", "Costo_Divisa"],
        "concept": ["concept", "Concepto", "Notas"],
        "rate": ["rate", "Tasa_Cambio"],
    },
    "supply_purchases": {
        "purchase_date": ["purchase_date", "Fecha"],
        "purchase_time": ["purchase_time", "Hora"],
        "sku": ["sku"],
        "qty": ["qty", "Cantidad"],
        "cost_ves": ["cost_ves", "Costo_Bs"],
        "rate": ["rate", "Tasa_Cambio"],
    },
    "catalog": {
        "name": ["name", "Producto"],
        "sku": ["sku", "Código_SKU", "Código (SKU)", "Codigo", "SKU"],
        "price_ves": ["price_ves", "Precio_Actual"],
        "litres": ["litres", "Litros"],
        "category": ["category", "Categoria", "Categoría"],
        "image": ["image", "Imagen", "imagen"],
        "tracks_stock": ["tracks_stock"],
    },
    "shop_settings": {
        "key": ["key", "Parametro"],
        "value": ["value", "Valor"],
    },
}

# Category given to every product of a catalogue export without a category column.
GENERAL_CATEGORY = "💧 Productos Generales"
# Cells of columns that an export lacks, where they aren't NULL.
DEFAULTS = {("catalog", "category"): GENERAL_CATEGORY, ("catalog", "tracks_stock"): "NO", ("catalog", "image"): ""}
# Journal columns whose header is unknown in old exports, by 1-based position.
JOURNAL_POSITIONS = {"rate": 7, "reference": 9, "status": 11}
# Columns that sit second in the ledger and purchase sheets, under any header.
TIME_POSITION = {"tank_ledger": ("entry_time", 2), "supply_purchases": ("purchase_time", 2)}


def _pick(headers: list[str], table: str, column: str) -> str | None:
    for h in ALIASES[table][column]:
        if h in headers:
            return h
    low = {h: h.lower() for h in headers}
    if table == "catalog" and column == "tracks_stock":
        return next((h for h in headers if "controla" in low[h]), None)
    if table == "supply_purchases" and column == "sku":
        hit = next(
            (h for h in headers if any(k in low[h] for k in ("código", "sku", "codigo"))), None
        )
        return hit or ("Item" if "Item" in headers else None)
    return None


def header_sources(headers: list[str], table: str) -> dict[str, str | None]:
    """The header that each canonical column of ``table`` is read from, None where the sheet lacks it."""
    data_headers = [h for h in headers if h not in ("row_id", "store_id")]
    places = {**(JOURNAL_POSITIONS if table == "journal" else {}), **dict([TIME_POSITION[table]] if table in TIME_POSITION else [])}
    found = {}
    for name in RAW[table].names:
        if name in ("row_id", "store_id"):
            found[name] = name if name in headers else None
            continue
        hit = _pick(headers, table, name)
        if hit is None and name in places and len(data_headers) >= places[name]:
            hit = data_headers[places[name] - 1]
        found[name] = hit
    if table == "catalog" and found["sku"] is None:
        found["sku"] = found["name"]
    return found


def resolve_headers(raw: DataFrame, table: str) -> DataFrame:
    """Return ``raw`` with the canonical all-text columns of ``table``.

    Ids pass through when present; a missing ``store_id`` becomes NULL and a
    missing ``row_id`` must be assigned by the reader.  A journal with fewer than
    eleven columns has a NULL status.  Missing catalogue columns get the till's
    defaults: the name as SKU, a general category, no stock tracking.
    """
    cols = []
    for name, hit in header_sources(raw.columns, table).items():
        cell = F.lit(DEFAULTS.get((table, name))) if hit is None else F.col(f"`{hit}`")
        cols.append(cell.cast("bigint" if name in ("row_id", "store_id") else "string").alias(name))
    return raw.select(*cols)


def canonical_cells(raw: DataFrame, table: str) -> DataFrame:
    """``sheet, store_id, row_id, cells``: every row's text cells by canonical column name."""
    names = [name for name in RAW[table].names if name not in ("row_id", "store_id")]
    cells = F.create_map(*[part for name in names for part in (F.lit(name), F.col(name))])
    return resolve_headers(raw, table).select(F.lit(table).alias("sheet"), "store_id", "row_id", cells.alias("cells"))
