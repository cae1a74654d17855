"""Flags derived from free text: payment methods, sale rows, ledger concepts, statuses.

The till infers everything from text the cashier typed, so these are substring
tests rather than lookups.  Case is folded, accents are not: 'Móvil' and
'movil' are two different needles and both are listed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tankbooks.functions.text import contains_ci, strip_ws


# --- journal status -------------------------------------------------------

def is_live(status: Column | str = "status") -> Column:
    """Not void: status NULL or not containing 'anulada' in any case."""
    return ~contains_ci(status, "anulada")


def is_pending_exact(status: Column | str = "status") -> Column:
    """Status equal to 'PENDIENTE' after trimming and upper-casing ('Pendiente parcial' is not)."""
    return F.coalesce(F.upper(strip_ws(status)) == F.lit("PENDIENTE"), F.lit(False))


def tank_rule(status: Column | str = "status") -> Column:
    """Water has left the tank: status contains neither 'pendiente' nor 'anulada' (NULL counts)."""
    return ~contains_ci(status, "pendiente", "anulada")


def history_rule(status: Column | str = "status") -> Column:
    """Water counted in sales history: live and not exactly pending."""
    return is_live(status) & ~is_pending_exact(status)


# --- payment method ---------------------------------------------------------

def is_mobile(method: Column | str = "method") -> Column:
    return contains_ci(method, "móvil", "movil")


def is_cash(method: Column | str = "method") -> Column:
    return contains_ci(method, "efectivo", "bs")


def is_card(method: Column | str = "method") -> Column:
    return contains_ci(method, "punto")


def is_foreign(method: Column | str = "method") -> Column:
    """Paid in dollars for the daily figures: 'divisa' or a '$' sign."""
    return contains_ci(method, "divisa", "$")


def is_divisa(method: Column | str = "method") -> Column:
    """Paid in dollars for profit and loss, where only 'divisa' counts."""
    return contains_ci(method, "divisa")


# --- sale rows ---------------------------------------------------------------

def is_change(details: Column | str = "details") -> Column:
    """A change row ('Vuelto (...)'), carrying a negative amount."""
    return contains_ci(details, "vuelto")


def is_transaction(details: Column | str = "details") -> Column:
    """A customer transaction: neither change nor the second tender of a split payment."""
    return ~contains_ci(details, "vuelto", "complemento mixto")


# --- tank ledger concept ---------------------------------------------------

def is_expense(concept: Column | str = "concept") -> Column:
    return contains_ci(concept, "gasto")


def is_deposit(concept: Column | str = "concept") -> Column:
    return contains_ci(concept, "depósito")


def is_water_cost(concept: Column | str = "concept") -> Column:
    return ~contains_ci(concept, "gasto", "depósito")


def is_delivery(concept: Column | str = "concept") -> Column:
    """Tanker delivery; calibrations and suppliers whose name holds 'Gasto' pass too."""
    return ~contains_ci(concept, "gasto/nómina", "depósito")


def currency_of_method(method: Column | str) -> Column:
    """Currency the till records for a tender: USD when the method contains 'Divisa'."""
    m = F.col(method) if isinstance(method, str) else method
    return F.when(F.coalesce(m.contains("Divisa"), F.lit(False)), F.lit("USD")).otherwise(F.lit("VES"))
