"""Lenient parsing of sheet cells, kept inside Spark's JVM expressions.

Sheet exports hold every cell as typed text.  A cell is read as a number only
when its trimmed text is a plain decimal, as a date only when it is a real
year-month-day date, and otherwise gives NULL (or a caller-chosen default).
Everything here returns a Column, so it stays in whole-stage code generation
and never needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then optionally a point and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Four-digit year other than 0000, one- or two-digit month and day.
YMD_DATE = r"^([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}$"

MONEY = "decimal(18,4)"
FX = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space stripped from cell text: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``).

    ``btrim`` with an explicit character set is a plain scan, not a regex.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank(c: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def contains_ci(c: Column | str, *needles: str) -> Column:
    """Case-insensitive substring test on any of ``needles``; NULL text gives false.

    Accents stay significant: ``lower`` folds case only, so 'Móvil' matches
    'móvil' but not 'movil'.
    """
    low = F.lower(_col(c))
    test = None
    for n in needles:
        t = low.contains(n.lower())
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def plain_decimal_text(c: Column | str) -> Column:
    """The trimmed text when it is a plain decimal, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s)


def parse_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Plain-decimal text as a decimal, NULL when the test fails (commas, 'n/d', blanks)."""
    return plain_decimal_text(c).try_cast(dtype)


def parse_decimal_comma(c: Column | str, dtype: str = MONEY) -> Column:
    """Like :func:`parse_decimal` but a comma is first read as the decimal point."""
    return parse_decimal(F.regexp_replace(strip_ws(c), ",", "."), dtype)


def parse_int(c: Column | str) -> Column:
    """Trimmed text as a bigint when it is an optional sign and digits only ('12.0' gives NULL)."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_INTEGER), s).try_cast("bigint")


def parse_ymd_date(c: Column | str) -> Column:
    """Trimmed year-month-day text as a date when it names a real calendar day, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(YMD_DATE), F.try_to_date(s, "yyyy-M-d"))
