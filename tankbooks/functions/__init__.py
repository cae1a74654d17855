"""Column expressions shared by the operators: lenient parsing, text tests and tags."""

from tankbooks.functions.text import (
    blank,
    contains_ci,
    parse_decimal,
    parse_decimal_comma,
    parse_int,
    parse_ymd_date,
    plain_decimal_text,
    strip_ws,
)
