"""Reading sheet exports and form tables, resolving their headers, and writing journals."""

from tankbooks.sources.readers import Tables, read_export, read_table, read_workbook
from tankbooks.sources.headers import resolve_headers

__all__ = [
    "Tables",
    "read_export",
    "read_table",
    "read_workbook",
    "resolve_headers",
]
