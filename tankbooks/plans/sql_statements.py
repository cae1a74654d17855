"""DuckDB statements of what some reports return, kept beside the operators as ``.sql`` files.

Each ``.sql`` file beside the operator modules in ``tankbooks/operators/`` is named for the report it
states.  They read the raw tables as views named after them and are used by
the tests to compare the Spark result with an independent computation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators"


def report_sql() -> dict[str, str]:
    """Map of report name to its DuckDB SQL text."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
