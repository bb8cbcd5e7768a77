"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<report>.sql`` file computes the same rows as the report of that
name, over views named after the tables; the test suite runs both and
compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL text, for every SQL file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
