"""SQL statements (DuckDB dialect) of what some jobs return, used to test them.

Each file reads the source tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_DIR / f"{name}.sql").read_text()
