"""SQL statements that state what a query returns, for checking a query's result.

Each ``<name>.sql`` file is written for DuckDB over the shop tables registered
as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
