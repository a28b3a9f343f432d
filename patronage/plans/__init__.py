"""Runnable jobs: read a table folder, compose operators, return or store results.

Some jobs have a plain-SQL statement of their result beside them
(``<name>.sql``), written independently of the DataFrame formulation and
used to check it; :func:`sql_statement` loads one.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the jobs."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
