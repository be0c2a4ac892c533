"""The same results stated in plain SQL, for the jobs whose result SQL can state.

Each file in ``sql/`` is named after the job it restates and runs in DuckDB
over the input tables registered as views under their own names. The tests
compare every job with its SQL; the SQL is a check, not how the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    """Jobs that have an SQL equivalent."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name: str) -> str:
    """The SQL equivalent of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
