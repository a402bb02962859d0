"""Reference SQL for the queries that have one.

Each ``sql/<query>.sql`` file states, in plain SQL over the six logs registered
as views under their own names, what the query of that name returns for the
default ``as_of``. The fact-based ones build the fanned-out fact with real
left joins, so they check the fan-out-factor rewrite independently. The test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
