"""Reference SQL for the jobs whose result a plain query can state.

Each ``sql/<job>.sql`` file is a DuckDB query over the tables registered as
views under their own names; it states what the job of the same name
returns and is used to check it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
