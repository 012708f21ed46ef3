"""Reference SQL for the jobs, kept as ``sql/<job>.sql`` beside them.

Each file states in plain SQL what its job returns over the same tables, registered as views
under their names. Tests run it on DuckDB and compare the rows with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
