"""Row-set comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

VIEW_TABLES = (
    "menu_items", "ingredients", "recipe_lines", "price_changes", "patrons", "cafe_orders",
    "order_lines", "status_events", "reservations", "stock_moves", "api_requests",
)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    return value


def row_set(rows, places: int = 6) -> list:
    return sorted((tuple(norm(v, places) for v in row) for row in rows), key=repr)


def assert_same_rows(df, sql: str, root: str, places: int = 6) -> None:
    cols, expected = duck_rows(sql, root)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    a, b = row_set(got, places), row_set(expected, places)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; missing {missing}; unexpected {extra}")
