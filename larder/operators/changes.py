"""Snapshot-to-snapshot change results shared by the bulk change operators."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.tables import Tables


@dataclass(frozen=True)
class Changes:
    """The next snapshot, one verdict row per request, and the rows appended per table."""

    verdicts: DataFrame
    tables: Tables
    appended: dict[str, DataFrame] = field(default_factory=dict)


def max_key(df: DataFrame, column: str) -> int:
    """Largest existing key (0 for an empty table); one number reaches the driver."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def append(t: Tables, rows: dict[str, DataFrame]) -> Tables:
    return t.with_tables(**{name: t.get(name).unionByName(df) for name, df in rows.items()})
