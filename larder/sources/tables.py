"""Typed domain tables.

Each table is read with its declared schema, never inferred, so a changed file fails loudly
instead of silently changing types. ``Tables`` is an immutable bundle of DataFrames: change
operators return a new bundle rather than mutating anything.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the domain tables and the raw request log.
SCHEMAS: dict[str, str] = {
    "menu_items": (
        "menu_item_id bigint, name string, description string, price decimal(10,2), "
        "size string, category string, tags array<string>, metadata string"),
    "ingredients": (
        "inventory_id bigint, name string, quantity decimal(12,4), unit string, "
        "price decimal(10,2)"),
    "recipe_lines": (
        "recipe_line_id bigint, menu_item_id bigint, inventory_id bigint, "
        "quantity decimal(10,3)"),
    "price_changes": (
        "price_id bigint, menu_item_id bigint, old_price decimal(10,2), "
        "new_price decimal(10,2), changed_at timestamp_ntz"),
    "patrons": (
        "customer_id bigint, name string, email string, phone string, preference string"),
    "cafe_orders": (
        "order_id bigint, status string, total_amount decimal(10,2), "
        "created_at timestamp_ntz, updated_at timestamp_ntz, customer_id bigint"),
    "order_lines": (
        "order_item_id bigint, order_id bigint, menu_item_id bigint, quantity decimal(10,3), "
        "price decimal(10,2), customization string, created_at timestamp_ntz"),
    "status_events": (
        "history_id bigint, order_id bigint, status string, changed_at timestamp_ntz"),
    "reservations": (
        "reservation_id bigint, order_id bigint, inventory_id bigint, "
        "reserved_quantity decimal(12,4), created_at timestamp_ntz"),
    "stock_moves": (
        "transaction_id bigint, inventory_id bigint, change_amount decimal(12,4), "
        "transaction_type string, occurred_at timestamp_ntz"),
    "api_requests": (
        "seq bigint, received_at timestamp_ntz, route string, target_id string, body string"),
}

# The ten stored tables of a snapshot, in dependency order (parents first).
DOMAIN_TABLES: tuple[str, ...] = (
    "menu_items", "ingredients", "recipe_lines", "price_changes", "patrons",
    "cafe_orders", "order_lines", "status_events", "reservations", "stock_moves",
)

# Append-only logs may deliver a row twice; rows that share this key are identical copies.
COPY_KEYS: dict[str, str] = {
    "order_lines": "order_item_id",
    "status_events": "history_id",
    "stock_moves": "transaction_id",
    "api_requests": "seq",
}

# Free-form JSON text columns and the value a missing object reads as.
JSON_DEFAULTS: dict[str, tuple[str, ...]] = {
    "patrons": ("preference",),
    "menu_items": ("metadata",),
    "order_lines": ("customization",),
}

KEY_COLUMNS: dict[str, str] = {name: SCHEMAS[name].split(" ", 1)[0] for name in SCHEMAS}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of ``root`` as ``<root>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(os.path.join(root, f"{name}.parquet"))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Collapse redelivered copies of a log table to one row per key.

    Copies are identical, so deduplicating on the key alone is exact and hashes one column
    instead of the whole row. Partial aggregation drops local copies before the shuffle.
    """
    key = COPY_KEYS.get(name)
    return df.dropDuplicates([key]) if key else df


@dataclass(frozen=True)
class Tables:
    """One snapshot of the ten domain tables (rows as stored, copies included)."""

    menu_items: DataFrame
    ingredients: DataFrame
    recipe_lines: DataFrame
    price_changes: DataFrame
    patrons: DataFrame
    cafe_orders: DataFrame
    order_lines: DataFrame
    status_events: DataFrame
    reservations: DataFrame
    stock_moves: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in fields(self))

    # Deduplicated views of the logs that may hold redelivered copies.
    def lines(self) -> DataFrame:
        return distinct_rows(self.order_lines, "order_lines")

    def events(self) -> DataFrame:
        return distinct_rows(self.status_events, "status_events")

    def moves(self) -> DataFrame:
        return distinct_rows(self.stock_moves, "stock_moves")


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The ten domain tables under ``root``, typed and lazily read."""
    return Tables(**{name: read_table(spark, root, name) for name in DOMAIN_TABLES})


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    """The raw request log with redelivered copies collapsed to one row per ``seq``."""
    return distinct_rows(read_table(spark, root, "api_requests"), "api_requests")


def with_json_defaults(df: DataFrame, name: str) -> DataFrame:
    """Read a null free-form JSON column as the empty object ``{}``."""
    for column in JSON_DEFAULTS.get(name, ()):
        df = df.withColumn(column, F.coalesce(F.col(column), F.lit("{}")))
    return df
