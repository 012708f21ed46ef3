"""Runnable bulk order jobs: each applies one route's requests to a snapshot.

The rows a job appends (or the tables it rewrites) are written to a fresh folder under the
shared checkpoint folder; the job returns its verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import data_clock, tables
from larder.jobs.intake import parsed_requests
from larder.operators import batch, orders
from larder.operators.changes import Changes
from larder.session import new_output_dir


def write_changes(spark: SparkSession, changes: Changes, label: str,
                  rewritten: tuple[str, ...] = ()) -> str:
    """Writes appended rows per table, and whole tables that were rewritten."""
    out = new_output_dir(spark, label)
    for name, rows in changes.appended.items():
        rows.write.mode("errorifexists").parquet(os.path.join(out, "appended", name))
    for name in rewritten:
        changes.tables.get(name).write.mode("errorifexists").parquet(
            os.path.join(out, "snapshot", name))
    return out


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = orders.create_orders(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "create-orders")
    return changes.verdicts


def update_orders(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = orders.update_orders(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "update-orders", ("cafe_orders", "order_lines", "reservations"))
    return changes.verdicts


def close_orders(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = orders.close_orders(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "close-orders", ("cafe_orders", "ingredients", "reservations"))
    return changes.verdicts


def delete_orders(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = orders.delete_orders(t, parsed_requests(spark, root))
    write_changes(spark, changes, "delete-orders",
                  ("cafe_orders", "order_lines", "status_events", "reservations"))
    return changes.verdicts


def process_order_batches(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = batch.process_order_batches(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "order-batches", ("ingredients",))
    return changes.verdicts


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    return batch.batch_report(tables(spark, root), parsed_requests(spark, root))
