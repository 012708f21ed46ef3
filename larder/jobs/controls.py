"""Runnable controls over stock, deliveries, prices, the status log and past states."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import tables
from larder.operators import controls, deliveries, restore
from larder.session import new_output_dir
from larder.sources.snapshot import read_snapshot, save_tables


def stock_usage_variance(spark: SparkSession, root: str) -> DataFrame:
    return controls.stock_usage_variance(tables(spark, root))


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    return controls.price_change_impact(tables(spark, root))


def menu_availability(spark: SparkSession, root: str) -> DataFrame:
    return controls.menu_availability(tables(spark, root))


def repair_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the repaired status log and the repairs, and returns the repairs."""
    t = tables(spark, root)
    out = new_output_dir(spark, "repair-status-history")
    controls.status_repairs(t).write.parquet(os.path.join(out, "repairs"))
    repairs = spark.read.parquet(os.path.join(out, "repairs"))
    controls.repaired_status_events(t, repairs).write.parquet(os.path.join(out, "status_events"))
    return repairs


def trace_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Writes the deliveries and the order and customer keys each one reached, and returns their counts."""
    t = tables(spark, root)
    out = new_output_dir(spark, "trace-deliveries")
    deliveries.delivery_use(t).write.parquet(os.path.join(out, "deliveries"))
    traced = spark.read.parquet(os.path.join(out, "deliveries"))
    deliveries.delivery_orders(t, traced).write.parquet(os.path.join(out, "orders"))
    return deliveries.delivery_report(traced, spark.read.parquet(os.path.join(out, "orders")))


def restore_snapshot(spark: SparkSession, root: str,
                     moment: dt.datetime = dt.datetime(2025, 6, 1)) -> DataFrame:
    """Writes all ten tables as they stood at ``moment``, and returns their orders, prices and stock."""
    out = new_output_dir(spark, "restore-snapshot")
    save_tables(restore.restored_tables(tables(spark, root), moment), out)
    return restore.restore_report(read_snapshot(spark, out))
