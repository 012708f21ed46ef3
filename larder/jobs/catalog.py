"""Runnable menu, ingredient and change-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.jobs.common import data_clock, tables
from larder.jobs.intake import parsed_requests
from larder.jobs.orders import write_changes
from larder.operators import catalog, orders


def create_menu_items(spark: SparkSession, root: str) -> DataFrame:
    changes = catalog.create_menu_items(tables(spark, root), parsed_requests(spark, root))
    write_changes(spark, changes, "create-menu-items")
    return changes.verdicts


def update_menu_items(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = catalog.update_menu_items(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "update-menu-items", ("menu_items", "recipe_lines"))
    return changes.verdicts


def delete_menu_items(spark: SparkSession, root: str) -> DataFrame:
    changes = catalog.delete_menu_items(tables(spark, root), parsed_requests(spark, root))
    write_changes(spark, changes, "delete-menu-items",
                  ("menu_items", "recipe_lines", "price_changes", "order_lines"))
    return changes.verdicts


def create_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = catalog.create_inventory(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "create-inventory", ("ingredients",))
    return changes.verdicts


def update_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    changes = catalog.update_inventory(t, parsed_requests(spark, root), data_clock(t))
    write_changes(spark, changes, "update-inventory", ("ingredients",))
    return changes.verdicts


def delete_inventory(spark: SparkSession, root: str) -> DataFrame:
    changes = catalog.delete_inventory(tables(spark, root), parsed_requests(spark, root))
    write_changes(spark, changes, "delete-inventory",
                  ("ingredients", "recipe_lines", "stock_moves", "reservations"))
    return changes.verdicts


def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return catalog.inventory_ledger(t, parsed_requests(spark, root), data_clock(t))


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return catalog.price_change_log(t, parsed_requests(spark, root), data_clock(t))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status events of accepted order creates ('open') and closes ('completed')."""
    t = tables(spark, root)
    now = data_clock(t)
    parsed = parsed_requests(spark, root)
    created = orders.create_orders(t, parsed, now).verdicts.where(F.col("verdict") == "accepted") \
        .select("seq", "order_id", F.lit("open").alias("status"))
    closed = orders.close_orders(t, parsed, now).verdicts.where(F.col("verdict") == "accepted") \
        .select("seq", "order_id", F.lit("completed").alias("status"))
    return created.unionByName(closed).withColumn("changed_at", ts_literal(now))
