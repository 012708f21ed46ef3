"""Runnable request-intake jobs: parsing, validation, pricing and stock checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.common import data_clock, requests, tables
from larder.operators import stock, validation
from larder.session import new_output_dir
from larder.sources.requests import parse_requests as parse, purchase_rows, request_summary


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The parsed request log, materialised once in the shared checkpoint folder.

    JSON parsing is the costly part of every request job; later stages reuse the result
    instead of re-parsing for every action.
    """
    return parse(requests(spark, root)).checkpoint(eager=True)


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the typed nested request rows and summarises what was written."""
    path = os.path.join(new_output_dir(spark, "requests"), "typed")
    parsed_requests(spark, root).write.mode("errorifexists").parquet(path)
    return request_summary(spark.read.parquet(path))


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_orders(tables(spark, root), parsed_requests(spark, root))


def validate_menu_items(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_menu_items(tables(spark, root), parsed_requests(spark, root))


def validate_inventory(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_inventory(parsed_requests(spark, root))


def _new_orders(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed order create requests as purchase rows."""
    return purchase_rows(parsed_requests(spark, root)).where(~F.col("malformed"))


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    priced = stock.price_purchases(tables(spark, root), _new_orders(spark, root))
    return priced.select("seq", "amount", F.col("price_reason").alias("reason"))


def ingredient_demand(spark: SparkSession, root: str) -> DataFrame:
    demand = stock.ingredient_demand(tables(spark, root), _new_orders(spark, root))
    return demand.select("seq", "inventory_id", "required_quantity")


def available_stock(spark: SparkSession, root: str) -> DataFrame:
    return stock.available_stock(tables(spark, root))


def stock_shortages(spark: SparkSession, root: str) -> DataFrame:
    short = stock.stock_shortages(tables(spark, root), _new_orders(spark, root))
    return short.select("seq", "inventory_id", "required_quantity", "available_quantity")


def reserve_stock(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return stock.reserve_stock(t, data_clock(t))
