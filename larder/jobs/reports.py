"""Runnable report and search jobs over a folder of tables, with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.columns import MONTH_NAMES
from larder.jobs.common import data_clock, tables
from larder.operators import reports

# Search parameters of the registered jobs: a common word of the menu and of names.
SEARCH_TEXT = "an"
SEARCH_MIN = "5"
SEARCH_MAX = "60"


def total_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_sales(tables(spark, root))


def popular_items(spark: SparkSession, root: str) -> DataFrame:
    return reports.popular_items(tables(spark, root), k=10)


def ordered_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line counts per item over the default week ending at the data clock."""
    t = tables(spark, root)
    return reports.ordered_item_counts(t, now=data_clock(t))


def orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day of the data clock's month."""
    t = tables(spark, root)
    now = data_clock(t)
    return reports.orders_by_day(t, MONTH_NAMES[now.month - 1].capitalize(), now.year)


def orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders per month of the data clock's year."""
    t = tables(spark, root)
    return reports.orders_by_month(t, data_clock(t).year)


def search_menu(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_menu(tables(spark, root), SEARCH_TEXT, float(SEARCH_MIN),
                               float(SEARCH_MAX))


def search_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_orders(tables(spark, root), SEARCH_TEXT, float(SEARCH_MIN),
                                 float(SEARCH_MAX))


def search(spark: SparkSession, root: str) -> DataFrame:
    return reports.search(tables(spark, root), SEARCH_TEXT, None, SEARCH_MIN, SEARCH_MAX)


def inventory_page(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_page(tables(spark, root), "price", 2, 25)
