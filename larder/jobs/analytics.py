"""Runnable analytical jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import data_clock, tables
from larder.operators import analytics, insights


def ingredient_usage_by_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ingredient_usage_by_day(tables(spark, root))


def daily_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_stock_levels(tables(spark, root))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_lifecycle(tables(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_summary(tables(spark, root))


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_customers(tables(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohorts(tables(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_sales(tables(spark, root))


def orders_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orders_by_hour_of_week(tables(spark, root))


def menu_item_costs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.menu_item_costs(tables(spark, root))


def line_price_asof(spark: SparkSession, root: str) -> DataFrame:
    return analytics.line_price_asof(tables(spark, root))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return analytics.reorder_alerts(t, data_clock(t), days=7)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_distinct_customers(tables(spark, root))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_top_items(tables(spark, root))


def approx_line_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_line_value_quantiles(tables(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return insights.frequent_itemsets(tables(spark, root), min_support=0.005)


def forecast_ingredient_demand(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return insights.forecast_ingredient_demand(t, data_clock(t))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return insights.customer_segments(t, data_clock(t))


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stock_valuation(tables(spark, root))


def category_margin_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_margin_by_month(tables(spark, root))
