"""Runnable jobs about customer accounts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import tables
from larder.operators import customers, returning
from larder.session import new_output_dir


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Writes the merged customers and the orders with their new customer, and returns the merges."""
    t = tables(spark, root)
    out = new_output_dir(spark, "merge-customers")
    customers.merged_accounts(t).write.parquet(os.path.join(out, "merged"))
    merged = spark.read.parquet(os.path.join(out, "merged"))
    customers.merged_patrons(t, merged).write.parquet(os.path.join(out, "patrons"))
    customers.moved_orders(t, merged).write.parquet(os.path.join(out, "cafe_orders"))
    return customers.merge_report(t, merged)


def recommend_menu_items(spark: SparkSession, root: str,
                         until: dt.datetime = dt.datetime(2026, 2, 1)) -> DataFrame:
    return customers.recommend_menu_items(tables(spark, root), until)


def predict_returning_customers(spark: SparkSession, root: str,
                                until: dt.datetime = dt.datetime(2026, 2, 1)) -> DataFrame:
    return returning.predict_returning_customers(tables(spark, root), until)
