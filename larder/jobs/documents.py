"""Runnable document, lookup and export jobs.

Lookups take their keys from the request log: the orders, products and ingredients that
requests name by id, and the customers that order requests name in their bodies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import integer_key
from larder.jobs.common import requests, tables
from larder.operators import documents
from larder.session import new_output_dir
from larder.sources import export


def _targets(spark: SparkSession, root: str, resource: str) -> DataFrame:
    """Integer target ids of the requests addressed to ``/<resource>/{id}``."""
    return (
        requests(spark, root)
        .where(F.col("route").contains(f"/{resource}/{{id}}"))
        .select(integer_key("target_id").alias("id"))
        .where(F.col("id").isNotNull())
    )


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.order_documents(tables(spark, root))


def lookup_orders(spark: SparkSession, root: str) -> DataFrame:
    return documents.lookup_orders(tables(spark, root), _targets(spark, root, "orders"))


def recipe_components(spark: SparkSession, root: str) -> DataFrame:
    return documents.recipe_components(tables(spark, root))


def menu_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.menu_documents(tables(spark, root))


def lookup_menu_items(spark: SparkSession, root: str) -> DataFrame:
    return documents.lookup_menu_items(tables(spark, root), _targets(spark, root, "menu"))


def lookup_inventory(spark: SparkSession, root: str) -> DataFrame:
    return documents.lookup_inventory(tables(spark, root), _targets(spark, root, "inventory"))


def lookup_customers(spark: SparkSession, root: str) -> DataFrame:
    ids = (
        requests(spark, root)
        .where(F.col("route") == "POST /orders")
        .select(integer_key(F.get_json_object("body", "$.customer_id")).alias("id"))
        .where(F.col("id").isNotNull())
    )
    return documents.lookup_customers(tables(spark, root), ids)


def _written(spark: SparkSession, path: str, key: str, key_field: str) -> DataFrame:
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", f"$.{key_field}").cast("bigint").alias(key),
        F.col("value").alias("document"),
    )


def export_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes every order document as JSON lines and returns what was written."""
    path = os.path.join(new_output_dir(spark, "order-documents"), "documents")
    export.write_documents(export.order_json(tables(spark, root)), path)
    return _written(spark, path, "order_id", "purchase_id")


def export_menu_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes every product document as JSON lines and returns what was written."""
    path = os.path.join(new_output_dir(spark, "menu-documents"), "documents")
    export.write_documents(export.menu_json(tables(spark, root)), path)
    return _written(spark, path, "product_id", "product_id")
