"""Nested order and product documents, and keyed lookups of many keys at once.

Lines are nested with one aggregation keyed by order: ``collect_set`` of the line struct both
nests and drops redelivered copies (they are identical), so no separate dedup shuffle runs.
Lookups semi-join the key list before nesting, so only the requested groups are built.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import key_frame
from larder.sources.tables import Tables

POSITION_TYPE = ("array<struct<order_item_id:bigint,menu_item_id:bigint,quantity:decimal(10,3),"
                 "price:decimal(10,2),customization:string>>")
COMPONENT_TYPE = ("array<struct<recipe_line_id:bigint,component_id:bigint,"
                  "component_name:string,required_qty:decimal(10,3)>>")


def _nest_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    positions = (
        lines.groupBy("order_id")
        .agg(F.array_sort(F.collect_set(F.struct(
            "order_item_id", "menu_item_id", "quantity", "price", "customization")))
            .alias("positions"))
    )
    return (
        orders.join(positions, "order_id", "left")
        .select("order_id", "status", "total_amount", "created_at", "updated_at", "customer_id",
                F.coalesce("positions", F.array().cast(POSITION_TYPE)).alias("positions"))
    )


def order_documents(t: Tables) -> DataFrame:
    """Every order with its distinct lines nested in line-id order; no lines gives ``[]``."""
    return _nest_orders(t.cafe_orders, t.order_lines)


def lookup_orders(t: Tables, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Order documents for the given keys; repeated keys give one row, unknown keys none."""
    keys = key_frame(t.cafe_orders.sparkSession, ids, "order_id").distinct()
    orders = t.cafe_orders.join(keys, "order_id", "left_semi")
    lines = t.order_lines.join(keys, "order_id", "left_semi")
    return _nest_orders(orders, lines)


def recipe_components(t: Tables) -> DataFrame:
    """Recipe lines whose ingredient exists, with the ingredient's name."""
    names = t.ingredients.select("inventory_id", F.col("name").alias("component_name"))
    return t.recipe_lines.join(names, "inventory_id").select(
        "recipe_line_id",
        F.col("menu_item_id").alias("product_id"),
        F.col("inventory_id").alias("component_id"),
        "component_name",
        F.col("quantity").alias("required_qty"),
    )


def _nest_products(products: DataFrame, components: DataFrame) -> DataFrame:
    nested = (
        components.groupBy("product_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "recipe_line_id", "component_id", "component_name", "required_qty")))
            .alias("components"))
    )
    return (
        products.withColumnRenamed("menu_item_id", "product_id")
        .join(nested, "product_id", "left")
        .select(
            "product_id",
            F.col("name").alias("title"),
            F.col("description").alias("details"),
            F.col("price").alias("unit_price"),
            F.col("size").alias("size_label"),
            F.col("category").alias("group"),
            F.col("tags").alias("labels"),
            F.coalesce("metadata", F.lit("{}")).alias("extras"),
            F.coalesce("components", F.array().cast(COMPONENT_TYPE)).alias("components"),
        )
    )


def menu_documents(t: Tables) -> DataFrame:
    """Every product with tags, metadata and its recipe sorted by recipe line."""
    return _nest_products(t.menu_items, recipe_components(t))


def lookup_menu_items(t: Tables, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Product documents for the given keys; repeated keys give one row."""
    keys = key_frame(t.menu_items.sparkSession, ids, "menu_item_id").distinct()
    products = t.menu_items.join(keys, "menu_item_id", "left_semi")
    components = recipe_components(t).join(
        keys.withColumnRenamed("menu_item_id", "product_id"), "product_id", "left_semi")
    return _nest_products(products, components)


def lookup_inventory(t: Tables, ids: DataFrame | Iterable[int] | None = None) -> DataFrame:
    """Ingredients in the API's field names: all, or those with the given keys."""
    rows = t.ingredients
    if ids is not None:
        keys = key_frame(rows.sparkSession, ids, "inventory_id").distinct()
        rows = rows.join(keys, "inventory_id", "left_semi")
    return rows.select(
        "inventory_id",
        F.col("name").alias("title"),
        F.col("quantity").alias("stock"),
        F.col("unit").alias("measure"),
        F.col("price").alias("unit_cost"),
    )


def lookup_customers(t: Tables, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Customers with the given keys; a missing preference reads as ``{}``."""
    keys = key_frame(t.patrons.sparkSession, ids, "customer_id").distinct()
    return t.patrons.join(keys, "customer_id", "left_semi").select(
        "customer_id", "name", "email", "phone",
        F.coalesce("preference", F.lit("{}")).alias("preference"),
    )
