"""JSON documents for downstream consumers, written as JSON text files.

Documents are built with ``to_json`` over structs, so serialization runs in the JVM. The
free-form JSON columns are embedded as objects, not as quoted strings, by parsing them into
Variant values first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.documents import menu_documents, order_documents
from larder.sources.tables import Tables

_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _json_object(col: str) -> F.Column:
    """Stored JSON text as an embedded object; null or unparsable text becomes ``{}``."""
    return F.coalesce(F.try_parse_json(F.col(col)), F.parse_json(F.lit("{}")))


def order_json(t: Tables) -> DataFrame:
    """``(order_id, document)``: each order with its lines in line-id order."""
    docs = order_documents(t)
    position = F.transform("positions", lambda p: F.struct(
        p["menu_item_id"].alias("item_id"),
        p["quantity"].alias("count"),
        p["price"].alias("unit_price"),
        F.coalesce(F.try_parse_json(p["customization"]), F.parse_json(F.lit("{}")))
        .alias("adjustments"),
    ))
    document = F.to_json(F.struct(
        F.col("order_id").cast("string").alias("purchase_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("status"),
        F.col("total_amount").alias("amount"),
        F.date_format("created_at", _ISO).alias("created"),
        F.date_format("updated_at", _ISO).alias("updated"),
        position.alias("positions"),
    ), {"ignoreNullFields": "false"})
    return docs.select("order_id", document.alias("document"))


def menu_json(t: Tables) -> DataFrame:
    """``(product_id, document)``: each product with its recipe; null details and size omitted."""
    docs = menu_documents(t)
    components = F.transform("components", lambda c: F.struct(
        c["component_id"].cast("string").alias("component_id"),
        c["component_name"].alias("component_name"),
        c["required_qty"].alias("required_qty"),
    ))
    document = F.to_json(F.struct(
        F.col("product_id").cast("string").alias("product_id"),
        "title", "details", "unit_price", "size_label", F.col("group"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        _json_object("extras").alias("extras"),
        components.alias("components"),
    ))
    return docs.select("product_id", document.alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write ``(key, document)`` rows as JSON lines, one document per line."""
    docs.select(F.col("document").alias("value")).write.mode("errorifexists").text(path)
