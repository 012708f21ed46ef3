"""Typed request rows from the raw request log.

Bodies are parsed once into Variant values with ``try_parse_json``; a body that does not
parse, is not an object, or holds a present field of the wrong JSON type (for example a count
sent as text) is flagged ``malformed`` instead of failing the job. Missing and unknown fields
are allowed, as the service's decoder allows them. Everything runs as column expressions in
the JVM; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import integer_key

# Route of each request and the kind of body it carries ('none' carries no body).
ROUTE_KINDS = {
    "POST /orders": "order",
    "PUT /orders/{id}": "order",
    "POST /orders/batch": "batch",
    "POST /menu": "product",
    "PUT /menu/{id}": "product",
    "POST /inventory": "ingredient",
    "PUT /inventory/{id}": "ingredient",
    "POST /orders/{id}/close": "none",
    "DELETE /orders/{id}": "none",
    "DELETE /menu/{id}": "none",
    "DELETE /inventory/{id}": "none",
}

POSITION_TYPE = "struct<item_id:string,count:bigint,unit_price:decimal(20,6),adjustments:string>"
ORDER_TYPE = (f"struct<customer_id:string,status:string,amount:decimal(20,6),note:string,"
              f"positions:array<{POSITION_TYPE}>>")
COMPONENT_TYPE = "struct<component_id:string,required_qty:decimal(20,6)>"
PRODUCT_TYPE = (f"struct<title:string,details:string,unit_price:decimal(20,6),size_label:string,"
                f"group:string,labels:array<string>,extras:string,"
                f"components:array<{COMPONENT_TYPE}>>")
INGREDIENT_TYPE = "struct<title:string,stock:decimal(20,6),measure:string,unit_cost:decimal(20,6)>"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("DOUBLE", "FLOAT")


def _type_at(v: Column, path: str) -> Column:
    """Variant type name of a field: null when absent, 'VOID' when JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _absent_or(t: Column, ok: Column) -> Column:
    return t.isNull() | (t == "VOID") | ok


def _is_string(v: Column, path: str) -> Column:
    t = _type_at(v, path)
    return _absent_or(t, t == "STRING")


def _is_number(v: Column, path: str) -> Column:
    t = _type_at(v, path)
    return _absent_or(t, t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"))


def _is_integer(v: Column, path: str) -> Column:
    t = _type_at(v, path)
    return _absent_or(t, t.isin(*_INTEGER_TYPES))


# Containers are recognised by casting to a map or array of Variant values, which reads only
# the top level; the schema of a whole object or array would walk and merge every element.
def _absent(v: Column, path: str) -> Column:
    value = F.try_variant_get(v, path, "variant")
    return value.isNull() | F.is_variant_null(value)


def _is_object(v: Column, path: str) -> Column:
    return _absent(v, path) | F.try_variant_get(v, path, "map<string,variant>").isNotNull()


def _is_array(v: Column, path: str) -> Column:
    return _absent(v, path) | F.try_variant_get(v, path, "array<variant>").isNotNull()


def _is_object_value(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _elements(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _all(array: Column, check) -> Column:
    return F.coalesce(F.forall(array, check), F.lit(True))


def _json_text(v: Column, path: str) -> Column:
    """The value's JSON text; null where it is absent or a JSON null."""
    return F.when(~_absent(v, path), F.to_json(F.try_variant_get(v, path, "variant")))


def _fits(v: Column, path: str, kind: str) -> Column:
    """Whether a number, if given, can be stored in a column of type ``kind``."""
    return _absent(v, path) | F.try_variant_get(v, path, kind).isNotNull()


def whole_json(body: Column) -> Column:
    """The one JSON value that a text consists of, else null.

    The parser ignores what follows a complete value, so the text is parsed inside an array and
    inside an object; only a single value fits into both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def order_well_typed(v: Column) -> Column:
    def position_ok(p: Column) -> Column:
        return (_is_object_value(p) & _is_string(p, "$.item_id") & _is_integer(p, "$.count")
                & _is_number(p, "$.unit_price") & _is_object(p, "$.adjustments"))

    return (
        _is_object_value(v)
        & _is_string(v, "$.purchase_id") & _is_string(v, "$.customer_id")
        & _is_string(v, "$.status") & _is_number(v, "$.amount") & _is_string(v, "$.note")
        & _is_string(v, "$.created") & _is_string(v, "$.updated")
        & _is_array(v, "$.positions") & _all(_elements(v, "$.positions"), position_ok)
    )


def order_value(v: Column) -> Column:
    positions = F.transform(_elements(v, "$.positions"), lambda p: F.struct(
        F.try_variant_get(p, "$.item_id", "string").alias("item_id"),
        F.try_variant_get(p, "$.count", "bigint").alias("count"),
        F.try_variant_get(p, "$.unit_price", "decimal(20,6)").alias("unit_price"),
        _json_text(p, "$.adjustments").alias("adjustments"),
    ))
    return F.struct(
        F.try_variant_get(v, "$.customer_id", "string").alias("customer_id"),
        F.try_variant_get(v, "$.status", "string").alias("status"),
        F.try_variant_get(v, "$.amount", "decimal(20,6)").alias("amount"),
        F.try_variant_get(v, "$.note", "string").alias("note"),
        positions.alias("positions"),
    )


def batch_well_typed(v: Column) -> Column:
    return (_is_object_value(v) & _is_array(v, "$.purchases")
            & _all(_elements(v, "$.purchases"), order_well_typed))


def product_well_typed(v: Column) -> Column:
    def component_ok(c: Column) -> Column:
        return (_is_object_value(c) & _is_string(c, "$.component_id")
                & _is_string(c, "$.component_name") & _is_number(c, "$.required_qty")
                & _is_number(c, "$.in_stock"))

    def label_ok(x: Column) -> Column:
        t = F.schema_of_variant(x)
        return t.isNull() | t.isin("STRING", "VOID")

    return (
        _is_object_value(v)
        & _is_string(v, "$.product_id") & _is_string(v, "$.title")
        & _is_string(v, "$.details") & _is_number(v, "$.unit_price")
        & _is_string(v, "$.size_label") & _is_string(v, "$.group")
        & _is_array(v, "$.labels") & _all(_elements(v, "$.labels"), label_ok)
        & _is_object(v, "$.extras")
        & _is_array(v, "$.components") & _all(_elements(v, "$.components"), component_ok)
    )


def product_value(v: Column) -> Column:
    components = F.transform(_elements(v, "$.components"), lambda c: F.struct(
        F.try_variant_get(c, "$.component_id", "string").alias("component_id"),
        F.try_variant_get(c, "$.required_qty", "decimal(20,6)").alias("required_qty"),
    ))
    return F.struct(
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.details", "string").alias("details"),
        F.try_variant_get(v, "$.unit_price", "decimal(20,6)").alias("unit_price"),
        F.try_variant_get(v, "$.size_label", "string").alias("size_label"),
        F.try_variant_get(v, "$.group", "string").alias("group"),
        F.try_variant_get(v, "$.labels", "array<string>").alias("labels"),
        _json_text(v, "$.extras").alias("extras"),
        components.alias("components"),
    )


def ingredient_well_typed(v: Column) -> Column:
    return (_is_object_value(v) & _is_string(v, "$.inventory_id") & _is_string(v, "$.title")
            & _is_number(v, "$.stock") & _is_string(v, "$.measure")
            & _is_number(v, "$.unit_cost"))


def ingredient_value(v: Column) -> Column:
    return F.struct(
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.stock", "decimal(20,6)").alias("stock"),
        F.try_variant_get(v, "$.measure", "string").alias("measure"),
        F.try_variant_get(v, "$.unit_cost", "decimal(20,6)").alias("unit_cost"),
    )


def _storable(v: Column, kind: Column) -> Column:
    """Whether all numbers of a body fit into the columns that would hold them."""
    def order_fits(order: Column) -> Column:
        return _all(_elements(order, "$.positions"), lambda p: _fits(p, "$.count", "decimal(10,3)"))

    return (
        F.when(kind == "order", order_fits(v))
        .when(kind == "batch", _all(_elements(v, "$.purchases"), order_fits))
        .when(kind == "product", _fits(v, "$.unit_price", "decimal(10,2)") & _all(
            _elements(v, "$.components"), lambda c: _fits(c, "$.required_qty", "decimal(10,3)")))
        .when(kind == "ingredient", _fits(v, "$.stock", "decimal(12,4)")
              & _fits(v, "$.unit_cost", "decimal(10,2)"))
        .otherwise(True)
    )


def to_store(parsed: DataFrame) -> DataFrame:
    """Requests to be written to tables: those with a number too large for its column are malformed."""
    return parsed.withColumn("malformed", F.col("malformed") | ~F.col("storable"))


def route_kind(route: Column) -> Column:
    expr = F.lit("none")
    for name, kind in reversed(list(ROUTE_KINDS.items())):
        expr = F.when(route == name, F.lit(kind)).otherwise(expr)
    return expr


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed request rows, one per row of ``raw`` (deduplicate by ``seq`` first).

    Columns: seq, received_at, route, kind, target_text, target_id, malformed, storable, order,
    purchases, product, ingredient. Only the struct of the row's kind is filled, and only
    when the body is well formed. ``storable`` is false if a number is too large for its column. Of a
    repeated field the last value counts; the session setting for that is switched on here.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    kind = route_kind(F.col("route"))
    staged = raw.select(
        "seq", "received_at", "route",
        kind.alias("kind"),
        F.col("target_id").alias("target_text"),
        integer_key("target_id", trim=False).alias("target_id"),
        whole_json(F.col("body")).alias("_v"),
    )
    v = F.col("_v")
    well_typed = (
        F.when(F.col("kind") == "order", order_well_typed(v))
        .when(F.col("kind") == "batch", batch_well_typed(v))
        .when(F.col("kind") == "product", product_well_typed(v))
        .when(F.col("kind") == "ingredient", ingredient_well_typed(v))
    )
    # The flag gets its own projection so the type checks run once per row; the typed
    # values below refer to the column instead of repeating the check.
    flagged = staged.withColumn(
        "malformed", (F.col("kind") != "none") & ~F.coalesce(well_typed, F.lit(False)))
    ok = ~F.col("malformed")

    def only(kind_name: str, value: Column, type_ddl: str) -> Column:
        return F.when(ok & (F.col("kind") == kind_name), value).otherwise(F.lit(None).cast(type_ddl))

    purchases = F.transform(_elements(v, "$.purchases"), order_value)
    return flagged.select(
        "seq", "received_at", "route", "kind", "target_text", "target_id", "malformed",
        F.coalesce(_storable(v, F.col("kind")), F.lit(True)).alias("storable"),
        only("order", order_value(v), ORDER_TYPE).alias("order"),
        only("batch", F.coalesce(purchases, F.array().cast(f"array<{ORDER_TYPE}>")),
             f"array<{ORDER_TYPE}>").alias("purchases"),
        only("product", product_value(v), PRODUCT_TYPE).alias("product"),
        only("ingredient", ingredient_value(v), INGREDIENT_TYPE).alias("ingredient"),
    )


def request_summary(parsed: DataFrame) -> DataFrame:
    """Per request: kind, target, malformed flag and the sizes of its nested arrays."""
    lines = F.coalesce(F.size("order.positions"), F.lit(0))
    batch_lines = F.aggregate(
        "purchases", F.lit(0), lambda acc, p: acc + F.coalesce(F.size(p["positions"]), F.lit(0)))
    kind = F.col("kind")
    good = ~F.col("malformed")
    return parsed.select(
        "seq", "route", "kind", "target_id", "malformed",
        F.when(good & (kind == "order"), F.lit(1))
        .when(good & (kind == "batch"), F.size("purchases")).cast("int").alias("purchases"),
        F.when(good & (kind == "order"), lines)
        .when(good & (kind == "batch"), batch_lines).cast("int").alias("positions"),
        F.when(good & (kind == "product"),
               F.coalesce(F.size("product.components"), F.lit(0))).cast("int").alias("components"),
    )


def purchase_rows(parsed: DataFrame, routes: tuple[str, ...] = ("POST /orders",)) -> DataFrame:
    """One row per purchase: single orders get ``purchase_index`` 0, batches one per element.

    Columns: seq, purchase_index, target_id, malformed, received_at, customer_id, status,
    positions. A malformed request keeps one row with null order fields.
    """
    chosen = parsed.where(F.col("route").isin(*routes))
    singles = chosen.where(F.col("kind") == "order").select(
        "seq", F.lit(0).alias("purchase_index"), "target_id", "malformed", "received_at",
        F.col("order.customer_id").alias("customer_id"),
        F.col("order.status").alias("status"),
        F.col("order.positions").alias("positions"),
    )
    batches = chosen.where(F.col("kind") == "batch")
    exploded = batches.where(~F.col("malformed")).select(
        "seq", "target_id", "malformed", "received_at",
        F.posexplode("purchases").alias("purchase_index", "p"),
    ).select(
        "seq", "purchase_index", "target_id", "malformed", "received_at",
        F.col("p.customer_id").alias("customer_id"),
        F.col("p.status").alias("status"),
        F.col("p.positions").alias("positions"),
    )
    broken = batches.where(F.col("malformed")).select(
        "seq", F.lit(None).cast("int").alias("purchase_index"), "target_id", "malformed",
        "received_at", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast(f"array<{POSITION_TYPE}>").alias("positions"),
    )
    return singles.unionByName(exploded).unionByName(broken)
