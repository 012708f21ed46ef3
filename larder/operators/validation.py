"""Request validation: the first rule each request breaks, or null when it is valid.

Rules are ``when`` chains, evaluated in the service's order. Per-line rules walk the nested
array with ``transform`` and take the first failure, so no explode or regroup is needed.
Existence checks are joins against key columns of the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import blank, integer_key
from larder.sources.tables import Tables

# Messages of the order rules, in the order they are checked.
MALFORMED = "malformed"
NO_CLIENT = "client id is required"
NO_POSITIONS = "at least one position is required"
NOT_OPEN = "purchase state must be 'open'"
NO_ITEM_ID = "missing item id"
BAD_COUNT = "invalid item count"
NO_CUSTOMER = "customer not found"
NO_STOCK = "inventory not available"
NO_PRODUCT = "product not found"

# Messages of the product rules, in the order they are checked.
NO_TITLE = "product title is required"
BAD_PRICE = "unit price must be greater than 0"
NO_GROUP = "product group is required"
NO_COMPONENTS = "components list cannot be empty"
NO_COMPONENT_ID = "component id is required"
BAD_COMPONENT_QTY = "component quantity must be greater than 0"
UNKNOWN_COMPONENT = "component not found"
BAD_SIZE = "invalid size"
NAME_TAKEN = "name already exists"

# Messages of the ingredient rules, in the order they are checked.
NO_INGREDIENT_TITLE = "inventory item title is required"
BAD_STOCK = "stock must be greater than zero"
BAD_UNIT_COST = "unit cost must be greater than zero"
BAD_UNIT = "invalid measurement unit (expected: kg, l, pcs)"

# Allowed values of the enumerated columns.
ORDER_STATUSES = ("open", "completed", "canceled")
SIZES = ("small", "medium", "large", "extra_large")
UNITS = ("kg", "l", "pcs")
TRANSACTION_TYPES = ("addition", "consumption")


def first_failure(items: Column, check) -> Column:
    """The first non-null result of ``check`` over an array, or null."""
    return F.try_element_at(F.filter(F.transform(items, check), lambda x: x.isNotNull()),
                            F.lit(1))


def order_rule_failure(customer_id: Column, status: Column, positions: Column) -> Column:
    """First failing order rule that needs no lookup, or null."""
    def position_failure(p: Column) -> Column:
        return (F.when(blank(p["item_id"]), F.lit(NO_ITEM_ID))
                .when(p["count"].isNull() | (p["count"] <= 0), F.lit(BAD_COUNT)))

    return (
        F.when(blank(customer_id), F.lit(NO_CLIENT))
        .when(F.coalesce(F.size(positions), F.lit(0)) == 0, F.lit(NO_POSITIONS))
        .when(status.isNull() | (status != "open"), F.lit(NOT_OPEN))
        .otherwise(first_failure(positions, position_failure))
    )


def with_customer_check(rows: DataFrame, t: Tables) -> DataFrame:
    """Adds ``customer_found``: the trimmed customer id is an integer naming a customer."""
    known = t.patrons.select(F.col("customer_id").alias("_customer_key"),
                             F.lit(True).alias("customer_found"))
    keyed = rows.withColumn("_customer_key", integer_key("customer_id"))
    return (keyed.join(known, "_customer_key", "left")
            .withColumn("customer_found", F.coalesce("customer_found", F.lit(False)))
            .drop("_customer_key"))


def order_failure(rows: DataFrame, t: Tables) -> DataFrame:
    """Adds ``reason``: malformed, then the order rules, then the customer check."""
    checked = with_customer_check(rows, t)
    rule = order_rule_failure(F.col("customer_id"), F.col("status"), F.col("positions"))
    return checked.withColumn(
        "reason",
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .otherwise(F.coalesce(rule, F.when(~F.col("customer_found"), F.lit(NO_CUSTOMER)))),
    )


def validate_orders(t: Tables, parsed: DataFrame) -> DataFrame:
    """(seq, reason) for order create and update requests."""
    rows = parsed.where(F.col("route").isin("POST /orders", "PUT /orders/{id}")).select(
        "seq", "malformed",
        F.col("order.customer_id").alias("customer_id"),
        F.col("order.status").alias("status"),
        F.col("order.positions").alias("positions"),
    )
    return order_failure(rows, t).select("seq", "reason")


def product_rule_failure(product: Column) -> Column:
    """First failing product rule that needs no lookup (component existence comes later)."""
    def component_failure(c: Column) -> Column:
        return (F.when(blank(c["component_id"]), F.lit(NO_COMPONENT_ID))
                .when(c["required_qty"].isNull() | (c["required_qty"] <= 0),
                      F.lit(BAD_COMPONENT_QTY)))

    price = product["unit_price"]
    return (
        F.when(blank(product["title"]), F.lit(NO_TITLE))
        .when(price.isNull() | (price <= 0), F.lit(BAD_PRICE))
        .when(blank(product["group"]), F.lit(NO_GROUP))
        .when(F.coalesce(F.size(product["components"]), F.lit(0)) == 0, F.lit(NO_COMPONENTS))
        .otherwise(first_failure(product["components"], component_failure))
    )


def size_value(size_label: Column) -> Column:
    """A missing or empty size label means no size."""
    return F.when(size_label.isNull() | (size_label == ""), F.lit(None).cast("string")) \
        .otherwise(size_label)


def bad_size(size_label: Column) -> Column:
    s = size_value(size_label)
    return s.isNotNull() & ~s.isin(*SIZES)


def with_component_check(rows: DataFrame, t: Tables) -> DataFrame:
    """Adds ``components_found``: every component id names an ingredient (as a number)."""
    known = t.ingredients.select(F.col("inventory_id").alias("_component_key"),
                                 F.lit(True).alias("_found"))
    parts = (
        rows.select("seq", F.explode("product.components").alias("c"))
        .select("seq", integer_key(F.col("c.component_id")).alias("_component_key"))
        .join(known, "_component_key", "left")
        .groupBy("seq")
        .agg(F.bool_and(F.coalesce("_found", F.lit(False))).alias("components_found"))
    )
    return (rows.join(parts, "seq", "left")
            .withColumn("components_found", F.coalesce("components_found", F.lit(True))))


def product_failure(rows: DataFrame, t: Tables) -> DataFrame:
    """Adds ``reason_before_name``: every product rule except the name clash."""
    checked = with_component_check(rows, t)
    product = F.col("product")
    rule = product_rule_failure(product)
    return checked.withColumn(
        "reason_before_name",
        F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(F.coalesce(
            rule,
            F.when(~F.col("components_found"), F.lit(UNKNOWN_COMPONENT)),
            F.when(bad_size(product["size_label"]), F.lit(BAD_SIZE)),
        )),
    )


def validate_new_products(t: Tables, parsed: DataFrame) -> DataFrame:
    """(seq, product, reason) for product create requests, in the order they apply.

    A title may not equal an existing name or the title of an earlier accepted request; the
    earliest otherwise-valid request with a title wins it.
    """
    rows = parsed.where(F.col("route") == "POST /menu").select("seq", "malformed", "product")
    checked = product_failure(rows, t)
    taken = t.menu_items.select(F.col("name").alias("_title"), F.lit(True).alias("_taken")) \
        .dropDuplicates(["_title"])
    candidates = (checked.withColumn("_title", F.col("product.title"))
                  .join(taken, "_title", "left")
                  .withColumn("_eligible", F.col("reason_before_name").isNull()
                              & F.col("_taken").isNull()))
    # The earliest eligible request per title keeps it. A grouped minimum (partially
    # aggregated before the shuffle) stays balanced even when one title is very common.
    winners = (candidates.where("_eligible").groupBy("_title")
               .agg(F.min("seq").alias("_first_seq")))
    ranked = candidates.join(winners, "_title", "left")
    reason = F.coalesce(
        F.col("reason_before_name"),
        F.when(F.col("_taken") | (F.col("seq") > F.col("_first_seq")), F.lit(NAME_TAKEN)),
    )
    return ranked.select("seq", "product", reason.alias("reason"))


def validate_menu_items(t: Tables, parsed: DataFrame) -> DataFrame:
    """(seq, reason) for product create requests."""
    return validate_new_products(t, parsed).select("seq", "reason")


def ingredient_failure(ingredient: Column) -> Column:
    stock, cost, unit = ingredient["stock"], ingredient["unit_cost"], ingredient["measure"]
    return (
        F.when(blank(ingredient["title"]), F.lit(NO_INGREDIENT_TITLE))
        .when(stock.isNull() | (stock <= 0), F.lit(BAD_STOCK))
        .when(cost.isNull() | (cost <= 0), F.lit(BAD_UNIT_COST))
        .when(unit.isNull() | ~unit.isin(*UNITS), F.lit(BAD_UNIT))
    )


def validate_inventory(parsed: DataFrame) -> DataFrame:
    """(seq, reason) for ingredient create and update requests."""
    rows = parsed.where(F.col("route").isin("POST /inventory", "PUT /inventory/{id}"))
    reason = F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(
        ingredient_failure(F.col("ingredient")))
    return rows.select("seq", reason.alias("reason"))
