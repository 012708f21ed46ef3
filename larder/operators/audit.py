"""Audits of a snapshot: schema guarantees, stock and order reconciliation, held stock.

Row-level rules (required values, enums, lengths) are evaluated in one pass per table: each
row yields an array of its violations, which is then exploded. Key and uniqueness rules are
grouped aggregates, and references are anti joins, so every rule is one scan or one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.validation import ORDER_STATUSES, SIZES, TRANSACTION_TYPES, UNITS
from larder.sources.tables import DOMAIN_TABLES, KEY_COLUMNS, Tables, distinct_rows, schema_of

# Columns that may hold null; every other column of the ten tables is required.
NULLABLE = {
    ("patrons", "preference"), ("menu_items", "description"), ("menu_items", "size"),
    ("menu_items", "tags"), ("menu_items", "metadata"), ("order_lines", "customization"),
    ("order_lines", "menu_item_id"),
}

# Enumerated columns and their allowed values (exact case).
ENUMS = {
    ("cafe_orders", "status"): ORDER_STATUSES,
    ("status_events", "status"): ORDER_STATUSES,
    ("menu_items", "size"): SIZES,
    ("ingredients", "unit"): UNITS,
    ("stock_moves", "transaction_type"): TRANSACTION_TYPES,
}

# Longest allowed text, in characters.
LENGTHS = {
    ("patrons", "name"): 255, ("patrons", "email"): 255, ("patrons", "phone"): 20,
    ("ingredients", "name"): 255, ("menu_items", "name"): 100, ("menu_items", "category"): 50,
}

# References from a child column to the key of a parent table.
FOREIGN_KEYS = (
    ("cafe_orders", "customer_id", "patrons"),
    ("order_lines", "order_id", "cafe_orders"),
    ("order_lines", "menu_item_id", "menu_items"),
    ("status_events", "order_id", "cafe_orders"),
    ("price_changes", "menu_item_id", "menu_items"),
    ("recipe_lines", "menu_item_id", "menu_items"),
    ("recipe_lines", "inventory_id", "ingredients"),
    ("reservations", "order_id", "cafe_orders"),
    ("reservations", "inventory_id", "ingredients"),
    ("stock_moves", "inventory_id", "ingredients"),
)

# Columns whose values no two rows of a table may share.
UNIQUE = {
    "patrons": ["email"], "menu_items": ["name"], "order_lines": ["order_id", "menu_item_id"],
}

VIOLATION_COLUMNS = ("table", "rule", "column", "key")


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.lit(column).alias("column"),
        F.col(KEY_COLUMNS[table]).cast("string").alias("key"),
    )


def row_violations(table: str) -> F.Column:
    """The rules that a row breaks by itself, as an array of structs ``rule, column``."""
    checks = []
    for field in schema_of(table).fields:
        name = field.name
        if (table, name) not in NULLABLE:
            checks.append(F.when(F.col(name).isNull(), F.struct(
                F.lit("not_null").alias("rule"), F.lit(name).alias("column"))))
        if (table, name) in ENUMS:
            checks.append(F.when(F.col(name).isNotNull() & ~F.col(name).isin(*ENUMS[table, name]),
                                 F.struct(F.lit("enum").alias("rule"), F.lit(name).alias("column"))))
        if (table, name) in LENGTHS:
            checks.append(F.when(F.length(name) > LENGTHS[table, name], F.struct(
                F.lit("length").alias("rule"), F.lit(name).alias("column"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _row_rules(t: Tables, table: str) -> DataFrame:
    return (
        t.get(table).select(F.col(KEY_COLUMNS[table]).cast("string").alias("key"),
                            F.explode(row_violations(table)).alias("v"))
        .select(F.lit(table).alias("table"), "v.rule", "v.column", "key")
    )


def _primary_key(t: Tables, table: str) -> DataFrame:
    key = KEY_COLUMNS[table]
    repeated = (t.get(table).where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1))
    return _violations(repeated, table, "primary_key", key)


def _unique(t: Tables, table: str, columns: list[str], label: str) -> DataFrame:
    key = KEY_COLUMNS[table]
    df = t.get(table).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    shared = (df.groupBy(*columns).agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
              .where(F.col("_lo") != F.col("_hi")).select(*columns))
    return _violations(df.join(shared, columns, "left_semi"), table, "unique", label)


def _foreign_key(t: Tables, table: str, column: str, parent: str) -> DataFrame:
    parent_keys = t.get(parent).select(F.col(KEY_COLUMNS[parent]).alias(column))
    orphans = t.get(table).where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
    return _violations(orphans, table, "foreign_key", column)


def check_constraints(t: Tables) -> DataFrame:
    """One row per distinct (table, rule, column, key) violation of the schema's guarantees."""
    parts = [_row_rules(t, name) for name in DOMAIN_TABLES]
    parts += [_primary_key(t, name) for name in DOMAIN_TABLES]
    parts += [_unique(t, name, columns, ",".join(columns)) for name, columns in UNIQUE.items()]
    parts += [_foreign_key(t, *fk) for fk in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts).distinct()


def stock_reconciliation(t: Tables) -> DataFrame:
    """On-hand quantity against the running total of each ingredient's ledger."""
    ledger = t.moves().groupBy("inventory_id").agg(
        F.sum("change_amount").alias("_total"), F.count(F.lit(1)).alias("moves"))
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(20,4)")
    return (
        t.ingredients.select("inventory_id", "quantity").join(ledger, "inventory_id", "left")
        .select("inventory_id", "quantity", total.alias("ledger_total"),
                (F.col("quantity") - total).cast("decimal(20,4)").alias("difference"),
                F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"))
    )


def order_total_reconciliation(t: Tables) -> DataFrame:
    """Each order's stored total against the exact value of its distinct lines."""
    per_order = t.lines().groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("_value"),
        F.count(F.lit(1)).alias("line_count"))
    value = F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(24,5)")
    rounded = F.round(value, 0).cast("decimal(20,2)")
    return (
        t.cafe_orders.select("order_id", F.col("total_amount").alias("stored_total"))
        .join(per_order, "order_id", "left")
        .select("order_id", "stored_total", value.alias("line_total"),
                rounded.alias("rounded_total"),
                F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                (F.col("stored_total") == rounded).alias("matches"))
    )


def reservation_audit(t: Tables) -> DataFrame:
    """Orders whose held stock per ingredient differs from what their lines require."""
    orders = t.cafe_orders.select("order_id", "status")
    open_ids = orders.where(F.col("status") == "open").select("order_id")
    held = (t.order_lines.where(F.col("menu_item_id").isNotNull())
            .join(open_ids, "order_id", "left_semi"))
    expected = (
        distinct_rows(held, "order_lines")
        .select("order_id", "menu_item_id", F.col("quantity").alias("_line_qty"))
        .join(t.recipe_lines.select("menu_item_id", "inventory_id",
                                    F.col("quantity").alias("_recipe_qty")), "menu_item_id")
        .groupBy("order_id", "inventory_id")
        .agg(F.sum(F.col("_line_qty") * F.col("_recipe_qty")).alias("_expected"))
    )
    reserved = t.reservations.groupBy("order_id", "inventory_id").agg(
        F.sum("reserved_quantity").alias("_reserved"))
    exp = F.coalesce(F.col("_expected"), F.lit(0)).cast("decimal(24,6)")
    res = F.coalesce(F.col("_reserved"), F.lit(0)).cast("decimal(22,4)")
    return (
        expected.join(reserved, ["order_id", "inventory_id"], "full")
        .join(orders, "order_id")
        .where(exp != res)
        .select("order_id", "status", "inventory_id", exp.alias("expected"),
                res.alias("reserved"))
    )


def status_history_audit(t: Tables) -> DataFrame:
    """Orders whose status log is missing, lacks an 'open' event, or ends elsewhere."""
    last = F.max_by(F.col("status"), F.struct("changed_at", "history_id"))
    logs = t.events().groupBy("order_id").agg(
        last.alias("last_logged"),
        F.count(F.lit(1)).alias("_events"),
        F.bool_or(F.col("status") == "open").alias("_has_open"))
    problem = (
        F.when(F.col("_events").isNull(), F.lit("no events"))
        .when(~F.col("_has_open"), F.lit("no open event"))
        .when(F.col("last_logged") != F.col("status"), F.lit("mismatch"))
    )
    return (
        t.cafe_orders.select("order_id", "status").join(logs, "order_id", "left")
        .select("order_id", "status", "last_logged", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
