"""Bulk menu and ingredient changes, with the change logs they produce.

Requests apply in seq order. When several accepted requests write the same key, each sees the
state left by the earlier ones (``lag`` over that key's accepted writes) and the latest wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import integer_key, ts_literal
from larder.functions.ordered import dense_new_keys, previous_value
from larder.operators.changes import Changes, append, max_key
from larder.operators.names import judge_renames
from larder.operators.validation import (
    MALFORMED, NAME_TAKEN, NO_PRODUCT, ingredient_failure, product_failure, size_value,
    validate_new_products,
)
from larder.sources.requests import to_store
from larder.sources.tables import Tables

INGREDIENT_NOT_FOUND = "inventory item not found"


def _verdict(reason: F.Column) -> F.Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def _product_row(key: str) -> list[F.Column]:
    p = F.col("product")
    return [
        F.col(key).alias("menu_item_id"),
        p["title"].alias("name"),
        p["details"].alias("description"),
        p["unit_price"].cast("decimal(10,2)").alias("price"),
        size_value(p["size_label"]).alias("size"),
        p["group"].alias("category"),
        p["labels"].alias("tags"),
        F.coalesce(p["extras"], F.lit("{}")).alias("metadata"),
    ]


def _recipe_rows(t: Tables, products: DataFrame, key: str) -> DataFrame:
    rows = products.select(
        "seq", F.col(key).alias("menu_item_id"),
        F.posexplode("product.components").alias("position", "c"),
    ).select(
        "seq", "menu_item_id", "position",
        integer_key(F.col("c.component_id")).alias("inventory_id"),
        F.col("c.required_qty").cast("decimal(10,3)").alias("quantity"))
    keyed = dense_new_keys(rows.withColumn("_new", F.lit(True)), ["seq", "position"], "_new",
                           max_key(t.recipe_lines, "recipe_line_id"), "recipe_line_id")
    return keyed.select("recipe_line_id", "menu_item_id", "inventory_id", "quantity")


def create_menu_items(t: Tables, parsed: DataFrame) -> Changes:
    """Validate ``POST /menu`` requests and append accepted products with their recipes."""
    judged = validate_new_products(t, to_store(parsed))
    keyed = dense_new_keys(judged.withColumn("_ok", F.col("reason").isNull()), ["seq"], "_ok",
                           max_key(t.menu_items, "menu_item_id"), "menu_item_id")
    keyed = keyed.checkpoint(eager=True)
    verdicts = keyed.select("seq", _verdict(F.col("reason")).alias("verdict"), "reason",
                            "menu_item_id")
    accepted = keyed.where(F.col("reason").isNull())
    appended = {
        "menu_items": accepted.select(*_product_row("menu_item_id")),
        "recipe_lines": _recipe_rows(t, accepted, "menu_item_id"),
    }
    return Changes(verdicts, append(t, appended), appended)


def judge_product_updates(t: Tables, parsed: DataFrame) -> DataFrame:
    """``PUT /menu/{id}`` requests with ``reason``, ``old_price`` and ``new_price``.

    The name rule compares the title with the names other products hold when the request
    applies: their stored names, as changed by earlier accepted updates.
    """
    rows = to_store(parsed).where(F.col("route") == "PUT /menu/{id}").select(
        "seq", "malformed", "product", "target_id")
    products = t.menu_items.select(F.col("menu_item_id").alias("target_id"),
                                   F.col("price").alias("_stored_price"),
                                   F.lit(True).alias("_exists"))
    checked = product_failure(rows, t).join(products, "target_id", "left")
    pre = F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(F.coalesce(
        F.when(F.col("_exists").isNull(), F.lit(NO_PRODUCT)), F.col("reason_before_name")))
    checked = checked.withColumn("_pre", pre).withColumn("_title", F.col("product.title"))
    taken = judge_renames(
        t.menu_items.select(F.col("menu_item_id").alias("holder"), F.col("name").alias("title")),
        checked.where(F.col("_pre").isNull()).select(
            "seq", F.col("target_id").alias("holder"), F.col("_title").alias("title")))
    judged = checked.join(taken, "seq", "left").withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(F.col("name_taken"), F.lit(NAME_TAKEN))))
    accepted = previous_value(
        judged.where(F.col("reason").isNull())
        .withColumn("_price", F.col("product.unit_price").cast("decimal(10,2)")),
        "target_id", ["seq"], "_price", "_previous_price")
    accepted = accepted.withColumn(
        "old_price", F.coalesce(F.col("_previous_price"), F.col("_stored_price")))
    return judged.join(accepted.select("seq", "old_price"), "seq", "left").withColumn(
        "new_price", F.when(F.col("reason").isNull(),
                            F.col("product.unit_price").cast("decimal(10,2)")))


def update_menu_items(t: Tables, parsed: DataFrame, now: dt.datetime) -> Changes:
    """Overwrite products, replace their recipes and log price changes; lines keep prices."""
    judged = judge_product_updates(t, parsed).checkpoint(eager=True)
    verdicts = judged.select("seq", F.col("target_id").alias("menu_item_id"),
                             _verdict(F.col("reason")).alias("verdict"), "reason",
                             "old_price", "new_price")
    accepted = judged.where(F.col("reason").isNull())
    latest = accepted.groupBy("target_id").agg(F.max("seq").alias("seq"))
    winners = accepted.join(latest, ["target_id", "seq"])
    changed = winners.select(F.col("target_id").alias("menu_item_id"))
    prices = price_change_rows(t, accepted, now)
    new_tables = t.with_tables(
        menu_items=t.menu_items.join(changed, "menu_item_id", "left_anti")
        .unionByName(winners.select(*_product_row("target_id"))),
        recipe_lines=t.recipe_lines.join(changed, "menu_item_id", "left_anti")
        .unionByName(_recipe_rows(t, winners, "target_id")),
        price_changes=t.price_changes.unionByName(prices.drop("seq")),
    )
    return Changes(verdicts, new_tables, {"price_changes": prices.drop("seq")})


def price_change_rows(t: Tables, accepted_updates: DataFrame, now: dt.datetime) -> DataFrame:
    """One price change per accepted update whose price differs from the one before it."""
    changed = accepted_updates.where(F.col("old_price") != F.col("new_price"))
    keyed = dense_new_keys(changed.withColumn("_new", F.lit(True)), ["seq"], "_new",
                           max_key(t.price_changes, "price_id"), "price_id")
    return keyed.select("price_id", "seq", F.col("target_id").alias("menu_item_id"),
                        "old_price", "new_price", ts_literal(now).alias("changed_at"))


def price_change_log(t: Tables, parsed: DataFrame, now: dt.datetime) -> DataFrame:
    accepted = judge_product_updates(t, parsed).where(F.col("reason").isNull())
    return price_change_rows(t, accepted, now).select(
        "seq", "menu_item_id", "old_price", "new_price", "changed_at")


def _existing_targets(parsed: DataFrame, route: str, table: DataFrame, key: str) -> DataFrame:
    return (parsed.where(F.col("route") == route)
            .select(F.col("target_id").alias(key)).where(F.col(key).isNotNull()).distinct()
            .join(table.select(key), key, "left_semi"))


def _removed_counts(gone: DataFrame, key: str, parts: dict[str, tuple[DataFrame, str]]):
    out = gone
    for label, (df, counted) in parts.items():
        n = (df.join(gone, key, "left_semi").groupBy(key)
             .agg(F.count_distinct(counted).alias(label)))
        out = out.join(n, key, "left")
    return out.select(key, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in parts])


def delete_menu_items(t: Tables, parsed: DataFrame) -> Changes:
    """Remove products with recipes and price history; their order lines lose the reference."""
    gone = _existing_targets(parsed, "DELETE /menu/{id}", t.menu_items, "menu_item_id")
    counts = _removed_counts(gone, "menu_item_id", {
        "recipe_lines_removed": (t.recipe_lines, "recipe_line_id"),
        "price_changes_removed": (t.price_changes, "price_id"),
        "lines_detached": (t.order_lines, "order_item_id"),
    })
    detached = gone.withColumn("_gone", F.lit(True))
    lines = t.order_lines.join(detached, "menu_item_id", "left").withColumn(
        "menu_item_id", F.when(F.col("_gone"), F.lit(None).cast("bigint"))
        .otherwise(F.col("menu_item_id"))).drop("_gone").select(*t.order_lines.columns)
    new_tables = t.with_tables(
        menu_items=t.menu_items.join(gone, "menu_item_id", "left_anti"),
        recipe_lines=t.recipe_lines.join(gone, "menu_item_id", "left_anti"),
        price_changes=t.price_changes.join(gone, "menu_item_id", "left_anti"),
        order_lines=lines,
    )
    return Changes(counts, new_tables, {})


def _ingredient_writes(t: Tables, parsed: DataFrame) -> DataFrame:
    """Ingredient create and update requests with ``reason`` and, when accepted, the write."""
    rows = to_store(parsed).where(F.col("route").isin("POST /inventory", "PUT /inventory/{id}")).select(
        "seq", "route", "malformed", "ingredient", "target_id")
    existing = t.ingredients.select(F.col("inventory_id").alias("target_id"),
                                    F.col("quantity").alias("_stored_qty"),
                                    F.lit(True).alias("_exists"))
    joined = rows.join(existing, "target_id", "left")
    is_update = F.col("route") == "PUT /inventory/{id}"
    reason = F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(F.coalesce(
        ingredient_failure(F.col("ingredient")),
        F.when(is_update & F.col("_exists").isNull(), F.lit(INGREDIENT_NOT_FOUND))))
    return joined.withColumn("reason", reason).withColumn("is_update", is_update)


def judge_ingredient_writes(t: Tables, parsed: DataFrame) -> DataFrame:
    """Adds new keys for accepted creates and, per write, the stock change it logs."""
    writes = _ingredient_writes(t, parsed)
    keyed = dense_new_keys(
        writes.withColumn("_new", F.col("reason").isNull() & ~F.col("is_update")),
        ["seq"], "_new", max_key(t.ingredients, "inventory_id"), "_created_id")
    keyed = keyed.withColumn(
        "inventory_id", F.when(F.col("reason").isNull(),
                               F.coalesce(F.col("_created_id"), F.col("target_id"))))
    stock = F.col("ingredient.stock").cast("decimal(12,4)")
    accepted = previous_value(
        keyed.where(F.col("reason").isNull()).withColumn("_stock", stock),
        "inventory_id", ["seq"], "_stock", "_previous_stock")
    accepted = accepted.withColumn(
        "_before", F.coalesce(F.col("_previous_stock"),
                              F.when(F.col("is_update"), F.col("_stored_qty")),
                              F.lit(0).cast("decimal(12,4)")))
    change = (stock - F.col("_before")).cast("decimal(12,4)")
    accepted = accepted.select(
        "seq", change.alias("change_amount"),
        F.when(change > 0, F.lit("addition")).otherwise(F.lit("consumption"))
        .alias("transaction_type"))
    return keyed.join(accepted, "seq", "left")


def _ledger(t: Tables, judged: DataFrame, now: dt.datetime) -> DataFrame:
    accepted = judged.where(F.col("reason").isNull())
    keyed = dense_new_keys(accepted.withColumn("_new", F.lit(True)), ["seq"], "_new",
                           max_key(t.stock_moves, "transaction_id"), "transaction_id")
    return keyed.select("transaction_id", "seq", "inventory_id", "change_amount",
                        "transaction_type", ts_literal(now).alias("occurred_at"))


def inventory_ledger(t: Tables, parsed: DataFrame, now: dt.datetime) -> DataFrame:
    """A signed ledger row per accepted ingredient write, as the stock trigger logs them."""
    return _ledger(t, judge_ingredient_writes(t, parsed), now).select(
        "seq", "inventory_id", "change_amount", "transaction_type", "occurred_at")


def _ingredient_row(key: str) -> list[F.Column]:
    i = F.col("ingredient")
    return [F.col(key).alias("inventory_id"), i["title"].alias("name"),
            i["stock"].cast("decimal(12,4)").alias("quantity"), i["measure"].alias("unit"),
            i["unit_cost"].cast("decimal(10,2)").alias("price")]


def write_ingredients(t: Tables, parsed: DataFrame, now: dt.datetime) -> Changes:
    """Apply ingredient creates and updates together, in seq order, with their ledger rows."""
    judged = judge_ingredient_writes(t, parsed).checkpoint(eager=True)
    accepted = judged.where(F.col("reason").isNull())
    latest = accepted.groupBy("inventory_id").agg(F.max("seq").alias("seq"))
    winners = accepted.join(latest, ["inventory_id", "seq"])
    ledger = _ledger(t, judged, now)
    ingredients = (t.ingredients.join(winners.select("inventory_id"), "inventory_id", "left_anti")
                   .unionByName(winners.select(*_ingredient_row("inventory_id"))))
    new_tables = t.with_tables(ingredients=ingredients,
                               stock_moves=t.stock_moves.unionByName(ledger.drop("seq")))
    return Changes(judged, new_tables, {"stock_moves": ledger.drop("seq")})


def create_inventory(t: Tables, parsed: DataFrame, now: dt.datetime) -> Changes:
    """``POST /inventory``: append accepted ingredients with an opening addition each."""
    only = parsed.where(F.col("route") == "POST /inventory")
    changes = write_ingredients(t, only, now)
    verdicts = changes.verdicts.select(
        "seq", _verdict(F.col("reason")).alias("verdict"), "reason", "inventory_id",
        F.when(F.col("reason").isNull(), F.col("ingredient.stock").cast("decimal(12,4)"))
        .alias("opening"))
    return Changes(verdicts, changes.tables, changes.appended)


def update_inventory(t: Tables, parsed: DataFrame, now: dt.datetime) -> Changes:
    """``PUT /inventory/{id}``: overwrite ingredients (stock absolute) and log each change."""
    only = parsed.where(F.col("route") == "PUT /inventory/{id}")
    changes = write_ingredients(t, only, now)
    verdicts = changes.verdicts.select(
        "seq", F.col("target_id").alias("inventory_id"),
        _verdict(F.col("reason")).alias("verdict"), "reason", "change_amount",
        "transaction_type")
    return Changes(verdicts, changes.tables, changes.appended)


def delete_inventory(t: Tables, parsed: DataFrame) -> Changes:
    """Remove ingredients with their recipe lines, ledger rows and reservations."""
    gone = _existing_targets(parsed, "DELETE /inventory/{id}", t.ingredients, "inventory_id")
    counts = _removed_counts(gone, "inventory_id", {
        "recipe_lines_removed": (t.recipe_lines, "recipe_line_id"),
        "ledger_rows_removed": (t.stock_moves, "transaction_id"),
        "reservations_removed": (t.reservations, "reservation_id"),
    })
    new_tables = t.with_tables(**{
        name: t.get(name).join(gone, "inventory_id", "left_anti")
        for name in ("ingredients", "recipe_lines", "stock_moves", "reservations")})
    return Changes(counts, new_tables, {})
