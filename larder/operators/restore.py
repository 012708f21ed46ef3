"""Orders, prices, stock and reservations as they stood at a past moment.

What was deleted since then stays deleted, and recipes are today's. Everything dated up to the moment,
the moment itself included, counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.operators.stock import reserve_stock
from larder.sources.tables import Tables, with_json_defaults


def restored_tables(t: Tables, moment: dt.datetime) -> Tables:
    """All ten tables at ``moment``, with reservations for the orders that were open then.

    Ingredients without a ledger row by then did not exist yet. Their quantities are sums of the ledger
    and may be larger than the stored type allows.
    """
    then = ts_literal(moment)
    later = F.col("updated_at") > then
    orders = t.cafe_orders.where(F.col("created_at") <= then).distinct().withColumns({
        "status": F.when(later, F.lit("open")).otherwise(F.col("status")),
        "updated_at": F.when(later, F.col("created_at")).otherwise(F.col("updated_at"))})
    moves = t.stock_moves.where(F.col("occurred_at") <= then).distinct()
    balances = moves.groupBy("inventory_id").agg(F.sum("change_amount").cast("decimal(24,4)").alias("_balance"))
    ingredients = t.ingredients.distinct().join(balances, "inventory_id").withColumn(
        "quantity", F.col("_balance")).select(*t.ingredients.columns)
    restored = t.with_tables(
        menu_items=_menu_then(t, moment),
        ingredients=ingredients,
        recipe_lines=t.recipe_lines.distinct(),
        price_changes=t.price_changes.where(F.col("changed_at") <= then).distinct(),
        patrons=with_json_defaults(t.patrons.distinct(), "patrons"),
        cafe_orders=orders,
        order_lines=with_json_defaults(t.order_lines.where(F.col("created_at") <= then).distinct(), "order_lines"),
        status_events=t.status_events.where(F.col("changed_at") <= then).distinct(),
        stock_moves=moves)
    return restored.with_tables(reservations=_reservations(restored, moment))


def _menu_then(t: Tables, moment: dt.datetime) -> DataFrame:
    """The menu at the prices in force: the latest change's new price, else the next one's old price."""
    by_then, order = F.col("changed_at") <= ts_literal(moment), F.struct("changed_at", "price_id")
    prices = t.price_changes.groupBy("menu_item_id").agg(F.coalesce(
        F.max_by("new_price", F.when(by_then, order)), F.min_by("old_price", F.when(~by_then, order))).alias("_then"))
    return with_json_defaults(t.menu_items.distinct(), "menu_items").join(prices, "menu_item_id", "left").withColumn(
        "price", F.coalesce("_then", "price")).select(*t.menu_items.columns)


def _reservations(restored: Tables, moment: dt.datetime) -> DataFrame:
    """What the open orders held. Keys count on from the line's key, with room for each line of a recipe."""
    place = Window.partitionBy("menu_item_id").orderBy("recipe_line_id")
    places = restored.recipe_lines.select("recipe_line_id", F.row_number().over(place).alias("_place"))
    room = F.lit(places.agg(F.max("_place")).first()[0] or 1)
    held = reserve_stock(restored, moment).join(places, "recipe_line_id").join(
        restored.ingredients.select("inventory_id"), "inventory_id", "left_semi")
    return held.select((F.col("order_item_id") * room + F.col("_place")).alias("reservation_id"),
                       "order_id", "inventory_id", "reserved_quantity", "created_at")


def restore_report(restored: Tables) -> DataFrame:
    """One row per restored order (status), product (price) and ingredient (quantity and reserved)."""
    still_open = restored.cafe_orders.where("status = 'open'").select("order_id")
    # Lines are summed per product first: a common ingredient then takes one row per product.
    sold = restored.lines().where("menu_item_id is not null").join(still_open, "order_id", "left_semi").groupBy(
        "menu_item_id").agg(F.sum("quantity").cast("decimal(18,3)").alias("sold"))
    reserved = restored.recipe_lines.join(sold, "menu_item_id").groupBy("inventory_id").agg(
        F.sum(F.col("sold") * F.col("quantity")).alias("reserved"))
    stock = restored.ingredients.join(reserved, "inventory_id", "left")

    def rows(df: DataFrame, table: str, key: str, **values: str) -> DataFrame:
        types = {"status": "string", "price": "decimal(10,2)", "quantity": "decimal(24,4)", "reserved": "decimal(26,6)"}
        return df.select(F.lit(table).alias("table"), F.col(key).alias("key"), *[
            F.expr(values.get(name, "null")).cast(kind).alias(name) for name, kind in types.items()])

    return rows(restored.cafe_orders, "cafe_orders", "order_id", status="status").unionByName(
        rows(restored.menu_items, "menu_items", "menu_item_id", price="price")).unionByName(
        rows(stock, "ingredients", "inventory_id", quantity="quantity", reserved="coalesce(reserved, 0)"))
