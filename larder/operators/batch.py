"""Batch order processing: every purchase of every batch is admitted, created and completed.

Purchases are admitted in (seq, purchase_index) order against on-hand stock minus all
reservations minus what earlier accepted purchases used; a rejected purchase uses nothing and
blocks nothing. Accepted purchases become completed orders at once, so their demand is
deducted from on-hand stock and logged in the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import integer_key, round_half_up, ts_literal
from larder.functions.ordered import dense_new_keys, prefix_sum
from larder.operators.changes import Changes, append, max_key
from larder.operators.orders import KEYS, _new_lines, _status_rows, judge_purchases
from larder.sources.requests import purchase_rows, to_store
from larder.sources.tables import Tables


def judge_batches(t: Tables, parsed: DataFrame) -> DataFrame:
    """Per purchase: seq, purchase_index, reason, amount and the purchase's positions."""
    purchases = purchase_rows(to_store(parsed), ("POST /orders/batch",))
    return judge_purchases(t, purchases)


def process_order_batches(t: Tables, parsed: DataFrame, now: dt.datetime) -> Changes:
    """Verdicts per purchase and the snapshot after creating and completing accepted ones."""
    judged = dense_new_keys(
        judge_batches(t, parsed).withColumn("_accepted", F.col("reason").isNull()),
        KEYS, "_accepted", max_key(t.cafe_orders, "order_id"), "order_id")
    judged = judged.checkpoint(eager=True)
    verdicts = judged.select(
        "seq", F.col("purchase_index").cast("int"),
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        .alias("verdict"),
        F.col("reason").alias("note"), "amount")
    accepted = judged.where(F.col("reason").isNull())
    orders = accepted.select(
        "order_id", F.lit("completed").alias("status"), F.col("amount").alias("total_amount"),
        ts_literal(now).alias("created_at"), ts_literal(now).alias("updated_at"),
        integer_key("customer_id").alias("customer_id"))
    lines = _new_lines(t, accepted, now)
    used = (
        lines.join(t.recipe_lines.select("menu_item_id", "inventory_id",
                                         F.col("quantity").alias("_recipe_qty")), "menu_item_id")
        .groupBy("seq", "purchase_index", "order_id", "inventory_id")
        .agg(F.sum(round_half_up(F.col("quantity") * F.col("_recipe_qty"), 4, 12)).alias("_used"))
    )
    # Two events per order: 'open' then 'completed', on consecutive new keys.
    base = max_key(t.status_events, "history_id")
    opened = _status_rows(t, accepted, "open", KEYS, now, base=base)
    opened = opened.withColumn("history_id", F.lit(base) + (F.col("history_id") - base) * 2 - 1)
    completed = opened.select((F.col("history_id") + 1).alias("history_id"), "order_id",
                              F.lit("completed").alias("status"), "changed_at")
    ledger = dense_new_keys(
        used.join(t.ingredients.select("inventory_id"), "inventory_id", "left_semi")
        .withColumn("_new", F.lit(True)), [*KEYS, "inventory_id"], "_new",
        max_key(t.stock_moves, "transaction_id"), "transaction_id",
    ).select(
        "transaction_id", "inventory_id", (-F.col("_used")).cast("decimal(12,4)")
        .alias("change_amount"), F.lit("consumption").alias("transaction_type"),
        ts_literal(now).alias("occurred_at"))
    deduct = used.groupBy("inventory_id").agg(F.sum("_used").alias("_deduct"))
    ingredients = t.ingredients.join(deduct, "inventory_id", "left").select(
        "inventory_id", "name",
        (F.col("quantity") - F.coalesce("_deduct", F.lit(0))).cast("decimal(12,4)")
        .alias("quantity"), "unit", "price")
    appended = {
        "cafe_orders": orders,
        "order_lines": lines.drop(*KEYS, "position"),
        "status_events": opened.unionByName(completed),
        "stock_moves": ledger,
    }
    return Changes(verdicts, append(t, appended).with_tables(ingredients=ingredients), appended)


def batch_report(t: Tables, parsed: DataFrame) -> DataFrame:
    """Per batch and ingredient used: purchase counts, revenue, usage and stock left.

    ``used`` rounds each accepted line's usage (recipe quantity × count) half up to 2 places
    before summing. ``remaining`` is the on-hand quantity after all batches up to and
    including this one, from a running sum per ingredient in seq order.
    """
    judged = judge_batches(t, parsed)
    counts = judged.groupBy("seq").agg(
        F.count("purchase_index").cast("int").alias("total"),
        F.count_if(F.col("reason").isNull()).cast("int").alias("confirmed"),
        F.count_if(F.col("reason").isNotNull() & F.col("purchase_index").isNotNull())
        .cast("int").alias("declined"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("amount"))), F.lit(0))
        .cast("decimal(12,2)").alias("revenue"),
    )
    lines = (
        judged.where(F.col("reason").isNull())
        .select(*KEYS, F.explode("positions").alias("p"))
        .select(*KEYS, integer_key(F.col("p.item_id")).alias("menu_item_id"),
                F.col("p.count").alias("count"))
        .join(t.recipe_lines.select("menu_item_id", "inventory_id",
                                    F.col("quantity").alias("_recipe_qty")), "menu_item_id")
        .join(t.ingredients.select("inventory_id"), "inventory_id", "left_semi")
        .withColumn("_exact", F.col("_recipe_qty") * F.col("count").cast("decimal(20,0)"))
    )
    per_batch = lines.groupBy("seq", "inventory_id").agg(
        F.sum(round_half_up(F.col("_exact"), 2, 20)).cast("decimal(12,2)").alias("used"),
        F.sum(round_half_up(F.col("_exact"), 4, 20)).alias("_deducted"))
    running = prefix_sum(per_batch, ["inventory_id"], ["seq"], {"_through": "_deducted"},
                         inclusive=True)
    stock = running.join(t.ingredients.select("inventory_id", "name", "quantity"), "inventory_id")
    stock = stock.select(
        "seq", "inventory_id", "name", "used",
        (F.col("quantity") - F.col("_through")).cast("decimal(14,4)").alias("remaining"))
    batches = parsed.where(F.col("kind") == "batch").select("seq").distinct()
    counts = batches.join(counts, "seq", "left").fillna(0, ["total", "confirmed", "declined"])
    return counts.join(stock, "seq", "left").select(
        "seq", "total", "confirmed", "declined",
        F.coalesce("revenue", F.lit(0)).cast("decimal(12,2)").alias("revenue"), "inventory_id", "name", "used",
        "remaining")
