"""Replay of a whole request log against a snapshot, producing the next snapshot.

Requests are grouped by route and applied phase by phase, each phase to the snapshot left by
the previous one, in this order: ingredient writes, ingredient deletes, product creates,
product updates, product deletes, order creates, order updates, order closes, order
deletes, then batches. Within a phase requests apply in seq order; across phases the phase
order stands in for the interleaving of the log.

After every phase the tables it changed, and its verdicts, are written as Parquet under the
run's folder and read back, so each phase plans against plain table scans instead of the
whole chain of earlier phases. The last phase that changes a table writes it to the next
snapshot's folder, so that no table is copied at the end.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import batch, catalog, orders
from larder.sources.tables import DOMAIN_TABLES, Tables

# The last phase that changes each table; no phase changes customers.
LAST_PHASE = {
    "menu_items": "05-product-deletes", "recipe_lines": "05-product-deletes",
    "price_changes": "05-product-deletes", "reservations": "09-order-deletes",
    "cafe_orders": "10-batches", "order_lines": "10-batches", "status_events": "10-batches",
    "stock_moves": "10-batches", "ingredients": "10-batches",
}


def _verdict_rows(df: DataFrame, route: str, note: str = "reason") -> DataFrame:
    return df.select("seq", F.lit(route).alias("route"), "verdict",
                     F.col(note).alias("reason"))


def replay(t: Tables, parsed: DataFrame, now: dt.datetime,
           work_dir: str, out_dir: str) -> tuple[DataFrame, Tables]:
    """(verdicts, next snapshot): one verdict per request, ``seq, route, verdict, reason``.

    ``work_dir`` and ``out_dir`` are new folders (on storage every executor reaches) for the
    phases' tables and for the ten tables of the next snapshot.
    """
    spark = parsed.sparkSession
    written: list[DataFrame] = []

    def save(phase: str, verdicts: DataFrame, after: Tables, changed: tuple[str, ...]) -> Tables:
        path = os.path.join(work_dir, phase)
        verdicts.write.mode("errorifexists").parquet(os.path.join(path, "verdicts"))
        written.append(spark.read.parquet(os.path.join(path, "verdicts")))
        fresh = {}
        for name in changed:
            target = os.path.join(out_dir if LAST_PHASE[name] == phase else path, name)
            after.get(name).write.mode("errorifexists").parquet(target)
            fresh[name] = spark.read.parquet(target)
        return after.with_tables(**fresh)

    def deleted(df: DataFrame, key: str, route: str) -> DataFrame:
        named = parsed.where(F.col("route") == route).select("seq", "target_id")
        hit = df.select(F.col(key).alias("target_id"), F.lit(True).alias("_hit"))
        return named.join(hit, "target_id", "left").select(
            "seq", F.lit(route).alias("route"),
            F.when(F.col("_hit"), F.lit("accepted")).otherwise(F.lit("ignored")).alias("verdict"),
            F.lit(None).cast("string").alias("reason"))

    step = catalog.write_ingredients(t, parsed, now)
    t = save("01-ingredient-writes", step.verdicts.select(
        "seq", "route", F.when(F.col("reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected")).alias("verdict"), "reason"),
        step.tables, ("ingredients", "stock_moves"))
    step = catalog.delete_inventory(t, parsed)
    t = save("02-ingredient-deletes",
             deleted(step.verdicts, "inventory_id", "DELETE /inventory/{id}"), step.tables,
             ("ingredients", "recipe_lines", "stock_moves", "reservations"))
    step = catalog.create_menu_items(t, parsed)
    t = save("03-product-creates", _verdict_rows(step.verdicts, "POST /menu"), step.tables,
             ("menu_items", "recipe_lines"))
    step = catalog.update_menu_items(t, parsed, now)
    t = save("04-product-updates", _verdict_rows(step.verdicts, "PUT /menu/{id}"), step.tables,
             ("menu_items", "recipe_lines", "price_changes"))
    step = catalog.delete_menu_items(t, parsed)
    t = save("05-product-deletes", deleted(step.verdicts, "menu_item_id", "DELETE /menu/{id}"),
             step.tables, ("menu_items", "recipe_lines", "price_changes", "order_lines"))
    step = orders.create_orders(t, parsed, now)
    t = save("06-order-creates", _verdict_rows(step.verdicts, "POST /orders"), step.tables,
             ("cafe_orders", "order_lines", "reservations", "status_events"))
    step = orders.update_orders(t, parsed, now)
    t = save("07-order-updates", _verdict_rows(step.verdicts, "PUT /orders/{id}"), step.tables,
             ("cafe_orders", "order_lines", "reservations"))
    step = orders.close_orders(t, parsed, now)
    t = save("08-order-closes", _verdict_rows(step.verdicts, "POST /orders/{id}/close"),
             step.tables,
             ("cafe_orders", "ingredients", "reservations", "status_events", "stock_moves"))
    step = orders.delete_orders(t, parsed)
    t = save("09-order-deletes", deleted(step.verdicts, "order_id", "DELETE /orders/{id}"),
             step.tables, ("cafe_orders", "order_lines", "status_events", "reservations"))
    step = batch.process_order_batches(t, parsed, now)
    per_batch = step.verdicts.groupBy("seq").agg(
        F.when(F.count_if(F.col("verdict") == "accepted") > 0, F.lit("accepted"))
        .otherwise(F.lit("rejected")).alias("verdict"),
        F.first("note", ignorenulls=True).alias("reason"))
    t = save("10-batches", per_batch.select(
        "seq", F.lit("POST /orders/batch").alias("route"), "verdict", "reason"), step.tables,
        ("cafe_orders", "order_lines", "status_events", "stock_moves", "ingredients"))
    for name in DOMAIN_TABLES:
        if name not in LAST_PHASE:
            t.get(name).write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return reduce(DataFrame.unionByName, written), t
