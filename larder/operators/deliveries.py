"""Traces stock deliveries to the orders they went into, oldest delivery first.

Every ledger row covers a stretch of its ingredient's running total: deliveries one after the other, and
uses one after the other. A use took from the deliveries whose stretch it overlaps. The first and last use
of a delivery are found with windows over ranges of uses, so that the ledger of a common ingredient is
spread over many tasks, and no delivery is compared with every use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.ordered import DEFAULT_BUCKETS, bucket_column, prefix_sum
from larder.sources.tables import Tables

DAY = 86_400


def _stretches(moves: DataFrame, amount: Column, buckets: int) -> DataFrame:
    """Ledger rows with ``amount`` above 0 and the running total before (``start``) and after (``end``) them."""
    rows = moves.select("inventory_id", "transaction_id", "occurred_at", amount.alias("amount"),
                        F.unix_micros(F.col("occurred_at").cast("timestamp")).alias("at")).where("amount > 0")
    rows = rows.withColumn("_bucket", bucket_column(rows, "at", buckets)).withColumn("range", F.col("_bucket"))
    # Both results are read several times below.
    return prefix_sum(rows, ["inventory_id"], ["at", "transaction_id"], {"start": "amount"}).withColumn(
        "end", F.col("start") + F.col("amount")).checkpoint()


def delivery_use(t: Tables, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per delivery how much of it was used, and when the first and last use took from it.

    Use beyond all deliveries takes from none; a delivery may be dated later than its use.
    """
    moves = t.moves().select("transaction_id", "inventory_id", "change_amount", "occurred_at")
    delivered = _stretches(moves, F.col("change_amount"), buckets)
    uses = _stretches(moves, -F.col("change_amount"), buckets)
    # At most ``buckets`` ranges per ingredient, in the order of their uses.
    ranges = uses.groupBy("inventory_id", "range").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).groupBy("inventory_id").agg(
        F.max("end").alias("total_use"), F.sort_array(F.collect_list(F.struct("range", "start", "end"))).alias("ranges"))
    known = delivered.join(ranges, "inventory_id", "left").withColumn(
        "total_use", F.coalesce("total_use", F.lit(0))).withColumn(
        "used", F.greatest(F.least("end", "total_use") - F.col("start"), F.lit(0)))
    taken = known.where("total_use > start")
    first_range = F.filter("ranges", lambda r: r["end"] > F.col("start"))[0]["range"]
    last_range = F.element_at(F.filter("ranges", lambda r: r["start"] < F.col("end")), -1)["range"]
    none = F.lit(None)

    def points(rows: DataFrame, key: Column, at: Column, place: Column, when: Column) -> DataFrame:
        return rows.select("inventory_id", key.cast("bigint").alias("delivery"), at.alias("range"),
                           place.alias("place"), when.cast("timestamp_ntz").alias("used_at"))

    def nearest(place: str, at: Column, order: list[Column], out: str) -> DataFrame:
        # At equal places the delivery comes first: uses that only touch it took nothing from it.
        both = points(taken, F.col("transaction_id"), at, F.col(place), none).unionByName(
            points(uses, none, F.col("range"), F.col("end" if place == "start" else "start"), F.col("occurred_at")))
        window = Window.partitionBy("inventory_id", "range").orderBy(*order, F.col("delivery").isNull())
        return both.withColumn(out, F.last("used_at", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1))).where("delivery is not null").select(
            F.col("delivery").alias("transaction_id"), out)

    used_from = nearest("start", first_range, [F.col("place").desc()], "used_from")
    used_until = nearest("end", last_range, [F.col("place")], "used_until")
    return known.join(used_from, "transaction_id", "left").join(used_until, "transaction_id", "left").select(
        "transaction_id", "inventory_id", F.col("amount").cast("decimal(12,4)").alias("delivered"),
        F.col("used").cast("decimal(24,4)"), "used_from", "used_until")


def _second(moment: str) -> Column:
    """Whole seconds up to a moment, the same in every time zone."""
    return (F.unix_date(F.to_date(moment)).cast("bigint") * DAY + F.hour(moment) * 3600
            + F.minute(moment) * 60 + F.second(moment))


def delivery_orders(t: Tables, deliveries: DataFrame) -> DataFrame:
    """``transaction_id, order_id, customer_id`` of the completed orders that a delivery may have gone into.

    These were completed while the delivery was in use and have a product made with its ingredient. Orders
    meet deliveries by ingredient and slot of time. An ingredient's slots are as long as its deliveries last
    on average, a day at most: however busy the shop, few deliveries share a slot and few slots a delivery.
    """
    in_use = deliveries.where("used_from is not null").select(
        "transaction_id", "inventory_id", "used_from", "used_until")
    slots = in_use.groupBy("inventory_id").agg(F.least(F.lit(DAY), F.ceil(
        F.avg(_second("used_until") - _second("used_from"))) + 1).alias("length"))

    def slot(moment: str) -> Column:
        return F.floor(_second(moment) / F.col("length"))

    completed = t.cafe_orders.where("status = 'completed'").select("order_id", "customer_id", "updated_at")
    recipes = t.recipe_lines.select("menu_item_id", "inventory_id").distinct().join(slots, "inventory_id")
    # An order needs an ingredient once, however many of its products are made with it. There are several times
    # as many of these rows as lines, so they are spread first, and sorted rather than held in a hash table.
    needs = t.order_lines.where("menu_item_id is not null").select("order_id", "menu_item_id").join(
        completed, "order_id").join(recipes, "menu_item_id").select(
        "inventory_id", slot("updated_at").alias("slot"), "updated_at", "order_id", "customer_id").repartition("inventory_id", "slot")
    again = F.row_number().over(Window.partitionBy(*needs.columns).orderBy("order_id"))
    needs = needs.withColumn("again", again).where("again = 1").drop("again")
    in_slots = in_use.join(slots, "inventory_id").select(
        *in_use.columns, F.explode(F.sequence(slot("used_from"), slot("used_until"))).alias("slot"))
    return needs.join(in_slots, ["inventory_id", "slot"]).where(
        F.col("updated_at").between(F.col("used_from"), F.col("used_until"))).select(
        "transaction_id", "order_id", "customer_id")


def delivery_report(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """The deliveries with the number of orders and customers they reached; ``orders`` has no row twice."""
    reached = orders.groupBy("transaction_id", "customer_id").agg(
        F.count("order_id").alias("n")).groupBy("transaction_id").agg(
        F.sum("n").alias("orders"), F.count("customer_id").alias("customers"))
    return deliveries.join(reached, "transaction_id", "left").select(
        *deliveries.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "customers")])
