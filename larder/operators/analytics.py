"""Analytical reports over the order, ledger and customer history.

Fact tables are pre-aggregated on their own keys before joins, so skewed keys (the walk-in
customer, the best-selling product, the most used ingredients) are reduced map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.operators.stock import available_stock
from larder.sources.tables import Tables


def ingredient_usage_by_day(t: Tables) -> DataFrame:
    """Stock added and consumed per ingredient and calendar day of the ledger."""
    amount = F.col("change_amount")
    return t.moves().groupBy("inventory_id", F.to_date("occurred_at").alias("day")).agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("decimal(22,4)")
        .alias("added"),
        F.coalesce(-F.sum(F.when(amount < 0, amount)), F.lit(0)).cast("decimal(22,4)")
        .alias("consumed"),
        F.count(F.lit(1)).alias("moves"),
    )


def daily_stock_levels(t: Tables) -> DataFrame:
    """Closing ledger balance per ingredient at the end of each day it moved.

    Days are placed by ``occurred_at``, so late rows count on their own day. The running sum
    runs over the per-day totals, whose size is bounded by the number of days.
    """
    daily = t.moves().groupBy("inventory_id", F.to_date("occurred_at").alias("day")).agg(
        F.sum("change_amount").alias("_net"))
    running = Window.partitionBy("inventory_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("inventory_id", "day",
                        F.sum("_net").over(running).cast("decimal(24,4)").alias("closing_balance"))


def order_lifecycle(t: Tables) -> DataFrame:
    """When each order was opened and closed according to its status log."""
    status = F.col("status")
    logs = t.events().groupBy("order_id").agg(
        F.min(F.when(status == "open", F.col("changed_at"))).alias("opened_at"),
        F.min(F.when(status.isin("completed", "canceled"), F.col("changed_at")))
        .alias("closed_at"),
        F.count(F.lit(1)).alias("_events"),
    )
    return t.cafe_orders.select("order_id", "status", "created_at").join(
        logs, "order_id", "left").select(
        "order_id", "status", "created_at", "opened_at", "closed_at",
        F.timestamp_diff("SECOND", F.col("created_at"), F.col("closed_at"))
        .cast("bigint").alias("seconds_to_close"),
        F.coalesce("_events", F.lit(0)).cast("bigint").alias("events"),
    )


def customer_summary(t: Tables) -> DataFrame:
    """Order counts, completed spend and first and last order per customer."""
    completed = F.col("status") == "completed"
    per_customer = t.cafe_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(completed).alias("completed_orders"),
        F.sum(F.when(completed, F.col("total_amount"))).alias("_completed_total"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    return t.patrons.select("customer_id", "name").join(per_customer, "customer_id", "left") \
        .select(
            "customer_id", "name",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
            F.coalesce("_completed_total", F.lit(0)).cast("decimal(20,2)")
            .alias("completed_total"),
            "first_order_at", "last_order_at")


def normalized_email(col: str = "email") -> F.Column:
    """E-mail without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def duplicate_customers(t: Tables) -> DataFrame:
    """Accounts sharing a normalized e-mail, with the group's smallest key as canonical."""
    keyed = t.patrons.select("customer_id", normalized_email().alias("normalized_email"))
    groups = keyed.groupBy("normalized_email").agg(
        F.min("customer_id").alias("canonical_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, "normalized_email").select(
        "customer_id", "canonical_id", "normalized_email", "group_size")


def _month_index(col: F.Column) -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def customer_cohorts(t: Tables) -> DataFrame:
    """Customers of each first-order month active again 0, 1, 2, ... months later."""
    orders = t.cafe_orders.select("customer_id", _month_index(F.col("created_at")).alias("_m"))
    active = orders.distinct()
    cohort = active.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    sizes = cohort.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohort, "customer_id")
              .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("customers")))
    return counts.join(sizes, "_cohort").select(
        F.make_date((F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        F.col("month_offset").cast("int"), "customers", "cohort_size")


def category_key(col: str = "category") -> F.Column:
    return F.lower(F.trim(F.col(col)))


def category_sales(t: Tables) -> DataFrame:
    """Lines, quantity and exact revenue per category, case and surrounding spaces merged."""
    per_product = t.lines().where(F.col("menu_item_id").isNotNull()).groupBy("menu_item_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty"),
        F.sum(F.col("quantity") * F.col("price")).alias("_revenue"))
    return (per_product.join(t.menu_items.select("menu_item_id", category_key()
                                                 .alias("category_key")), "menu_item_id")
            .groupBy("category_key").agg(
                F.sum("_lines").cast("bigint").alias("lines"),
                F.sum("_qty").cast("decimal(24,3)").alias("quantity"),
                F.sum("_revenue").cast("decimal(28,5)").alias("revenue")))


def orders_by_hour_of_week(t: Tables) -> DataFrame:
    """Orders per weekday (1 = Monday) and hour, with the busiest date of each slot."""
    per_day = t.cafe_orders.groupBy(
        (F.weekday("created_at") + 1).alias("weekday"), F.hour("created_at").alias("hour"),
        F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("weekday", "hour").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("days"),
        F.max_by("day", F.struct(F.col("_n"), -F.unix_date("day"))).alias("peak_day"),
    ).select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "orders", "days",
             "peak_day")


def menu_item_costs(t: Tables) -> DataFrame:
    """Ingredient cost and margin of one portion of each product."""
    lines = t.recipe_lines.join(
        t.ingredients.select("inventory_id", F.col("price").alias("_unit_price")),
        "inventory_id", "left")
    per_product = lines.groupBy("menu_item_id").agg(
        F.sum(F.col("quantity") * F.col("_unit_price")).alias("_cost"),
        F.count_if(F.col("_unit_price").isNull()).alias("_missing"))
    cost = F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(24,5)")
    return t.menu_items.select("menu_item_id", "name", "price").join(
        per_product, "menu_item_id", "left").select(
        "menu_item_id", "name", "price", cost.alias("cost"),
        (F.col("price") - cost).cast("decimal(24,5)").alias("margin"),
        F.coalesce("_missing", F.lit(0)).cast("bigint").alias("missing_components"))


def price_intervals(t: Tables) -> DataFrame:
    """Per product, the price in force over [valid_from, valid_to) from its change log.

    Before the first change the first change's old price holds; from each change until the
    next, its new price. Changes at the same instant apply in price_id order.
    """
    order = Window.partitionBy("menu_item_id").orderBy("changed_at", "price_id")
    changes = t.price_changes.select(
        "menu_item_id", "changed_at", "price_id", "old_price", "new_price",
        F.lead("changed_at").over(order).alias("_next"),
        F.row_number().over(order).alias("_rank"))
    after = changes.select("menu_item_id", F.col("changed_at").alias("valid_from"),
                           F.col("_next").alias("valid_to"), F.col("new_price").alias("price"))
    before = changes.where(F.col("_rank") == 1).select(
        "menu_item_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("changed_at").alias("valid_to"), F.col("old_price").alias("price"))
    return after.unionByName(before)


def line_price_asof(t: Tables) -> DataFrame:
    """The menu price in force when each line was created, against the line's own price.

    An as-of join expressed as an equi-join on the product plus a range condition on the
    validity intervals of its price log; products without changes use today's price.
    """
    lines = t.lines().join(t.menu_items.select("menu_item_id", F.col("price").alias("_menu")),
                           "menu_item_id")
    intervals = price_intervals(t).withColumnRenamed("price", "_then")
    at = F.col("created_at")
    matched = lines.join(
        intervals,
        (lines["menu_item_id"] == intervals["menu_item_id"])
        & (intervals["valid_from"].isNull() | (at >= intervals["valid_from"]))
        & (intervals["valid_to"].isNull() | (at < intervals["valid_to"])),
        "left").select(lines["*"], "_then")
    then = F.coalesce(F.col("_then"), F.col("_menu"))
    return matched.select(
        "order_item_id", "menu_item_id", "created_at", F.col("price").alias("line_price"),
        then.alias("price_then"), (F.col("price") != then).alias("differs"))


def reorder_alerts(t: Tables, now: dt.datetime, days: int = 7) -> DataFrame:
    """Ingredients whose available stock covers less than ``days`` of recent consumption."""
    window_start = now - dt.timedelta(days=28)
    recent = t.moves().where(
        (F.col("transaction_type") == "consumption")
        & (F.col("occurred_at") >= ts_literal(window_start))
        & (F.col("occurred_at") < ts_literal(now)))
    use = recent.groupBy("inventory_id").agg(
        (-F.sum("change_amount")).cast("double").alias("_used"))
    daily = F.col("_used") / F.lit(28.0)
    return (
        available_stock(t).join(use, "inventory_id")
        .join(t.ingredients.select("inventory_id", "name"), "inventory_id")
        .withColumn("daily_use", daily)
        .where((F.col("daily_use") > 0)
               & (F.col("available_quantity").cast("double") < F.lit(days) * F.col("daily_use")))
        .select("inventory_id", "name", "available_quantity", "daily_use",
                (F.col("available_quantity").cast("double") / F.col("daily_use"))
                .alias("days_left"))
    )


def stock_valuation(t: Tables) -> DataFrame:
    """Ledger balance and its value at unit cost per existing ingredient at each month end.

    One row per ingredient and month in which it moved: month_end (last day of the month),
    balance (all ledger rows up to the end of that month), unit_cost, value = balance x cost.
    The running balance runs over monthly totals, bounded by the number of months.
    """
    monthly = t.moves().groupBy(
        "inventory_id", F.trunc(F.to_date("occurred_at"), "month").alias("_month")
    ).agg(F.sum("change_amount").alias("_net"))
    running = Window.partitionBy("inventory_id").orderBy("_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balance = F.sum("_net").over(running).cast("decimal(24,4)")
    return (
        monthly.select("inventory_id", "_month", balance.alias("balance"))
        .join(t.ingredients.select("inventory_id", F.col("price").alias("unit_cost")),
              "inventory_id")
        .select("inventory_id", F.last_day("_month").alias("month_end"), "balance", "unit_cost",
                (F.col("balance") * F.col("unit_cost")).cast("decimal(28,6)").alias("value"))
    )


def category_margin_by_month(t: Tables) -> DataFrame:
    """Revenue, ingredient cost at today's unit costs, and margin per category and month.

    Lines count once per order_item_id; lines of deleted or unknown products are skipped.
    cost = line quantity x the product's recipe cost per portion (existing ingredients).
    """
    portion = t.recipe_lines.join(
        t.ingredients.select("inventory_id", F.col("price").alias("_unit")), "inventory_id"
    ).groupBy("menu_item_id").agg(F.sum(F.col("quantity") * F.col("_unit")).alias("_portion"))
    per_product = t.lines().where(F.col("menu_item_id").isNotNull()).groupBy(
        "menu_item_id", F.trunc(F.to_date("created_at"), "month").alias("month_start")
    ).agg(F.sum("quantity").alias("_qty"),
          F.sum(F.col("quantity") * F.col("price")).alias("_revenue"))
    products = t.menu_items.select("menu_item_id", category_key().alias("category_key")) \
        .join(portion, "menu_item_id", "left")
    joined = per_product.join(products, "menu_item_id")
    # Narrow operands keep the product exact (decimal(37,8)) instead of losing scale.
    cost = (F.col("_qty").cast("decimal(18,3)")
            * F.coalesce(F.col("_portion"), F.lit(0)).cast("decimal(18,5)"))
    return joined.groupBy("category_key", "month_start").agg(
        F.sum("_revenue").cast("decimal(28,5)").alias("revenue"),
        F.sum(cost).cast("decimal(30,8)").alias("cost"),
    ).withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(30,8)"))
