"""Controls over stock, prices and the status log: waste, effect of price changes, portions left, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.stock import available_stock
from larder.sources.tables import Tables


def _month(column: str) -> F.Column:
    return F.trunc(F.to_date(column), "month").alias("month")


def stock_usage_variance(t: Tables) -> DataFrame:
    """Stock lost per ingredient and month against what completed orders should have used.

    Lines are summed per product and month, and recipes per product and ingredient, before they
    meet; the products of the sums are exact.
    """
    completed = t.cafe_orders.where("status = 'completed'").select("order_id", _month("updated_at"))
    sold = (t.lines().where("menu_item_id is not null").join(completed, "order_id")
            .groupBy("menu_item_id", "month").agg(F.sum("quantity").cast("decimal(18,3)").alias("sold")))
    recipes = t.recipe_lines.groupBy("menu_item_id", "inventory_id").agg(
        F.sum("quantity").cast("decimal(18,3)").alias("portion"))
    nothing = F.lit(0).cast("decimal(26,6)")
    expected = sold.join(recipes, "menu_item_id").select(
        "inventory_id", "month", (F.col("sold") * F.col("portion")).cast("decimal(26,6)").alias("expected"),
        nothing.alias("actual"))
    actual = t.moves().where("transaction_type = 'consumption'").select(
        "inventory_id", _month("occurred_at"), nothing.alias("expected"),
        (-F.col("change_amount")).cast("decimal(26,6)").alias("actual"))
    both = expected.unionByName(actual).groupBy("inventory_id", "month").agg(
        F.sum("expected").cast("decimal(26,6)").alias("expected"),
        F.sum("actual").cast("decimal(24,4)").alias("actual"))
    variance = (F.col("actual") - F.col("expected")).cast("decimal(26,6)")
    return both.join(t.ingredients.select("inventory_id", "name", "price"), "inventory_id").select(
        "inventory_id", "name", "month", "expected", "actual", variance.alias("variance"),
        (variance * F.col("price")).cast("decimal(37,8)").alias("variance_value"))


def price_change_impact(t: Tables, days: int = 28) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and after each change of its price."""
    span = F.make_dt_interval(F.lit(days))
    by_time = Window.partitionBy("menu_item_id").orderBy("changed_at", "price_id")
    near = [F.coalesce(F.col("changed_at") - F.lag("changed_at").over(by_time) < span, F.lit(False)),
            F.coalesce(F.lead("changed_at").over(by_time) - F.col("changed_at") < span, F.lit(False))]
    changes = t.price_changes.where("old_price != new_price").withColumn("overlaps", near[0] | near[1])
    lines = t.lines().select("menu_item_id", "created_at", "quantity",
                             (F.col("quantity") * F.col("price")).alias("revenue"))
    after = F.col("created_at") >= F.col("changed_at")

    def total(value: str, when: F.Column, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast(kind)

    sums = (changes.select("price_id", "menu_item_id", "changed_at").join(lines, "menu_item_id")
            .where((F.col("created_at") >= F.col("changed_at") - span)
                   & (F.col("created_at") < F.col("changed_at") + span))
            .groupBy("price_id").agg(
                total("quantity", ~after, "decimal(24,3)").alias("units_before"),
                total("quantity", after, "decimal(24,3)").alias("units_after"),
                total("revenue", ~after, "decimal(28,5)").alias("revenue_before"),
                total("revenue", after, "decimal(28,5)").alias("revenue_after")))
    measures = [F.coalesce(name, F.lit(0)).cast(sums.schema[name].dataType).alias(name)
                for name in sums.columns[1:]]
    return changes.join(sums, "price_id", "left").select(
        "price_id", "menu_item_id", "old_price", "new_price", "changed_at", *measures, "overlaps")


def menu_availability(t: Tables) -> DataFrame:
    """Whole portions of each product that available stock allows, and the ingredient that ends first."""
    needs = t.recipe_lines.groupBy("menu_item_id", "inventory_id").agg(
        F.sum("quantity").cast("decimal(20,4)").alias("need")).where("need > 0")
    limits = (needs.join(available_stock(t), "inventory_id")
              .withColumn("portions", F.expr("greatest(available_quantity, 0) div need"))
              .groupBy("menu_item_id").agg(F.min(F.struct("portions", "inventory_id")).alias("least")))
    return t.menu_items.select("menu_item_id", "name").join(limits, "menu_item_id", "left").select(
        "menu_item_id", "name", "least.portions", F.col("least.inventory_id").alias("limiting_id"))


def status_repairs(t: Tables) -> DataFrame:
    """Events to relabel or add so that every order was opened, and closed as its status says.

    An order logged as opened twice was closed the second time. What else is missing is added at
    the order's own times.
    """
    opened = F.col("status") == "open"
    logged = t.events().groupBy("order_id").agg(
        F.count_if(opened).alias("opens"),
        F.max(F.when(opened, F.struct("changed_at", "history_id"))).alias("latest"),
        F.collect_set("status").alias("statuses"))
    orders = t.cafe_orders.join(logged, "order_id", "left").withColumn(
        "opens", F.coalesce("opens", F.lit(0)))
    unclosed = orders.where("status in ('completed', 'canceled') and "
                            "not coalesce(array_contains(statuses, status), false)")
    twice = F.col("opens") >= 2
    closes = unclosed.select(
        "order_id", "status", F.when(twice, F.col("latest.changed_at")).otherwise(F.col("updated_at"))
        .alias("changed_at"), F.when(twice, F.col("latest.history_id")).alias("history_id"),
        F.when(twice, "relabelled").otherwise("added").alias("change"))
    opens = orders.where("opens = 0").select(
        "order_id", F.lit("open").alias("status"), F.col("created_at").alias("changed_at"),
        F.lit(None).cast("bigint").alias("history_id"), F.lit("added").alias("change"))
    return closes.unionByName(opens)


def repaired_status_events(t: Tables, repairs: DataFrame) -> DataFrame:
    """The whole status log after ``status_repairs``; new keys follow the largest one."""
    events = t.events()
    relabelled = repairs.where("change = 'relabelled'").select("history_id", F.col("status").alias("mended"))
    last = events.agg(F.coalesce(F.max("history_id"), F.lit(0))).first()[0]
    added = repairs.where("change = 'added'").withColumn(
        "history_id", F.lit(last + 1) + 2 * F.col("order_id") + (F.col("status") == "open").cast("int"))
    return events.join(relabelled, "history_id", "left").withColumn(
        "status", F.coalesce("mended", "status")).select(t.status_events.columns).unionByName(
        added.select(t.status_events.columns))
