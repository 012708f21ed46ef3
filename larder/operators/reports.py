"""Sales reports and search over orders and the menu.

Fact tables are aggregated before they are joined to dimensions, so a join only ever sees one
row per product or order. Date filters are half-open timestamp ranges, which Parquet can
prune on; ``year(ts) = y`` style predicates could not be pushed to the scan.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal, InvalidOperation

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import contains_text, month_number, parse_day, ts_literal
from larder.sources.tables import Tables, distinct_rows


def total_sales(t: Tables) -> DataFrame:
    """Sum of stored order totals over every status; 0 when there are no orders."""
    return t.cafe_orders.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"))


def product_quantities(t: Tables) -> DataFrame:
    """Summed line quantity per existing product, copies counted once."""
    per_product = (
        distinct_rows(t.order_lines.where(F.col("menu_item_id").isNotNull()), "order_lines")
        .groupBy("menu_item_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    menu = t.menu_items.select(F.col("menu_item_id"), "name")
    return per_product.join(menu, "menu_item_id")


def popular_items(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest ordered quantity; ties go to the lower id."""
    ranked = (
        product_quantities(t)
        .orderBy(F.col("total_quantity").desc(), F.col("menu_item_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("total_quantity").desc(), F.col("menu_item_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("menu_item_id").alias("product_id"),
        "name",
        F.col("total_quantity").cast("double").alias("quantity"),
    )


def default_range(now: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Midnight seven days before ``now`` to midnight of ``now``'s day."""
    end = dt.datetime(now.year, now.month, now.day)
    return end - dt.timedelta(days=7), end


def ordered_item_counts(t: Tables, start: str | None = None, end: str | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Order lines per item name with a line time in [start 00:00, end 00:00].

    ``start`` and ``end`` are ``DD.MM.YYYY``; either may be left out when ``now`` is given.
    """
    if start is None or end is None:
        if now is None:
            raise ValueError("give start and end, or now for the default range")
        lo, hi = default_range(now)
    if start is not None:
        lo = parse_day(start)
    if end is not None:
        hi = parse_day(end)
    # Filter first, then collapse redelivered copies: copies are identical, so only the
    # lines in the range reach the dedup shuffle.
    in_range = t.order_lines.where(F.col("created_at").between(ts_literal(lo), ts_literal(hi))
                                   & F.col("menu_item_id").isNotNull())
    per_product = (
        distinct_rows(in_range, "order_lines")
        .groupBy("menu_item_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_product.join(t.menu_items.select("menu_item_id", "name"), "menu_item_id")
        .groupBy("name")
        .agg(F.sum("lines").cast("bigint").alias("order_count"))
    )


def _month_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def _next_month(year: int, month: int) -> dt.datetime:
    return dt.datetime(year + (month == 12), month % 12 + 1, 1)


def orders_by_day(t: Tables, month: str, year: int) -> DataFrame:
    """Orders per calendar day of one month, any status; empty days are absent."""
    m = month_number(month)
    created = F.col("created_at")
    return (
        t.cafe_orders
        .where((created >= ts_literal(_month_start(year, m)))
               & (created < ts_literal(_next_month(year, m))))
        .groupBy(F.dayofmonth(created).alias("day"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .select(F.lit("day").alias("period"), F.col("day").cast("int"), "total_orders")
    )


def orders_by_month(t: Tables, year: int) -> DataFrame:
    """Orders per month of one year, any status; empty months are absent."""
    created = F.col("created_at")
    return (
        t.cafe_orders
        .where((created >= ts_literal(dt.datetime(year, 1, 1)))
               & (created < ts_literal(dt.datetime(year + 1, 1, 1))))
        .groupBy(F.month(created).alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .select(
            F.lit("month").alias("period"),
            F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("month_start"),
            F.col("month").cast("int"),
            "total_orders",
        )
    )


# Amounts have two decimals and stay below this bound.
_LARGEST_AMOUNT = Decimal(10) ** 12


def _parse_bound(bound: Decimal | float | str | None) -> Decimal | None:
    """A bound as an exact number; null if it isn't a finite one. Larger ones than any amount are cut."""
    try:
        number = Decimal(str(bound).strip())
    except InvalidOperation:
        return None
    return max(-_LARGEST_AMOUNT, min(_LARGEST_AMOUNT, number)) if number.is_finite() else None


def _price_bounds(col: str, min_price, max_price):
    """Inclusive bounds, moved inwards to the next amount with two decimals."""
    cond = F.lit(True)
    lowest, highest = _parse_bound(min_price), _parse_bound(max_price)
    if lowest is not None:
        cond = cond & (F.col(col) >= F.lit(lowest.quantize(Decimal("0.01"), ROUND_CEILING)))
    if highest is not None:
        cond = cond & (F.col(col) <= F.lit(highest.quantize(Decimal("0.01"), ROUND_FLOOR)))
    return cond


def _require_text(q: str | None) -> str:
    if q is None or q == "":
        raise ValueError("search text q is required")
    return q


def search_menu(t: Tables, q: str, min_price=None, max_price=None) -> DataFrame:
    """Products whose name or description contains ``q`` (case-insensitive), by name."""
    q = _require_text(q)
    match = contains_text("name", q) | contains_text("description", q)
    return (
        t.menu_items
        .where(match & _price_bounds("price", min_price, max_price))
        .select(F.col("menu_item_id").alias("id"), "name", "description", "price")
        .orderBy("name", "id")
    )


def search_orders(t: Tables, q: str, min_price=None, max_price=None) -> DataFrame:
    """Orders with a line whose customer name or item name contains ``q``, newest first.

    ``items`` lists the names of the matching lines only, sorted; all of them when the
    customer matched. The OR spans two tables, so it is evaluated after the joins; the
    total bounds are pushed to the order scan.
    """
    q = _require_text(q)
    orders = (
        t.cafe_orders.where(_price_bounds("total_amount", min_price, max_price))
        .select("order_id", "customer_id", "total_amount", "created_at")
    )
    customers = t.patrons.select("customer_id", F.col("name").alias("customer_name"))
    items = t.menu_items.select("menu_item_id", F.col("name").alias("item_name"))
    # Narrow the line log before the joins: a line can only match through a matching item
    # (a subset of the bounded menu) or through an order of a matching customer.
    item_hits = items.where(contains_text("item_name", q)).select("menu_item_id")
    customer_hits = customers.where(contains_text("customer_name", q)).select("customer_id")
    orders_of_hits = orders.join(customer_hits, "customer_id", "left_semi").select("order_id")
    raw = t.order_lines.select("order_item_id", "order_id", "menu_item_id")
    candidates = raw.join(item_hits, "menu_item_id", "left_semi").unionByName(
        raw.join(orders_of_hits, "order_id", "left_semi"))
    lines = distinct_rows(candidates, "order_lines").select("order_id", "menu_item_id")
    matched = (
        lines.join(items, "menu_item_id")
        .join(orders, "order_id")
        .join(customers, "customer_id")
        .where(contains_text("customer_name", q) | contains_text("item_name", q))
    )
    return (
        matched.groupBy("order_id", "customer_name", "total_amount", "created_at")
        .agg(F.array_sort(F.collect_list("item_name")).alias("items"))
        .orderBy(F.col("created_at").desc(), F.col("order_id").asc())
        .select(F.col("order_id").alias("id"), "customer_name", "items",
                F.col("total_amount").alias("total"))
    )


def search(t: Tables, q: str, scopes: str | None = None, min_price: str | None = None,
           max_price: str | None = None) -> DataFrame:
    """Menu and order search side by side, with the total number of hits on every row.

    ``scopes`` is a comma-separated list of ``menu`` and ``orders``; none means both and an
    unknown scope matches nothing. Bounds that do not parse as numbers are ignored.
    """
    q = _require_text(q)
    wanted = {s.strip() for s in scopes.split(",")} if scopes else {"menu", "orders"}
    spark = t.menu_items.sparkSession
    parts = []
    if "menu" in wanted:
        parts.append(search_menu(t, q, min_price, max_price).select(
            F.lit("menu").alias("kind"), "id", "name", "description",
            F.lit(None).cast("array<string>").alias("items"),
            F.col("price").cast("decimal(10,2)").alias("amount")))
    if "orders" in wanted:
        parts.append(search_orders(t, q, min_price, max_price).select(
            F.lit("order").alias("kind"), "id", F.col("customer_name").alias("name"),
            F.lit(None).cast("string").alias("description"), "items",
            F.col("total").cast("decimal(10,2)").alias("amount")))
    schema = ("kind string, id bigint, name string, description string, items array<string>, "
              "amount decimal(10,2)")
    hits = spark.createDataFrame([], schema)
    for part in parts:
        hits = hits.unionByName(part)
    # Materialise the hits once: the total is counted from them and every row carries it.
    hits = hits.checkpoint(eager=True)
    total = hits.count()
    return hits.withColumn("total_matches", F.lit(total).cast("bigint"))


def inventory_page(t: Tables, sort_by: str = "quantity", page: int = 1,
                   page_size: int = 10) -> DataFrame:
    """One page of ingredients ascending by unit cost (``price``) or else quantity."""
    page = page if page and page >= 1 else 1
    page_size = page_size if page_size and page_size >= 1 else 10
    key = "price" if sort_by == "price" else "quantity"
    n = t.ingredients.count()
    total_pages = -(-n // page_size)
    offset = (page - 1) * page_size
    rows = (
        t.ingredients.orderBy(F.col(key).asc(), F.col("inventory_id").asc())
        .offset(offset).limit(page_size)
    )
    order = Window.orderBy(F.col(key).asc(), F.col("inventory_id").asc())
    return rows.select(
        "inventory_id", "name", "quantity", "unit", "price",
        (F.row_number().over(order) + F.lit(offset)).cast("bigint").alias("position"),
        F.lit(page).cast("int").alias("current_page"),
        F.lit(total_pages).cast("int").alias("total_pages"),
        F.lit(page < total_pages).alias("has_next_page"),
    )
