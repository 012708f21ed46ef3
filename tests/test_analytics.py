import itertools

import pytest

from larder.jobs import analytics as jobs
from larder.jobs.reference import reference_sql
from tests import brute
from tests.compare import assert_same_rows, duck_rows

EXACT = ["stock_valuation", "category_margin_by_month", "ingredient_usage_by_day", "daily_stock_levels", "order_lifecycle", "customer_summary",
         "duplicate_customers", "customer_cohorts", "category_sales", "orders_by_hour_of_week",
         "menu_item_costs", "line_price_asof", "reorder_alerts"]


@pytest.mark.parametrize("name", EXACT)
def test_analytics_matches_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), reference_sql(name), mid_dir)


def test_distinct_customer_estimates_within_five_percent(spark, mid_dir):
    _, exact = duck_rows("SELECT CAST(date_trunc('month', created_at) AS DATE), "
                         "COUNT(DISTINCT customer_id) FROM cafe_orders GROUP BY 1", mid_dir)
    exact = dict(exact)
    got = jobs.approx_distinct_customers(spark, mid_dir).collect()
    assert {r.month_start for r in got} == set(exact)
    for r in got:
        assert abs(r.customers - exact[r.month_start]) <= 0.05 * exact[r.month_start]


def test_top_items_cover_every_product_above_one_percent(spark, mid_dir):
    _, counts = duck_rows(
        "SELECT menu_item_id, COUNT(*) FROM (SELECT DISTINCT order_item_id, menu_item_id "
        "FROM order_lines WHERE menu_item_id IS NOT NULL) GROUP BY 1", mid_dir)
    n = sum(c for _, c in counts)
    got = {r.menu_item_id: r.lines for r in jobs.approx_top_items(spark, mid_dir).collect()}
    for item, c in counts:
        if c >= 0.01 * n:
            assert item in got and abs(got[item] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert item not in got


def test_line_value_quantiles_rank_within_one_percent(spark, mid_dir):
    _, rows = duck_rows(
        "SELECT lower(trim(m.category)), CAST(l.quantity * l.price AS DOUBLE) FROM "
        "(SELECT DISTINCT order_item_id, menu_item_id, quantity, price FROM order_lines) l "
        "JOIN menu_items m ON m.menu_item_id = l.menu_item_id", mid_dir)
    values = {}
    for key, v in rows:
        values.setdefault(key, []).append(v)
    for r in jobs.approx_line_value_quantiles(spark, mid_dir).collect():
        vs = sorted(values[r.category_key])
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        target = r.q * len(vs)
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(vs), 1)


def test_frequent_itemsets_match_exhaustive_count(spark, small_dir):
    lines = brute.rows(small_dir, "order_lines")
    baskets = {}
    for line in lines:
        baskets.setdefault(line["order_id"], set())
        if line["menu_item_id"] is not None:
            baskets[line["order_id"]].add(line["menu_item_id"])
    total = len(baskets)
    threshold = 0.005 * total
    want = {}
    frontier = [frozenset([i]) for i in {i for b in baskets.values() for i in b}]
    while frontier:
        found = []
        for s in frontier:
            n = sum(1 for b in baskets.values() if s <= b)
            if n >= threshold:
                want[tuple(sorted(s))] = n
                found.append(s)
        frontier = list({a | b for a, b in itertools.combinations(found, 2)
                         if len(a | b) == len(a) + 1})
    got = {tuple(r.items): r.baskets for r in jobs.frequent_itemsets(spark, small_dir).collect()}
    assert got == want
