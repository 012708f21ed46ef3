import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder.jobs import controls as jobs
from larder.jobs.reference import reference_sql
from larder.operators import deliveries, restore, returning
from larder.sources.tables import load_tables, schema_of
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["trace_deliveries", "restore_snapshot"])
def test_histories_match_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_use_takes_from_the_oldest_delivery(spark, small_dir, buckets):
    """Made-up ledger: one use empties two deliveries, one is dated before its delivery, one exceeds them all."""
    at = [dt.datetime(2025, 1, 1) + dt.timedelta(days=d) for d in range(9)]
    moves = [(1, 3, 5, "addition", at[0]), (2, 3, 2, "addition", at[1]), (3, 3, -5, "consumption", at[2]),
             (4, 3, -1, "consumption", at[3]), (5, 3, -4, "consumption", at[4]), (6, 3, 4, "addition", at[6]),
             (6, 3, 4, "addition", at[6]), (7, 3, 0, "addition", at[6]), (8, 4, -9, "consumption", at[1]),
             (9, 4, 2, "addition", at[7]), (10, 5, 3, "addition", at[0]), (11, 3, 1, "addition", at[8])]
    rows = spark.createDataFrame(moves, "transaction_id long, inventory_id long, change_amount int, "
                                        "transaction_type string, occurred_at timestamp_ntz")
    t = load_tables(spark, small_dir).with_tables(
        stock_moves=rows.withColumn("change_amount", F.col("change_amount").cast("decimal(12,4)")))
    got = {r[0]: (int(r.used), r.used_from, r.used_until) for r in deliveries.delivery_use(t, buckets).collect()}
    assert got == {1: (5, at[2], at[2]), 2: (2, at[3], at[4]), 6: (3, at[4], at[4]), 9: (2, at[1], at[1]),
                   10: (0, None, None), 11: (0, None, None)}


def test_restored_reservations_belong_to_orders_open_then(spark, small_dir):
    t = restore.restored_tables(load_tables(spark, small_dir), dt.datetime(2025, 6, 1))
    held = t.reservations
    assert held.count() == held.select("reservation_id").distinct().count() > 0
    assert held.join(t.cafe_orders.where("status = 'open'"), "order_id", "left_anti").count() == 0
    assert held.join(t.ingredients, "inventory_id", "left_anti").count() == 0


@pytest.mark.parametrize("until", [dt.datetime(2025, 8, 1), dt.datetime(2026, 2, 1)])
def test_returning_customers_are_judged_as_well_as_with_hindsight(spark, mid_dir, until):
    t = load_tables(spark, mid_dir)
    guesses = {r.customer_id: r.probability for r in returning.predict_returning_customers(t, until).collect()}
    ordered = {}
    for r in t.cafe_orders.select("customer_id", "created_at").collect():
        ordered.setdefault(r.customer_id, []).append(r.created_at)
    people = {r.customer_id for r in t.patrons.collect()}
    assert set(guesses) == {c for c, at in ordered.items() if c in people and min(at) < until}
    assert len(guesses) > 1000 and all(0 <= p <= 1 for p in guesses.values())
    came = {c: any(until <= a < until + dt.timedelta(days=28) for a in ordered[c]) for c in guesses}
    groups = {}
    for c in guesses:
        recent = sum(until - dt.timedelta(days=180) <= a < until for a in ordered[c])
        groups.setdefault(min(recent, 5), []).append(came[c])
    hindsight = sum(sum((sum(g) / len(g) - x) ** 2 for x in g) for g in groups.values())
    assert sum((guesses[c] - came[c]) ** 2 for c in guesses) <= 1.02 * hindsight


def test_later_orders_and_no_orders_change_no_guess(spark, small_dir):
    t, until = load_tables(spark, small_dir), dt.datetime(2025, 6, 1)
    earlier = t.with_tables(cafe_orders=t.cafe_orders.where(F.col("created_at") < F.lit(until).cast("timestamp_ntz")))
    first, second = (sorted(map(tuple, returning.predict_returning_customers(x, until).collect())) for x in (t, earlier))
    assert first == second
    none = t.with_tables(cafe_orders=spark.createDataFrame([], schema_of("cafe_orders")))
    assert returning.predict_returning_customers(none, until).count() == 0
