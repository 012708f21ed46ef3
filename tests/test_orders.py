import os

import pytest

from larder.jobs import orders as jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_create_orders_matches_sequential_admission(spark, root):
    got = {r.seq: (r.reason, r.amount) for r in jobs.create_orders(spark, root).collect()}
    assert got == brute.create_orders(root)


def test_create_orders_keys_are_new_and_unique(spark, root):
    rows = jobs.create_orders(spark, root).collect()
    keys = [r.order_id for r in rows if r.verdict == "accepted"]
    assert len(keys) == len(set(keys))
    existing = {r["order_id"] for r in brute.rows(root, "cafe_orders")}
    assert not existing & set(keys)
    assert all((r.order_id is None) == (r.verdict == "rejected") for r in rows)


def test_close_orders_matches_sequential_rules(spark, root):
    got = {r.seq: r.reason for r in jobs.close_orders(spark, root).collect()}
    assert got == brute.close_orders(root)


def test_batches_match_sequential_admission(spark, root):
    got = {}
    for r in jobs.process_order_batches(spark, root).collect():
        got.setdefault(r.seq, []).append((r.purchase_index, r.note, r.amount))
    want = brute.batches(root)
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {
        k: sorted(v, key=repr) for k, v in want.items()}


def test_batch_report_totals(spark, root):
    verdicts = brute.batches(root)
    report = jobs.batch_report(spark, root).collect()
    for r in report:
        rows = [v for v in verdicts[r.seq] if v[0] is not None]
        assert r.total == len(rows) == r.confirmed + r.declined
        assert r.confirmed == sum(1 for v in rows if v[1] is None)
        assert float(r.revenue) == float(sum(v[2] for v in rows if v[1] is None) or 0)
    assert {r.seq for r in report} == set(verdicts)


def test_update_orders_matches_sequential_admission(spark, root):
    got = {r.seq: (r.reason, r.amount) for r in jobs.update_orders(spark, root).collect()}
    assert got == brute.update_orders(root)


@pytest.mark.parametrize("name", ["delete_orders"])
def test_delete_counts_match_reference_sql(spark, root, name):
    from larder.jobs.reference import reference_sql
    from tests.compare import assert_same_rows
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)


def test_batch_report_usage_and_remaining_stock(spark, root):
    got = {(r.seq, r.inventory_id): (r.name, r.used, r.remaining)
           for r in jobs.batch_report(spark, root).collect() if r.inventory_id is not None}
    assert got == brute.batch_stock(root)
