from decimal import Decimal

import pytest

from larder.jobs import intake
from larder.jobs.reference import reference_sql
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def test_validate_orders_matches_plain_rules(spark, root):
    got = {r.seq: r.reason for r in intake.validate_orders(spark, root).collect()}
    assert got == brute.validate_orders(root)


def test_validate_inventory_matches_plain_rules(spark, root):
    got = {r.seq: r.reason for r in intake.validate_inventory(spark, root).collect()}
    assert got == brute.validate_inventory(root)


def test_validate_menu_items_matches_plain_rules(spark, root):
    got = {r.seq: r.reason for r in intake.validate_menu_items(spark, root).collect()}
    assert got == brute.validate_menu_items(root)


def test_price_orders_matches_plain_rules(spark, root):
    got = {r.seq: (r.amount, r.reason) for r in intake.price_orders(spark, root).collect()}
    assert got == brute.price_orders(root)


def test_ingredient_demand_matches_plain_rules(spark, root):
    got = {(r.seq, r.inventory_id): r.required_quantity
           for r in intake.ingredient_demand(spark, root).collect()}
    want = brute.ingredient_demand(root)
    assert got.keys() == want.keys()
    assert all(Decimal(got[k]) == want[k] for k in want)


def test_parse_requests_counts(spark, root):
    summary = {r.seq: r for r in intake.parse_requests(spark, root).collect()}
    for r in brute.requests(root):
        s = summary[r["seq"]]
        b = brute.body(r)
        if r["route"] in ("POST /orders", "PUT /orders/{id}"):
            assert s.malformed == (not brute.order_ok(b)), r["seq"]
            if not s.malformed:
                assert s.purchases == 1
                assert s.positions == len(b.get("positions") or [])
        if r["route"] == "POST /orders/batch":
            ok = isinstance(b, dict) and brute._is(b.get("purchases"), "arr") and all(
                brute.order_ok(p) for p in b.get("purchases") or [])
            assert s.malformed == (not ok), r["seq"]
            if ok:
                assert s.purchases == len(b.get("purchases") or [])
        if r["route"].endswith("{id}") and r["route"].startswith("DELETE"):
            assert s.kind == "none" and not s.malformed
            assert s.target_id == brute.int_key(r["target_id"]) or r["target_id"].strip() != r["target_id"]


@pytest.mark.parametrize("name", ["available_stock", "reserve_stock"])
def test_stock_job_matches_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(intake, name)(spark, mid_dir), reference_sql(name), mid_dir)
