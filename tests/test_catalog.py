import os

import pytest

from larder.jobs import catalog as jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_update_inventory_matches_sequential_writes(spark, root):
    got = {r.seq: (r.reason, r.inventory_id, r.change_amount, r.transaction_type)
           for r in jobs.update_inventory(spark, root).collect()}
    assert got == brute.ingredient_writes(root, ("PUT /inventory/{id}",))


def test_create_inventory_matches_sequential_writes(spark, root):
    got = {r.seq: (r.reason, r.inventory_id) for r in jobs.create_inventory(spark, root).collect()}
    want = {k: (v[0], v[1]) for k, v in
            brute.ingredient_writes(root, ("POST /inventory",)).items()}
    assert got == want


def test_ledger_logs_every_accepted_write(spark, root):
    got = {r.seq: (r.change_amount, r.transaction_type)
           for r in jobs.inventory_ledger(spark, root).collect()}
    want = {k: (v[2], v[3]) for k, v in brute.ingredient_writes(
        root, ("POST /inventory", "PUT /inventory/{id}")).items() if v[0] is None}
    assert got == want


def test_create_menu_items_reasons(spark, root):
    got = {r.seq: r.reason for r in jobs.create_menu_items(spark, root).collect()}
    assert got == brute.validate_menu_items(root)


def test_update_menu_items_matches_sequential_updates(spark, root):
    got = {r.seq: (r.reason, r.old_price, r.new_price)
           for r in jobs.update_menu_items(spark, root).collect()}
    assert got == brute.update_menu_items(root)


@pytest.mark.parametrize("name", ["delete_menu_items", "delete_inventory"])
def test_delete_counts_match_reference_sql(spark, root, name):
    from larder.jobs.reference import reference_sql
    from tests.compare import assert_same_rows
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)
