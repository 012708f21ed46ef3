"""Single dirty requests, made up for the test, must neither stop a job nor slip through."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.jobs import orders as order_jobs
from larder.operators.batch import batch_report
from larder.operators.reports import search, search_menu
from larder.operators.validation import validate_inventory, validate_orders
from larder.sources.requests import parse_requests
from larder.sources.tables import load_tables

ORDER = '{"customer_id": "1", "status": "open", "positions": [{"item_id": "7", "count": %s}]}'


@pytest.fixture(scope="module")
def parse(spark):
    def parsed(route, *bodies):
        rows = [(i, dt.datetime(2025, 1, 1), route, None, b) for i, b in enumerate(bodies)]
        return parse_requests(spark.createDataFrame(
            rows, "seq bigint, received_at timestamp_ntz, route string, target_id string, body string")
        ).checkpoint()
    return parsed


def test_only_whole_objects_are_well_formed(parse):
    found = parse("POST /orders", ORDER % 1, ORDER % 1 + " trailing", "1, 2", "[1]", None,
                  '{"customer_id": "1", "customer_id": "2", "positions": []}',
                  ORDER % 10**12, ORDER % '"1"').orderBy("seq").collect()
    assert [r.malformed for r in found] == [False, True, True, True, True, False, False, True]
    assert found[5].order.customer_id == "2"


def test_json_null_is_no_text(parse):
    row = parse("POST /menu", '{"title": "x", "extras": null}').first()
    assert row["product"].extras is None


def test_tabs_are_blank(spark, small_dir, parse):
    t = load_tables(spark, small_dir)
    order = validate_orders(t, parse("POST /orders", (ORDER % 1).replace('"1"', '"\\t"'))).first()
    blank = validate_orders(t, parse("POST /orders", (ORDER % 1).replace('"1"', '" "'))).first()
    assert order.reason == blank.reason
    assert validate_inventory(parse(
        "POST /inventory", '{"title": "\\t", "stock": 1, "measure": "kg", "unit_cost": 1}')).first().reason


def test_an_empty_batch_has_a_row(spark, small_dir, parse):
    row = batch_report(load_tables(spark, small_dir), parse("POST /orders/batch", '{"purchases": []}')).first()
    assert (row.total, row.confirmed, row.declined, row.revenue, row.inventory_id) == (0, 0, 0, 0, None)


def test_price_bounds_are_not_rounded(spark, small_dir):
    t = load_tables(spark, small_dir)
    price = float(t.menu_items.where("name like '%a%'").first().price)
    assert price not in {float(r.price) for r in search_menu(t, "a", min_price=price + 0.004).collect()}
    for bound in (10.0**12, "1e30", "inf", "nan", "-inf", "", "1,5"):
        assert search_menu(t, "a", max_price=bound).count() > 0
    assert search_menu(t, "a", min_price="1e30").count() == 0
    assert search(t, "a", "menu", "inf", "nan").count() == search_menu(t, "a").count()


def test_updated_orders_lose_their_old_lines(spark, small_dir, monkeypatch):
    t = load_tables(spark, small_dir)
    lines_of_open = t.order_lines.join(t.cafe_orders.where("status = 'open'"), "order_id", "left_semi")
    order = lines_of_open.join(t.reservations, "order_id", "left_semi").first().order_id
    requests = [(1, dt.datetime(2025, 1, 1), "PUT /orders/{id}", str(order), ORDER % 2)]
    raw = spark.createDataFrame(
        requests, "seq bigint, received_at timestamp_ntz, route string, target_id string, body string")
    monkeypatch.setattr(order_jobs, "parsed_requests", lambda *_: parse_requests(raw).checkpoint())
    written = []
    monkeypatch.setattr(order_jobs, "write_changes", lambda *a, write=order_jobs.write_changes: written.append(write(*a)))
    verdict = order_jobs.update_orders(spark, small_dir).first()
    assert verdict.reason is None
    after = {name: spark.read.parquet(f"{written[0]}/snapshot/{name}").where(F.col("order_id") == order)
             for name in ("order_lines", "reservations")}
    assert [(r.menu_item_id, r.quantity) for r in after["order_lines"].collect()] == [(7, 2)]
    recipe = t.recipe_lines.where("menu_item_id = 7").join(t.ingredients, "inventory_id", "left_semi")
    assert after["reservations"].count() == recipe.count()
