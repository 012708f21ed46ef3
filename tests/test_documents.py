import json

import pytest

from larder.jobs import documents as jobs

DOCUMENT_JOBS = ["order_documents", "lookup_orders", "recipe_components", "menu_documents",
                 "lookup_menu_items", "lookup_inventory", "lookup_customers"]


def test_order_export_round_trips(spark, small_dir):
    written = {r.order_id: json.loads(r.document)
               for r in jobs.export_order_documents(spark, small_dir).collect()}
    docs = {r.order_id: r for r in jobs.order_documents(spark, small_dir).collect()}
    assert written.keys() == docs.keys()
    for key, doc in docs.items():
        out = written[key]
        assert out["purchase_id"] == str(key)
        assert out["status"] == doc.status
        assert [p["item_id"] for p in out["positions"]] == [p.menu_item_id for p in doc.positions]
        for p, q in zip(out["positions"], doc.positions):
            assert isinstance(p["adjustments"], dict)
            assert abs(p["count"] - float(q.quantity)) < 1e-9
        assert abs(out["amount"] - float(doc.total_amount)) < 1e-9


def test_menu_export_round_trips(spark, small_dir):
    written = {r.product_id: json.loads(r.document)
               for r in jobs.export_menu_documents(spark, small_dir).collect()}
    docs = {r.product_id: r for r in jobs.menu_documents(spark, small_dir).collect()}
    assert written.keys() == docs.keys()
    for key, doc in docs.items():
        out = written[key]
        assert out["product_id"] == str(key)
        assert ("details" in out) == (doc.details is not None)
        assert ("size_label" in out) == (doc.size_label is not None)
        assert out["labels"] == (doc.labels or [])
        assert isinstance(out["extras"], dict)
        assert [c["component_id"] for c in out["components"]] == [
            str(c.component_id) for c in doc.components]
