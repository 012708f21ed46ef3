"""Plain-Python versions of the request rules, for checking the Spark operators on small data.

They read the Parquet files row by row and follow the rules literally, one request at a time.
"""

from __future__ import annotations

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def requests(root: str) -> list[dict]:
    seen = {}
    for r in rows(root, "api_requests"):
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def int_key(text):
    if text is None:
        return None
    s = str(text).strip()
    return int(s) if INT_TEXT.match(s) else None


def _is(value, kind):
    if value is None:
        return True
    if kind == "str":
        return isinstance(value, str)
    if kind == "num":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == "int":
        return isinstance(value, int) and not isinstance(value, bool)
    if kind == "obj":
        return isinstance(value, dict)
    if kind == "arr":
        return isinstance(value, list)
    raise ValueError(kind)


def order_ok(o) -> bool:
    if not isinstance(o, dict):
        return False
    spec = {"purchase_id": "str", "customer_id": "str", "status": "str", "amount": "num",
            "note": "str", "created": "str", "updated": "str", "positions": "arr"}
    if not all(_is(o.get(k), v) for k, v in spec.items()):
        return False
    for p in o.get("positions") or []:
        if not isinstance(p, dict):
            return False
        pspec = {"item_id": "str", "count": "int", "unit_price": "num", "adjustments": "obj"}
        if not all(_is(p.get(k), v) for k, v in pspec.items()):
            return False
    return True


def body(r):
    if r["body"] is None:
        return None
    try:
        return json.loads(r["body"])
    except ValueError:
        return None


def blank(s) -> bool:
    return s is None or s.strip() == ""


def order_rules(o, customers: set) -> str | None:
    if blank(o.get("customer_id")):
        return "client id is required"
    positions = o.get("positions") or []
    if not positions:
        return "at least one position is required"
    if o.get("status") != "open":
        return "purchase state must be 'open'"
    for p in positions:
        if blank(p.get("item_id")):
            return "missing item id"
        if p.get("count") is None or p["count"] <= 0:
            return "invalid item count"
    if int_key(o.get("customer_id")) not in customers:
        return "customer not found"
    return None


def validate_orders(root: str) -> dict:
    customers = {r["customer_id"] for r in rows(root, "patrons")}
    out = {}
    for r in requests(root):
        if r["route"] not in ("POST /orders", "PUT /orders/{id}"):
            continue
        b = body(r)
        out[r["seq"]] = "malformed" if not order_ok(b) else order_rules(b, customers)
    return out


def price(o, menu: dict):
    keys = [int_key(p.get("item_id")) for p in o.get("positions") or []]
    if any(k not in menu for k in keys) or len(set(keys)) < len(keys):
        return None, "product not found"
    total = sum((Decimal(p.get("count") or 0) * menu[k]
                 for p, k in zip(o.get("positions") or [], keys)), Decimal(0))
    return total.quantize(Decimal(1), rounding=ROUND_HALF_UP), None


def price_orders(root: str) -> dict:
    menu = {r["menu_item_id"]: r["price"] for r in rows(root, "menu_items")}
    out = {}
    for r in requests(root):
        b = body(r)
        if r["route"] == "POST /orders" and order_ok(b):
            out[r["seq"]] = price(b, menu)
    return out


def demand(o, recipes: dict) -> dict:
    need: dict = {}
    for p in o.get("positions") or []:
        for inv, qty in recipes.get(int_key(p.get("item_id")), []):
            need[inv] = need.get(inv, Decimal(0)) + qty * Decimal(p.get("count") or 0)
    return need


def recipes_by_item(root: str) -> dict:
    out: dict = {}
    for r in rows(root, "recipe_lines"):
        out.setdefault(r["menu_item_id"], []).append((r["inventory_id"], r["quantity"]))
    return out


def ingredient_demand(root: str) -> dict:
    recipes = recipes_by_item(root)
    out = {}
    for r in requests(root):
        b = body(r)
        if r["route"] == "POST /orders" and order_ok(b):
            for inv, q in demand(b, recipes).items():
                out[(r["seq"], inv)] = q
    return out


def ingredient_ok(b) -> bool:
    if not isinstance(b, dict):
        return False
    spec = {"inventory_id": "str", "title": "str", "stock": "num", "measure": "str",
            "unit_cost": "num"}
    return all(_is(b.get(k), v) for k, v in spec.items())


def ingredient_rules(b) -> str | None:
    if blank(b.get("title")):
        return "inventory item title is required"
    if (b.get("stock") or 0) <= 0:
        return "stock must be greater than zero"
    if (b.get("unit_cost") or 0) <= 0:
        return "unit cost must be greater than zero"
    if b.get("measure") not in ("kg", "l", "pcs"):
        return "invalid measurement unit (expected: kg, l, pcs)"
    return None


def validate_inventory(root: str) -> dict:
    out = {}
    for r in requests(root):
        if r["route"] in ("POST /inventory", "PUT /inventory/{id}"):
            b = body(r)
            out[r["seq"]] = "malformed" if not ingredient_ok(b) else ingredient_rules(b)
    return out


def product_ok(b) -> bool:
    if not isinstance(b, dict):
        return False
    spec = {"product_id": "str", "title": "str", "details": "str", "unit_price": "num",
            "size_label": "str", "group": "str", "labels": "arr", "extras": "obj",
            "components": "arr"}
    if not all(_is(b.get(k), v) for k, v in spec.items()):
        return False
    if not all(_is(x, "str") for x in b.get("labels") or []):
        return False
    for c in b.get("components") or []:
        if not isinstance(c, dict):
            return False
        cspec = {"component_id": "str", "component_name": "str", "required_qty": "num",
                 "in_stock": "num"}
        if not all(_is(c.get(k), v) for k, v in cspec.items()):
            return False
    return True


def product_rules(b, ingredients: set) -> str | None:
    if blank(b.get("title")):
        return "product title is required"
    if (b.get("unit_price") or 0) <= 0:
        return "unit price must be greater than 0"
    if blank(b.get("group")):
        return "product group is required"
    comps = b.get("components") or []
    if not comps:
        return "components list cannot be empty"
    for c in comps:
        if blank(c.get("component_id")):
            return "component id is required"
        if (c.get("required_qty") or 0) <= 0:
            return "component quantity must be greater than 0"
    if any(int_key(c.get("component_id")) not in ingredients for c in comps):
        return "component not found"
    size = b.get("size_label")
    if size not in (None, "") and size not in ("small", "medium", "large", "extra_large"):
        return "invalid size"
    return None


def validate_menu_items(root: str) -> dict:
    ingredients = {r["inventory_id"] for r in rows(root, "ingredients")}
    names = {r["name"] for r in rows(root, "menu_items")}
    out = {}
    for r in requests(root):
        if r["route"] != "POST /menu":
            continue
        b = body(r)
        if not product_ok(b):
            out[r["seq"]] = "malformed"
            continue
        reason = product_rules(b, ingredients)
        if reason is None and b.get("title") in names:
            reason = "name already exists"
        if reason is None:
            names.add(b.get("title"))
        out[r["seq"]] = reason
    return out


def available(root: str) -> dict:
    avail = {r["inventory_id"]: r["quantity"] for r in rows(root, "ingredients")}
    for r in rows(root, "reservations"):
        if r["inventory_id"] in avail:
            avail[r["inventory_id"]] -= r["reserved_quantity"]
    return avail


def admit_orders(root: str, orders: list, avail: dict | None = None) -> list:
    """Sequential admission of (key, body, pre_reason) triples; returns (key, reason, amount)."""
    customers = {r["customer_id"] for r in rows(root, "patrons")}
    menu = {r["menu_item_id"]: r["price"] for r in rows(root, "menu_items")}
    recipes = recipes_by_item(root)
    left = dict(available(root) if avail is None else avail)
    out = []
    for key, b, pre in orders:
        reason = pre
        if reason is None:
            reason = "malformed" if not order_ok(b) else order_rules(b, customers)
        amount = None
        if reason is None:
            need = {i: q for i, q in demand(b, recipes).items() if i in left}
            if any(q > left[i] for i, q in need.items()):
                reason = "inventory not available"
            else:
                amount, reason = price(b, menu)
                if reason is None:
                    for i, q in need.items():
                        left[i] -= q
        out.append((key, reason, amount))
    return out


def create_orders(root: str) -> dict:
    reqs = [(r["seq"], body(r), None) for r in requests(root) if r["route"] == "POST /orders"]
    return {k: (reason, amount) for k, reason, amount in admit_orders(root, reqs)}


def close_orders(root: str) -> dict:
    status = {r["order_id"]: r["status"] for r in rows(root, "cafe_orders")}
    out = {}
    for r in requests(root):
        if r["route"] != "POST /orders/{id}/close":
            continue
        t = r["target_id"]
        key = int(t) if t is not None and INT_TEXT.match(t) else None
        if key is None:
            out[r["seq"]] = "invalid UUID format"
        elif key not in status:
            out[r["seq"]] = "order not found"
        elif status[key] != "open":
            out[r["seq"]] = "order is not open"
        else:
            status[key] = "completed"
            out[r["seq"]] = None
    return out


def batches(root: str) -> dict:
    """Per batch seq: list of (purchase_index, note, amount); malformed batches one row."""
    out = {}
    queue = []
    for r in requests(root):
        if r["route"] != "POST /orders/batch":
            continue
        b = body(r)
        ok = isinstance(b, dict) and _is(b.get("purchases"), "arr") and all(
            order_ok(p) for p in b.get("purchases") or [])
        if not ok:
            out[r["seq"]] = [(None, "malformed", None)]
            continue
        out[r["seq"]] = []
        for i, p in enumerate(b.get("purchases") or []):
            queue.append(((r["seq"], i), p, None))
    for (seq, i), reason, amount in admit_orders(root, queue):
        out[seq].append((i, reason, amount))
    return out


def ingredient_writes(root: str, routes: tuple) -> dict:
    """Sequential ingredient creates/updates: seq -> (reason, inventory_id, change, type)."""
    qty = {r["inventory_id"]: r["quantity"] for r in rows(root, "ingredients")}
    next_id = max(qty) if qty else 0
    out = {}
    for r in requests(root):
        if r["route"] not in routes:
            continue
        b = body(r)
        reason = "malformed" if not ingredient_ok(b) else ingredient_rules(b)
        update = r["route"] == "PUT /inventory/{id}"
        key = None
        if update:
            t = r["target_id"]
            key = int(t) if t is not None and INT_TEXT.match(t) else None
            if reason is None and key not in qty:
                reason = "inventory item not found"
        if reason is not None:
            out[r["seq"]] = (reason, key if update else None, None, None)
            continue
        stock = Decimal(str(b["stock"])).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if not update:
            next_id += 1
            key = next_id
        change = stock - qty.get(key, Decimal(0))
        qty[key] = stock
        out[r["seq"]] = (None, key, change, "addition" if change > 0 else "consumption")
    return out


def target_key(text):
    return int(text) if text is not None and INT_TEXT.match(text) else None


def update_orders(root: str) -> dict:
    status = {r["order_id"]: r["status"] for r in rows(root, "cafe_orders")}
    queue = []
    for r in requests(root):
        if r["route"] != "PUT /orders/{id}":
            continue
        b = body(r)
        key = target_key(r["target_id"])
        pre = None
        if order_ok(b):
            if key is None:
                pre = "invalid UUID format"
            elif key not in status:
                pre = "order not found"
            elif status[key] != "open":
                pre = "order is not open"
        queue.append((r["seq"], b, pre))
    return {k: (reason, amount) for k, reason, amount in admit_orders(root, queue)}


def update_menu_items(root: str) -> dict:
    ingredients = {r["inventory_id"] for r in rows(root, "ingredients")}
    names = {r["menu_item_id"]: r["name"] for r in rows(root, "menu_items")}
    prices = {r["menu_item_id"]: r["price"] for r in rows(root, "menu_items")}
    out = {}
    for r in requests(root):
        if r["route"] != "PUT /menu/{id}":
            continue
        b = body(r)
        key = target_key(r["target_id"])
        if not product_ok(b):
            out[r["seq"]] = ("malformed", None, None)
            continue
        reason = "product not found" if key not in names else product_rules(b, ingredients)
        if reason is None and any(n == b.get("title") for k, n in names.items() if k != key):
            reason = "name already exists"
        if reason is not None:
            out[r["seq"]] = (reason, None, None)
            continue
        new = Decimal(str(b["unit_price"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out[r["seq"]] = (None, prices[key], new)
        names[key], prices[key] = b.get("title"), new
    return out


def batch_stock(root: str) -> dict:
    """Per (batch seq, ingredient): (used rounded per line, on-hand after the batch)."""
    on_hand = {r["inventory_id"]: r["quantity"] for r in rows(root, "ingredients")}
    names = {r["inventory_id"]: r["name"] for r in rows(root, "ingredients")}
    recipes = recipes_by_item(root)
    verdicts = batches(root)
    bodies = {r["seq"]: body(r) for r in requests(root) if r["route"] == "POST /orders/batch"}
    out = {}
    for seq in sorted(verdicts):
        used: dict = {}
        for index, note, _ in verdicts[seq]:
            if index is None or note is not None:
                continue
            for p in bodies[seq]["purchases"][index]["positions"]:
                for inv, qty in recipes.get(int_key(p["item_id"]), []):
                    if inv not in on_hand:
                        continue
                    exact = qty * Decimal(p["count"])
                    used[inv] = used.get(inv, Decimal(0)) + exact.quantize(
                        Decimal("0.01"), rounding=ROUND_HALF_UP)
                    on_hand[inv] -= exact
        for inv, u in used.items():
            out[(seq, inv)] = (names[inv], u, on_hand[inv])
    return out
