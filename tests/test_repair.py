import datetime as dt
import os

import pytest

from larder.jobs.audits import repair_tables
from larder.operators.audit import check_constraints
from larder.operators.repair import judge_rows
from larder.session import new_output_dir
from larder.sources.snapshot import read_snapshot
from larder.sources.tables import DOMAIN_TABLES, load_tables, schema_of

AT = dt.datetime(2025, 1, 1)


def repaired(spark, t):
    out = new_output_dir(spark, "repair-test")
    report = repair_tables(spark, t, out)
    return {(r.table, r.key, r.action, tuple(r.rules)) for r in report.collect()}, out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_tables_keep_every_guarantee(spark, data_root, folder):
    t = load_tables(spark, os.path.join(data_root, folder))
    report, out = repaired(spark, t)
    after = read_snapshot(spark, os.path.join(out, "snapshot"))
    assert report and check_constraints(after).count() == 0
    assert repaired(spark, after)[0] == set()
    for name in DOMAIN_TABLES:
        removed = spark.read.parquet(os.path.join(out, "quarantine", name))
        assert after.get(name).count() + removed.count() == t.get(name).dropDuplicates().count()


def test_each_rule_on_made_up_rows(spark, small_dir):
    """A removed parent takes its children along; a missing product only clears the reference."""
    tables = {
        "menu_items": [(1, "tea", None, 1, "small", "a", None, None), (2, "tea", None, 1, None, "a", None, None),
                       (3, "x" * 101, None, 1, "huge", "a", None, None), (4, "pie", None, 1, None, "a", None, None)],
        "ingredients": [(1, "salt", 1, "kg", 1), (2, "oil", 1, "KG", None)],
        "recipe_lines": [(1, 1, 1, 1), (2, 1, 2, 1), (3, 2, 1, 1)],
        "price_changes": [(1, 4, 1, 2, AT), (2, 3, 1, None, AT)],
        "patrons": [(1, "Ann", "a", "1", None), (2, "Bo", "a", "1", None), (3, "Cy", None, "1", None)],
        "cafe_orders": [(1, "open", 1, AT, AT, 1), (1, "open", 1, AT, AT, 1), (2, "open", 1, AT, AT, 2),
                        (3, "new", 1, AT, AT, 1)],
        "order_lines": [(1, 1, 1, 1, 1, None, AT), (2, 1, 1, 1, 1, None, AT), (3, 1, 2, 1, 1, None, AT),
                        (4, 1, None, 1, 1, None, AT), (5, 2, 99, 1, 1, None, AT), (6, 1, 2, 1, 1, None, AT)],
        "status_events": [(1, 1, "open", AT), (2, 3, "open", AT)],
        "reservations": [(1, 1, 2, 1, AT), (2, 2, 2, None, AT)],
        "stock_moves": [(1, 1, 1, "addition", AT), (1, 1, 1, "addition", AT), (2, 9, 1, "gift", AT)],
    }
    from decimal import Decimal
    decimals = {name: [f.dataType.typeName() == "decimal" for f in schema_of(name).fields] for name in tables}
    t = load_tables(spark, small_dir).with_tables(**{name: spark.createDataFrame(
        [tuple(Decimal(v) if d and v is not None else v for v, d in zip(row, decimals[name])) for row in rows],
        schema_of(name)) for name, rows in tables.items()})
    report, out = repaired(spark, t)
    assert report == {
        ("menu_items", "2", "removed", ("unique",)), ("menu_items", "3", "removed", ("enum", "length")),
        ("ingredients", "2", "removed", ("enum", "not_null")),
        ("recipe_lines", "2", "removed", ("foreign_key",)), ("recipe_lines", "3", "removed", ("foreign_key",)),
        ("price_changes", "2", "removed", ("foreign_key", "not_null")),
        ("patrons", "2", "removed", ("unique",)), ("patrons", "3", "removed", ("not_null",)),
        ("cafe_orders", "2", "removed", ("foreign_key",)), ("cafe_orders", "3", "removed", ("enum",)),
        ("order_lines", "2", "removed", ("unique",)), ("order_lines", "3", "cleared", ("foreign_key",)),
        ("order_lines", "6", "cleared", ("foreign_key",)), ("order_lines", "5", "removed", ("foreign_key",)),
        ("status_events", "2", "removed", ("foreign_key",)), ("reservations", "1", "removed", ("foreign_key",)),
        ("reservations", "2", "removed", ("foreign_key", "not_null")),
        ("stock_moves", "2", "removed", ("enum", "foreign_key"))}
    kept = {r.order_item_id: r.menu_item_id for r in spark.read.parquet(f"{out}/snapshot/order_lines").collect()}
    assert kept == {1: 1, 3: None, 4: None, 6: None}
    assert spark.read.parquet(f"{out}/quarantine/order_lines").where("order_item_id = 5").first().menu_item_id == 99


def test_unique_values_are_judged_in_one_reading(spark, small_dir, capsys):
    judge_rows(load_tables(spark, small_dir).patrons, "patrons", {}).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
