import datetime as dt

import pytest

from larder.jobs import controls as jobs
from larder.jobs.reference import reference_sql
from larder.operators import controls
from larder.sources.tables import load_tables, schema_of
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["stock_usage_variance", "price_change_impact", "menu_availability"])
def test_controls_match_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), reference_sql(name), mid_dir)


def test_status_log_is_mended_once(spark, small_dir):
    """Made-up orders: closed but logged as opened twice, never logged, and in order."""
    at = [dt.datetime(2025, 1, 1, hour) for hour in range(6)]
    orders = [(1, "completed", None, at[0], at[3], 1), (2, "canceled", None, at[1], at[4], 1),
              (3, "open", None, at[2], at[2], 1), (4, "completed", None, at[0], at[5], 1)]
    events = [(10, 1, "open", at[0]), (11, 1, "open", at[2]), (11, 1, "open", at[2]),
              (12, 3, "open", at[2]), (13, 4, "completed", at[5]), (14, 99, "open", at[1])]
    t = load_tables(spark, small_dir).with_tables(
        cafe_orders=spark.createDataFrame(orders, schema_of("cafe_orders")),
        status_events=spark.createDataFrame(events, schema_of("status_events")))
    repairs = controls.status_repairs(t)
    assert {tuple(r) for r in repairs.collect()} == {
        (1, "completed", at[2], 11, "relabelled"), (2, "canceled", at[4], None, "added"),
        (2, "open", at[1], None, "added"), (4, "open", at[0], None, "added")}
    mended = controls.repaired_status_events(t, repairs)
    keys = [r.history_id for r in mended.collect()]
    assert len(keys) == len(set(keys)) == 8
    assert controls.status_repairs(t.with_tables(status_events=mended)).count() == 0
