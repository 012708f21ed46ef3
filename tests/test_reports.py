import pytest

from larder.jobs import reports as jobs
from larder.jobs.reference import reference_sql
from tests.compare import assert_same_rows

REPORTS = ["total_sales", "popular_items", "ordered_item_counts", "orders_by_day",
           "orders_by_month", "search_menu", "search_orders", "search", "inventory_page"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    assert_same_rows(df, reference_sql(name), mid_dir)
