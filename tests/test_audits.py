import pytest

from larder.jobs import audits
from larder.jobs.reference import reference_sql
from tests.compare import assert_same_rows

AUDITS = ["stock_reconciliation", "order_total_reconciliation", "reservation_audit",
          "status_history_audit"]


@pytest.mark.parametrize("name", AUDITS)
def test_audit_matches_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(audits, name)(spark, mid_dir), reference_sql(name), mid_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_constraint_audit_matches_reference_sql(spark, data_root, folder):
    import os
    root = os.path.join(data_root, folder)
    assert_same_rows(audits.check_constraints(spark, root), reference_sql("check_constraints"),
                     root)
