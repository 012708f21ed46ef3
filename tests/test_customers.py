import datetime as dt
import json
import os

import pytest

from larder.jobs import customers as jobs
from larder.jobs.reference import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merges_match_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(jobs.merge_duplicate_customers(spark, root), reference_sql("merge_duplicate_customers"), root)
