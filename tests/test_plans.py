import glob
import os

from larder.jobs import plans as jobs
from larder.session import shared_dir
from larder.sources.tables import DOMAIN_TABLES
from tests import brute
from tests.compare import duck_rows


def test_replay_gives_one_verdict_per_request(spark, small_dir):
    verdicts = jobs.replay_request_log(spark, small_dir).collect()
    seqs = [r.seq for r in verdicts]
    assert sorted(seqs) == [r["seq"] for r in brute.requests(small_dir)]
    assert {r.verdict for r in verdicts} <= {"accepted", "rejected", "ignored", None}
    # The next snapshot is complete, and the last phase wrote its tables there instead of leaving them to be copied.
    base = max(glob.glob(os.path.join(shared_dir(spark), "replayed-*")), key=os.path.getmtime)
    assert sorted(os.listdir(os.path.join(base, "tables"))) == sorted(DOMAIN_TABLES)
    assert os.listdir(os.path.join(base, "phases", "10-batches")) == ["verdicts"]


def test_snapshot_counts_collapse_only_identical_rows(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = {r.table: (r.rows_read, r.rows_written, r.duplicate_rows)
           for r in jobs.load_snapshot(spark, root).collect()}
    for table, (read, written, dups) in got.items():
        _, [(n, distinct)] = duck_rows(
            f"SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"FROM {table}", root)
        assert (read, written, dups) == (n, distinct, n - distinct), table


def test_daily_merge_is_idempotent(spark, small_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    from larder.functions.columns import ts_literal
    from larder.jobs.common import data_clock, tables
    from larder.plans import merge
    from larder.session import new_output_dir

    t = tables(spark, small_dir)
    now = data_clock(t)
    day = dt.date(now.year, now.month, now.day) - dt.timedelta(days=3)
    path = os.path.join(new_output_dir(spark, "merge-test"), "orders")
    merge.create_curated(t.cafe_orders.where(
        F.col("created_at") < ts_literal(dt.datetime(day.year, day.month, day.day))), path)
    first = merge.merge_day(spark, t.cafe_orders, path, day).collect()
    after_first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    second = merge.merge_day(spark, t.cafe_orders, path, day).collect()
    after_second = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert first == second
    assert after_first == after_second
    keys = [r[0] for r in after_first]
    assert len(keys) == len(set(keys))


def test_daily_merge_replaces_orders_that_changed_month(spark, capsys):
    """Made-up orders: one moves out of a month that it had alone, one has no creation time."""
    import datetime as dt
    from larder.plans import merge
    from larder.session import new_output_dir
    from larder.sources.tables import schema_of

    schema = schema_of("cafe_orders")

    def orders(*rows):
        return spark.createDataFrame(
            [tuple({"order_id": key, "created_at": created, "updated_at": updated}.get(f.name) for f in schema)
             for key, created, updated in rows], schema)

    def at(month, day):
        return dt.datetime(2025, month, day, 12)

    path = os.path.join(new_output_dir(spark, "merge-test"), "orders")
    merge.create_curated(orders((1, at(1, 5), at(1, 5)), (2, at(2, 5), at(2, 5)), (3, None, at(2, 6)),
                                (4, at(3, 1), at(3, 1)), (5, at(4, 1), at(4, 1))), path)
    day = orders((1, at(3, 2), at(5, 1)), (6, None, at(5, 1)), (7, at(5, 1), at(5, 1)))
    for _ in range(2):
        merge.merge_day(spark, day, path, dt.date(2025, 5, 1))
        table = merge.read_curated(spark, path)
        assert sorted((r.order_id, r.created_month) for r in table.collect()) == [
            (1, "2025-03"), (2, "2025-02"), (3, "none"), (4, "2025-03"), (5, "2025-04"), (6, "none"),
            (7, "2025-05")]
    increment = merge.with_month(day)
    merge.rows_kept(table, increment, merge.months_touched(table, increment)).explain("formatted")
    filters = next(line for line in capsys.readouterr().out.splitlines()
                   if line.startswith("PartitionFilters") and "created_month" in line)
    assert "2025-03" in filters and "2025-04" not in filters
