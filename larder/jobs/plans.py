"""Runnable multi-step jobs: snapshot loading, the daily merge and the log replay."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.jobs.common import data_clock, tables
from larder.jobs.intake import parsed_requests
from larder.plans import merge, replay
from larder.session import new_output_dir
from larder.sources.snapshot import write_snapshot


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return write_snapshot(spark, root, os.path.join(new_output_dir(spark, "snapshot"), "tables"))


def merge_daily_increment(spark: SparkSession, root: str) -> DataFrame:
    """Curates orders created before the data clock's day, then merges that day's changes."""
    t = tables(spark, root)
    now = data_clock(t)
    day = dt.date(now.year, now.month, now.day)
    path = os.path.join(new_output_dir(spark, "curated-orders"), "orders")
    start = dt.datetime(day.year, day.month, day.day)
    merge.create_curated(t.cafe_orders.where(F.col("created_at") < ts_literal(start)), path)
    return merge.merge_day(spark, t.cafe_orders, path, day)


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Applies the whole request log; writes the next snapshot and returns the verdicts."""
    t = tables(spark, root)
    base = new_output_dir(spark, "replayed")
    verdicts, _ = replay.replay(t, parsed_requests(spark, root), data_clock(t),
                                os.path.join(base, "phases"), os.path.join(base, "tables"))
    return verdicts
