"""Shared pieces of the runnable jobs: loading a table folder and the data clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import Tables, load_requests, load_tables


def tables(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return load_requests(spark, root)


def data_clock(t: Tables) -> dt.datetime:
    """The jobs' ``now``: the creation time of the latest order in the snapshot.

    Reports and writes are then reproducible for a given snapshot instead of depending on
    the wall clock. One aggregate row reaches the driver.
    """
    latest = t.cafe_orders.agg(F.max("created_at").alias("now")).first()["now"]
    return latest if latest is not None else dt.datetime(1970, 1, 1)
