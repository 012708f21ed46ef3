"""Idempotent daily upsert of orders into a curated table partitioned by creation month.

A day's increment touches the months of its own orders, and the months that hold earlier versions of
them. Only these partitions are read in full and rewritten; of the others, only the order keys are read.
The new contents are materialised with a reliable checkpoint first, so the files being replaced are
never read while they are overwritten. Re-running a day rewrites the same partitions with the same rows.

Orders without a creation time lie in a partition of their own, ``NO_MONTH``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.sources.tables import schema_of

PARTITION = "created_month"
NO_MONTH = "none"


def with_month(df: DataFrame) -> DataFrame:
    """``df`` with the partition that each order belongs to."""
    return df.withColumn(PARTITION, F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(NO_MONTH)))


def _months(df: DataFrame) -> list[str]:
    """The distinct months of ``df``: one short string for each partition at most."""
    return [row[0] for row in df.select(PARTITION).distinct().collect()]


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated table, its month as text."""
    return spark.read.schema(schema_of("cafe_orders").add(PARTITION, "string")).parquet(path)


def months_touched(current: DataFrame, increment: DataFrame) -> list[str]:
    """Months of the increment's orders, and those in which earlier versions of them lie."""
    earlier = current.select("order_id", PARTITION).join(increment.select("order_id"), "order_id", "left_semi")
    return sorted(_months(increment.select(PARTITION).unionByName(earlier.select(PARTITION))))


def rows_kept(current: DataFrame, increment: DataFrame, months: list[str]) -> DataFrame:
    """Rows of the given months that the increment does not replace; other months are not scanned."""
    return current.where(F.col(PARTITION).isin(months)).join(
        increment.select("order_id"), "order_id", "left_anti")


def create_curated(orders: DataFrame, path: str) -> None:
    """Writes ``orders`` as a new curated table partitioned by creation month."""
    with_month(orders).write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def merge_day(spark: SparkSession, orders: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Upserts the orders updated on ``day`` into the curated table at ``path``.

    Returns one row: day, inserted (increment orders created on the day), updated (created
    before it, replacing an earlier version of the key), increment_rows.
    """
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    increment = with_month(orders.where((F.col("updated_at") >= ts_literal(start))
                                         & (F.col("updated_at") < ts_literal(end))))
    increment = increment.checkpoint(eager=True)
    current = read_curated(spark, path)
    months = months_touched(current, increment)
    rewritten = rows_kept(current, increment, months).select(current.columns).unionByName(
        increment.select(current.columns)).checkpoint(eager=True)
    emptied = set(months) - set(_months(rewritten))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rewritten.write.mode("overwrite").partitionBy(PARTITION).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    # An overwrite replaces only partitions that it has rows for.
    for month in emptied:
        rewritten.drop(PARTITION).where("false").write.mode("overwrite").parquet(f"{path}/{PARTITION}={month}")
    created_today = F.col("created_at") >= ts_literal(start)
    return increment.agg(
        F.count_if(created_today).alias("inserted"),
        F.count_if(~created_today).alias("updated"),
        F.count(F.lit(1)).alias("increment_rows"),
    ).select(F.lit(day).alias("day"), "inserted", "updated", "increment_rows")
