"""Typed snapshots: the ten domain tables read with their schemas, repeated rows collapsed,
missing JSON objects defaulted to ``{}``, and each table written as Parquet."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import DOMAIN_TABLES, Tables, read_table, with_json_defaults


def write_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Writes a typed snapshot of ``source`` under ``target``; returns per-table row counts.

    Identical rows collapse to one (a full-row distinct); rows sharing a key but differing
    in any column are all kept. Nothing else is dropped or changed.
    """
    read_counts, written_counts = [], []
    for name in DOMAIN_TABLES:
        raw = read_table(spark, source, name)
        cleaned = with_json_defaults(raw.dropDuplicates(), name)
        path = os.path.join(target, name)
        cleaned.write.mode("errorifexists").parquet(path)
        read_counts.append(raw.agg(F.count(F.lit(1)).alias("rows_read"))
                           .withColumn("table", F.lit(name)))
        written_counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
                              .withColumn("table", F.lit(name)))
    reads = reduce(DataFrame.unionByName, read_counts)
    writes = reduce(DataFrame.unionByName, written_counts)
    return reads.join(writes, "table").select(
        "table", "rows_read", "rows_written",
        (F.col("rows_read") - F.col("rows_written")).alias("duplicate_rows"))


def read_snapshot(spark: SparkSession, target: str) -> Tables:
    return Tables(**{name: spark.read.parquet(os.path.join(target, name))
                     for name in DOMAIN_TABLES})


def save_tables(t: Tables, target: str) -> None:
    """Writes every table of a bundle under ``target`` (a new folder)."""
    for name in DOMAIN_TABLES:
        t.get(name).write.mode("errorifexists").parquet(os.path.join(target, name))
