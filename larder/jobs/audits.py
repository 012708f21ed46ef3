"""Runnable audit and reconciliation jobs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import tables
from larder.operators import audit, repair
from larder.session import new_output_dir
from larder.sources.tables import DOMAIN_TABLES, Tables


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return audit.check_constraints(tables(spark, root))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audit.stock_reconciliation(tables(spark, root))


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audit.order_total_reconciliation(tables(spark, root))


def reservation_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.reservation_audit(tables(spark, root))


def status_history_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.status_history_audit(tables(spark, root))


def repair_tables(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Writes the repaired snapshot to ``out/snapshot`` and removed rows to ``out/quarantine``.

    Returns the repairs. Each table is judged once; snapshot, quarantine and repairs read that result.
    """
    repaired, report = {}, []
    for name in DOMAIN_TABLES:
        judged_path, path = os.path.join(out, "judged", name), os.path.join(out, "snapshot", name)
        repair.judge_rows(t.get(name), name, repaired).write.parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        repair.kept_rows(judged, name).write.parquet(path)
        repair.quarantined_rows(judged).write.parquet(os.path.join(out, "quarantine", name))
        repaired[name] = spark.read.parquet(path)
        report.append(repair.repairs(judged, name))
    return reduce(DataFrame.unionByName, report)


def repair_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return repair_tables(spark, tables(spark, root), new_output_dir(spark, "repair-snapshot"))
