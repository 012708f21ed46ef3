"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Deletes the shuffle files of a query as soon as it has ended.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folder of every table that ``written`` made.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; it must be reachable by every executor."""
    context = spark.sparkContext
    path = context.getConf().get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    return path.rstrip("/")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Later steps then start from files that outlive a lost executor, and need no shuffle files of this one.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``written`` returned, when nothing will read them again."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
