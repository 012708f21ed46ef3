"""Spark session helpers.

Library operators never create sessions; these helpers are for command-line runs and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for large clusters: let adaptive execution size shuffle partitions from runtime
# statistics (aim near 256 MB per task), split skewed join partitions, and read Parquet in
# splits that fit comfortably in executor memory. Start with many shuffle partitions and let
# adaptive execution coalesce them.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "larder", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write intermediate tables there, never to a machine-local folder.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir() or context.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder, or ``fallback`` when the session names none."""
    context = spark.sparkContext
    configured = context.getCheckpointDir() or context.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = fallback
    context.setCheckpointDir(configured)
    return shared_dir(spark)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    return path
