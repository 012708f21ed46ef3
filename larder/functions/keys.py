"""Key lists given to lookups, as DataFrames so they can be joined rather than collected."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_frame(spark: SparkSession, ids: DataFrame | Iterable[int], column: str) -> DataFrame:
    """One column ``column`` of keys, from a DataFrame (first column) or a Python list."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(column))
    rows = [(int(i),) for i in ids]
    return spark.createDataFrame(rows, f"{column} bigint")
