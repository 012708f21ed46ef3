"""Joins that leave the rows of a large table where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common if it holds more than one row in so many; there can't be more such keys than that.
COMMON_SHARE = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, often: str,
               how: str = "inner") -> DataFrame:
    """``rows`` joined with the ``facts`` of their ``key``; ``how="left"`` keeps rows without facts.

    ``facts`` has one row per key, and its column ``often`` says how many rows hold the key. Facts of
    common keys, at most ``COMMON_SHARE``, go to every task, so that their rows stay where they are. All
    other rows meet their facts by an ordinary join.
    """
    total = facts.agg(F.sum(often)).first()[0] or 0
    is_common = F.col(often) * COMMON_SHARE > F.lit(total)
    common = F.broadcast(facts.where(is_common))
    return rows.join(common, key).unionByName(
        rows.join(common.select(key), key, "left_anti").join(facts.where(~is_common), key, how))


def mark_rows(table: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
    """``table`` with a column ``name``: whether the number ``row`` of a row is among those ``chosen``.

    ``row`` comes from ``monotonically_increasing_id`` and was written since. Every task gets a bit per row,
    so that long rows need no shuffle.
    """
    bucket, place = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    bits = chosen.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return table.withColumn("bucket", bucket).join(F.broadcast(bits), "bucket", "left").select(
        *table.columns, marked.alias(name))
