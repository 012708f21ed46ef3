"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import discard, written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in the edges ``u, v``; components bear their least node.

    Each round ties a node's larger neighbours to its least one, then its smaller neighbours and
    itself to the least of them. Long chains shrink by half a round, and a node with very many
    neighbours only takes part in sums and joins that Spark can split.
    """
    edges = written(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        upward = written(both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "edges")
        discard(edges)
        least = upward.groupBy("u").agg(F.min("v").alias("low"))
        tied = upward.join(least, "u").where("v != low").select(
            F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(least.select("u", F.col("low").alias("v")).unionByName(tied).distinct(),
                        "edges")
        discard(upward)
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
