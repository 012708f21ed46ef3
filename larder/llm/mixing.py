"""Mixing sources to target weights, with a cap on how often a document may repeat.

Every source has a weight and a number of words. Targets share out all words by weight; a source
stops at ``max_epochs`` times its own words, and what it cannot take is shared again among
the others by weight, until no target is above its cap. A source then gives whole repetitions of
all its documents, plus one more of as many documents, in a seeded order, as the rest
of its target needs. The last of these is taken in part, so each source meets its target.

The seeded order is never sorted as a whole: documents fall into ``BUCKETS`` ranges of their hash,
sums per range show in which range the rest ends, and only that range is ordered.

* A null text has no words; a null source is a source of its own and comes last.
* Documents that are equal in doc_id and size are interchangeable; each is counted.
* Sources without words get a target of 0. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import free_name, word_count
from larder.llm.storage import written

BUCKETS = 4096
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``weight`` per source: the given weights in turn, sources by code point, null last.

    The window has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, place % len(weights)))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to rows of ``source, source_size, weight``.

    Sources stop in the order of cap per weight. Running sums over that order give, for each
    number of stopped sources, the level that the others reach; the first level that the next
    source can hold is the answer.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (
        sources.withColumn("cap", cap).withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open")))
    chosen = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(
        everything)["level"]
    return levels.withColumn("target", F.least(F.col("cap"), chosen * F.col("weight"))).select(
        *sources.columns, "target")


def mixing_plan(documents: DataFrame, seed: int = 17, max_epochs: float = MAX_EPOCHS,
                weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How much of each document the mix takes.

    Columns: doc_id, source, size, source_size, target, repeats (whole repetitions of the
    document), part (words of one further repetition), taken (words in all).
    """
    sized = written(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("bucket", F.pmod("place", F.lit(BUCKETS))), "mixing-sizes")
    ranges = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = written(
        water_fill(cyclic_weights(ranges.groupBy("source").agg(
            F.sum("bucket_size").alias("source_size")), weights), max_epochs), "mixing-targets")

    rounds = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = F.round(F.col("target")).cast("bigint") - F.col("rounds") * F.col("source_size")
    earlier = (Window.partitionBy("source").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (
        _join_source(ranges, sources).withColumn("rounds", rounds).withColumn("rest", rest)
        .withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .withColumn("edge", (F.col("before") < F.col("rest"))
                    & (F.col("before") + F.col("bucket_size") > F.col("rest"))))
    rows = _join_source(sized, placed.drop("bucket_size", "weight"), "bucket")
    inner = (Window.partitionBy("source").orderBy("place", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    split = rows.where("edge").withColumn(
        "before", F.col("before") + F.coalesce(F.sum("size").over(inner), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return rows.where("not edge").unionByName(split).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("rounds") + F.when((extra == F.col("size")) & (F.col("size") > 0), 1).otherwise(0))
        .alias("repeats"),
        F.when(extra < F.col("size"), extra).otherwise(0).cast("bigint").alias("part"),
        (F.col("rounds") * F.col("size") + extra).cast("bigint").alias("taken"))


def _join_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """A join on source, in which null equals null, and on further columns."""
    renamed = right.withColumnsRenamed({k: f"{k}_r" for k in ("source", *keys)})
    match: Column = left["source"].eqNullSafe(renamed["source_r"])
    for k in keys:
        match = match & (left[k] == renamed[f"{k}_r"])
    return left.join(renamed, match).drop("source_r", *[f"{k}_r" for k in keys])


def mixed_documents(documents: DataFrame, seed: int = 17, max_epochs: float = MAX_EPOCHS,
                    weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each document as many times as it is taken, numbered from 1.

    All columns of ``documents`` stay; the number is in ``repetition``. A document that is taken
    in part is repeated once more if at least half of it is due, and never cut. Documents are
    told apart by doc_id, source and size, in which null equals null; rows that are equal in all three
    get the most repetitions of any of them.
    """
    keys = ["doc_id", "source", "size"]
    plan = mixing_plan(documents, seed, max_epochs, weights).groupBy(keys).agg(
        F.max(F.col("repeats") + F.when(2 * F.col("part") >= F.greatest("size", F.lit(1)), 1)
              .otherwise(0)).alias("times"))
    number = free_name(documents.columns, "repetition")
    times = free_name(documents.columns, "times")
    own = {k: free_name(documents.columns, f"mix_{k}") for k in keys}
    plan = plan.where("times > 0").withColumnsRenamed({**own, "times": times})
    return documents.join(
        plan, documents["doc_id"].eqNullSafe(plan[own["doc_id"]])
        & documents["source"].eqNullSafe(plan[own["source"]])
        & (word_count(documents["text"]) == plan[own["size"]])).select(
        *[documents[c] for c in documents.columns],
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times))).alias(number))
