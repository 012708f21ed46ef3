"""Who holds a name when: renames applied in order, each allowed only if no other product has the name.

A rejected rename changes nothing, so the verdict on one request depends on earlier verdicts. As with order
admission, rounds bound what is not decided yet. A name is held from a rename until the product's next one:

* certainly, by accepted renames until the next one that is accepted or undecided;
* possibly, by accepted and undecided renames until the next accepted one.

A rename is rejected if another product certainly holds the name, and accepted if none possibly does. The
earliest undecided request is always decided. Holdings are counted with running sums over their starts and
ends, never by comparing requests with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ordered import DEFAULT_BUCKETS, bucket_column, prefix_sum, previous_value

HELD = ("certain", "possible")


def _intervals(renames: DataFrame, bucket: Column) -> DataFrame:
    """Adds when each holding ends: ``certain_until`` and ``possible_until``, null if it doesn't."""
    accepted = F.when(F.col("state") == "A", 1).otherwise(0)
    epochs = prefix_sum(renames.withColumn("_accepted", accepted).withColumn("_bucket", bucket),
                        ["holder"], ["since"], {"epoch": "_accepted"}, inclusive=True).checkpoint(eager=True)
    ends = epochs.where("state = 'A'").select(
        "holder", (F.col("epoch") - 1).alias("epoch"), F.col("since").alias("possible_until"))
    return previous_value(
        epochs.withColumn("_back", -F.col("since")).withColumn("_bucket", -bucket),
        "holder", ["_back"], "since", "certain_until").join(ends, ["holder", "epoch"], "left")


def _round(renames: DataFrame, bucket: Column) -> DataFrame:
    """Decides the undecided renames that the others leave no doubt about."""
    held = _intervals(renames, bucket).checkpoint(eager=True)
    certain = F.when(F.col("state") == "A", 1).otherwise(0)

    def events(rows: DataFrame, at: str, later: bool, certain: Column, possible: int) -> DataFrame:
        return rows.where(F.col(at).isNotNull()).select(
            "holder", "title", F.col(at).alias("since"), F.lit(later).alias("later"),
            certain.alias("certain"), F.lit(possible).alias("possible"))

    # At one place, a request sees what was held before it: its own row sorts first.
    changes = (
        events(held.where("state = 'U'"), "since", False, F.lit(0), 0)
        .unionByName(events(held, "since", True, certain, 1))
        .unionByName(events(held, "certain_until", True, -certain, 0))
        .unionByName(events(held, "possible_until", True, F.lit(0), -1))
        .withColumn("_bucket", bucket).checkpoint(eager=True))

    def counts(keys: list[str], name: str) -> DataFrame:
        return prefix_sum(changes, keys, ["since", "later"], {f"{name}_{h}": h for h in HELD}).where(
            "not later").select("since", *[f"{name}_{h}" for h in HELD])

    return counts(["title"], "all").join(counts(["title", "holder"], "own"), "since").select(
        "since", F.when(F.col("all_certain") > F.col("own_certain"), "R")
        .when(F.col("all_possible") == F.col("own_possible"), "A").otherwise("U").alias("_state"))


def judge_renames(names: DataFrame, requests: DataFrame) -> DataFrame:
    """``seq, name_taken`` for requests ``seq, holder, title``, given the stored names ``holder, title``."""
    stored = names.select("holder", "title", F.lit(-1).cast("bigint").alias("since"), F.lit("A").alias("state"))
    asked = requests.select("holder", "title", F.col("seq").alias("since"), F.lit("U").alias("state"))
    # Only products that a request names, or whose name one asks for, matter.
    relevant = stored.join(asked.select("holder").distinct(), "holder", "left_semi").unionByName(
        stored.join(asked.select("holder").distinct(), "holder", "left_anti").join(
            asked.select("title").distinct(), "title", "left_semi"))
    state = relevant.unionByName(asked).checkpoint(eager=True)
    bucket = bucket_column(state, "since", DEFAULT_BUCKETS)
    while not state.where("state = 'U'").isEmpty():
        decided = _round(state.where("state != 'R'"), bucket)
        state = state.join(decided, "since", "left").select(
            "holder", "title", "since", F.coalesce("_state", "state").alias("state")).checkpoint(eager=True)
    return state.where("since >= 0").select(F.col("since").alias("seq"), (F.col("state") == "R").alias("name_taken"))
