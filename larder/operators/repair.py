"""Repair of a snapshot that breaks the schema's guarantees.

Tables are settled parents first, so that a row whose parent was removed goes as well. Each table takes
one scan, a join per reference, and one window where values must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.audit import FOREIGN_KEYS, NULLABLE, UNIQUE, row_violations
from larder.sources.tables import KEY_COLUMNS

REMOVED, CLEARED = "removed", "cleared"


def judge_rows(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with ``_rules`` they break and ``_action``: 'removed', 'cleared' or null.

    ``parents`` holds the repaired parent tables. A missing parent removes a row, except where the
    reference may be null: then only the reference is to be cleared.
    """
    judged = rows.dropDuplicates().withColumn(
        "_rules", F.transform(row_violations(table), lambda v: v["rule"]))
    fatal, cleared = F.size("_rules") > 0, F.lit(False)
    orphaned = F.lit(False)
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        known = parents[parent].select(F.col(KEY_COLUMNS[parent]).alias(column),
                                       F.lit(True).alias(f"_known_{column}"))
        judged = judged.join(known, column, "left")
        missing = F.col(column).isNotNull() & F.col(f"_known_{column}").isNull()
        orphaned = orphaned | missing
        if (table, column) in NULLABLE:
            cleared = cleared | missing
        else:
            fatal = fatal | missing
    judged = judged.select(
        *rows.columns,
        F.array_sort(F.array_distinct(F.when(
            orphaned, F.array_append("_rules", F.lit("foreign_key"))).otherwise(F.col("_rules"))))
        .alias("_rules"),
        F.when(fatal, REMOVED).when(cleared, CLEARED).alias("_action"))
    return _judge_unique(judged, table) if table in UNIQUE else judged


def _judge_unique(judged: DataFrame, table: str) -> DataFrame:
    """Removes all but the lowest key of the rows left that share a value; cleared rows share none."""
    key, columns = KEY_COLUMNS[table], UNIQUE[table]
    shares = F.col("_action").isNull()
    for column in columns:
        shares = shares & F.col(column).isNotNull()
    # Rows that can't clash are told apart by their key, so that nulls make no large group.
    # They are spread anew, as one task would otherwise hold them sorted for the references as well.
    judged = judged.withColumn("_alone", F.when(~shares, F.col(key))).repartition(*columns, "_alone")
    clashes = shares & (F.col(key) > F.min(key).over(Window.partitionBy(*columns, "_alone")))
    return judged.withColumn("_clashes", clashes).select(
        *[c for c in judged.columns if not c.startswith("_")],
        F.when(F.col("_clashes"), F.array(F.lit("unique"))).otherwise(F.col("_rules")).alias("_rules"),
        F.when(F.col("_clashes"), REMOVED).otherwise(F.col("_action")).alias("_action"))


def kept_rows(judged: DataFrame, table: str) -> DataFrame:
    """The rows that stay, with references to missing parents cleared."""
    for child, column, _ in FOREIGN_KEYS:
        if child == table and (table, column) in NULLABLE:
            judged = judged.withColumn(
                column, F.when(~F.col("_action").eqNullSafe(CLEARED), F.col(column)))
    return judged.where(~F.col("_action").eqNullSafe(REMOVED)).drop("_rules", "_action")


def quarantined_rows(judged: DataFrame) -> DataFrame:
    """The removed rows, values unchanged, with the rules they break."""
    return judged.where(F.col("_action") == REMOVED).drop("_action").withColumnRenamed("_rules", "rules")


def repairs(judged: DataFrame, table: str) -> DataFrame:
    """One row per removed or changed row: ``table, key, action, rules``."""
    return judged.where(F.col("_action").isNotNull()).select(
        F.lit(table).alias("table"), F.col(KEY_COLUMNS[table]).cast("string").alias("key"),
        F.col("_action").alias("action"), F.col("_rules").alias("rules"))
