"""How likely customers are to order again soon, learned from what customers like them did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.sources.tables import Tables

PERIOD = dt.timedelta(days=28)
RECENT = dt.timedelta(days=180)
# Earlier periods to learn from: half a year, so that seasons and growth weigh little.
LESSONS = 6
# Customers of the wider group that each group is credited with, so that small groups say little.
PRIOR_CUSTOMERS = 20


def _size_class(value: Column) -> Column:
    """Classes that widen with the value: two for every doubling."""
    return F.floor(2 * F.log2(value + 1))


def _histories(t: Tables, until: dt.datetime) -> DataFrame:
    """Per customer and period start: recent orders, days since the last, and whether they ordered in the period.

    ``lesson`` 0 is the period to predict. Orders are read once and summed per customer for all periods.
    """
    at, values = F.col("created_at"), []
    for lesson in range(LESSONS + 1):
        start = until - lesson * PERIOD
        before, begin = at < ts_literal(start), ts_literal(start)
        values.append(F.struct(
            F.lit(lesson).alias("lesson"),
            F.count_if(before & (at >= ts_literal(start - RECENT))).alias("recent"),
            F.date_diff(begin, F.max(F.when(before, at))).alias("days"),
            F.max(~before & (at < ts_literal(start + PERIOD))).alias("ordered")))
    orders = t.cafe_orders.where((at < ts_literal(until)) & F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(F.array(*values).alias("periods")).select(
        "customer_id", F.inline("periods")).where("days is not null").select(
        "customer_id", "lesson", "ordered", _size_class(F.col("recent")).alias("often"),
        _size_class(F.col("days")).alias("lately"))


def predict_returning_customers(t: Tables, until: dt.datetime) -> DataFrame:
    """For customers with orders before ``until``, the probability of another within four weeks from then.

    It is the share of customers who ordered again in earlier periods, among those with about as many recent
    orders and about as long a break. Small groups lean on all customers with as many orders, and those on
    everyone. Groups are counted exactly, so equal orders always give equal probabilities.
    """
    known = _histories(t, until).join(t.patrons.select("customer_id").distinct(), "customer_id", "left_semi")
    groups = known.where("lesson > 0").groupBy("often", "lately").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ordered").alias("again"))
    wider = groups.groupBy("often").agg(F.sum("n").alias("n"), F.sum("again").alias("again"))
    everyone = wider.agg(F.sum("n").alias("_n"), F.sum("again").alias("_again")).select(
        F.coalesce(F.col("_again") / F.col("_n"), F.lit(0.5)).alias("share")).scalar()

    def leaning(share: Column) -> Column:
        return (F.coalesce("again", F.lit(0)) + PRIOR_CUSTOMERS * share) / (
            F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)

    wide = wider.select("often", leaning(everyone).alias("_wide"))
    return known.where("lesson = 0").join(wide, "often", "left").join(groups, ["often", "lately"], "left").select(
        "customer_id", leaning(F.coalesce("_wide", everyone)).cast("double").alias("probability"))
