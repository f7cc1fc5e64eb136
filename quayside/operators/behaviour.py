"""How customers come back and how far web users get: retention and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, and revenue.

    Rows that repeat as a whole count once, rows without a customer or a date not at all.
    Orders become one row per customer and month before anything else, so a customer
    with very many orders weighs no more than their months.
    """
    kept = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").distinct()
    active = kept.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("cohort_month", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def funnel(events: DataFrame, steps: Sequence[str], names: Sequence[str], days: int = 7) -> DataFrame:
    """Per calendar day: distinct users who reach each step from a first step on that day.

    A user reaches a step if events of all steps up to it follow one another, equal times
    included, and its own is at most ``days`` x 24 hours after the first. Taking the
    earliest next event each time reaches as far as any choice. A user's events are
    searched in periods of ``days``, each with the one after it, so a user with a large
    share of all events is spread over many tasks.
    """
    kept = events.where(F.col("event_type").isin(*steps) & F.col("user_id").isNotNull()
                        & F.col("event_timestamp").isNotNull()).select("user_id", "event_type", "event_timestamp").distinct()
    period = F.floor(F.unix_date(F.to_date("event_timestamp")) / days)
    # First steps only count in their own period.
    periods = F.when(F.col("event_type") == steps[0], F.array(period)).otherwise(F.array(period, period - 1))
    rows = kept.withColumn("period", F.explode(periods))
    onwards = Window.partitionBy("user_id", "period").orderBy(F.col("event_timestamp").desc())
    following: list[str] = []
    for k in range(len(steps) - 1, 0, -1):
        # The next event of step k, with what follows it.
        event = F.struct("event_timestamp", *following)
        rows = rows.withColumn(f"step{k}", F.min(F.when(F.col("event_type") == steps[k], event)).over(onwards))
        following = [f"step{k}"]
    reached, path = [], ""
    for k, name in enumerate(names):
        path += f".step{k}" if k else ""
        time = F.col(f"{path}.event_timestamp".lstrip(".")) if k else F.col("event_timestamp")
        reached.append(F.coalesce(time <= F.col("event_timestamp") + F.expr(f"INTERVAL '{days}' DAY"),
                                  F.lit(False)).alias(name))
    users = rows.where(F.col("event_type") == steps[0]).select(
        F.to_date("event_timestamp").alias("day"), "user_id", *reached).groupBy("day", "user_id").agg(
        *[F.max(name).alias(name) for name in names])
    return users.groupBy("day").agg(*[F.count_if(name).alias(name) for name in names])
