"""Keep the hourly speed table up to date with each day's received telemetry.

A run takes the points received on one day. Most belong to that day's hours, some arrive
late and belong to older ones, and re-sent copies of known points change nothing. Only
hours that gained points are calculated again. Below the table's root lie

* ``points``: the points that each run added, by date, to recognise copies later;
* ``runs``: the log, one row per run and changed hour;
* ``speeds``: the changed hours as each run left them. An hour counts as its last run
  wrote it.

Every output of a run is written once, so a run that stopped can be repeated, and
repeating a finished one changes nothing. Runs go in the order of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.timeparts import utc_day, utc_hour_start
from quayside.operators.telemetry import dedup_points, hourly_speed
from quayside.streaming.sinks import COMMIT_MARKER, read_committed, write_once

POINTS = "vehicle_id string, ts timestamp, speed double, batch_id long, date date"
RUNS = "run_day date, hour_start timestamp, new_points long, total_points long, batch_id long"
SPEEDS = ("vehicle_id string, hour_start timestamp, points long, avg_speed double, "
          "max_speed double, min_speed double, batch_id long")


def refresh_day(spark: SparkSession, received: DataFrame, root: str, day: date) -> None:
    """Take in ``received``, the points received on ``day``."""
    run = (day - date(1970, 1, 1)).days
    points = received.withColumn("date", utc_day(F.col("ts")))
    # One row per date with received points; the folders of other dates are not read.
    on_these_dates = F.col("date").isin([row["date"] for row in points.select("date").distinct().collect()])

    def add_points(path: str) -> None:
        first = dedup_points(received).select("vehicle_id", "ts", "speed", utc_day(F.col("ts")).alias("date"))
        known = read_committed(spark, f"{root}/points", POINTS, before_batch=run).where(on_these_dates)
        new = first.join(known, ["vehicle_id", "ts"], "left_anti").hint("rebalance", F.col("date"))
        new.write.options(**COMMIT_MARKER).partitionBy("date").parquet(path)

    write_once(spark, f"{root}/points", run, add_points)
    known = read_committed(spark, f"{root}/points", POINTS, before_batch=run + 1).where(on_these_dates)

    def log_hours(path: str) -> None:
        hours = known.groupBy(utc_hour_start(F.col("ts")).alias("hour_start")).agg(
            F.count_if(F.col("batch_id") == run).alias("new_points"), F.count(F.lit(1)).alias("total_points"))
        hours.where("new_points > 0").select(F.lit(day).alias("run_day"), "*").write.options(**COMMIT_MARKER).parquet(path)

    changed = spark.read.schema(RUNS).parquet(write_once(spark, f"{root}/runs", run, log_hours))
    write_once(spark, f"{root}/speeds", run, lambda path: hourly_speed(known).join(
        changed, "hour_start", "left_semi").write.options(**COMMIT_MARKER).parquet(path))


def refresh_received_days(spark: SparkSession, received: DataFrame, root: str) -> None:
    """One run for each ``received_day`` of the points, in order. The points are best
    stored by that column, so that each run reads its own day only."""
    for row in received.select("received_day").distinct().orderBy("received_day").collect():
        refresh_day(spark, received.where(F.col("received_day") == row[0]).drop("received_day"), root, row[0])


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The log: new and total points of each hour that a run changed."""
    return read_committed(spark, f"{root}/runs", RUNS).drop("batch_id")


def read_speeds(spark: SparkSession, root: str) -> DataFrame:
    """The hourly speed table as of the last run."""
    # A changed hour is written with all of its vehicles, so each one's last row is right.
    measures = F.struct("points", "avg_speed", "max_speed", "min_speed")
    return (read_committed(spark, f"{root}/speeds", SPEEDS).groupBy("vehicle_id", "hour_start")
            .agg(F.max_by(measures, "batch_id").alias("last")).select("vehicle_id", "hour_start", "last.*"))


def _on_dates_of(points: DataFrame, others: DataFrame) -> DataFrame:
    """The points on dates that occur in ``others``; other dates' folders are not read."""
    # One row per date with received points: a few, or thousands after years of silence.
    dates = [row["date"] for row in others.select("date").distinct().collect()]
    return points.where(F.col("date").isin(dates))
