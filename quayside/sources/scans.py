"""Partition-pruned scans of layouts written by the streaming jobs (one
committed attempt per micro-batch).

Filters and the column list are applied before anything is read, so Spark
turns them into partition pruning (directory level), pushed-down Parquet
filters (row groups) and a narrowed read schema (columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.payloads import archived_payload
from quayside.streaming.sinks import ONE_LINE, read_committed

POINTS_EMPTY = ("vehicle_id string, ts timestamp, latitude double, longitude double, "
                "speed double, received_ts timestamp, batch_id long, date date, hour int")


def scan_points(spark: SparkSession, path: str, columns: Sequence[str], vehicle_id: str,
                start: str, end: str) -> DataFrame:
    """Telemetry points of one vehicle with ``start <= ts < end``, reading only
    ``columns`` and the ``date`` partitions the range touches."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    first_day = F.to_date(F.lit(start).cast("timestamp"))
    last_day = F.to_date(F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
    points = read_committed(spark, path, POINTS_EMPTY)
    return (points.where((F.col("date") >= first_day) & (F.col("date") <= last_day))
            .where((F.col("vehicle_id") == vehicle_id) & (F.col("ts") >= lo) & (F.col("ts") < hi))
            .select(*columns))


def scan_archive(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Archived payload lines whose arrival hour lies in ``[start, end)``, reading
    only the year/month/day/hour directories in range."""
    archive = read_committed(spark, path, "value string, batch_id long, year int, month int, "
                                          "day int, hour int", fmt="text", options=ONE_LINE)
    hour_start = F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                                  F.lit(0), F.lit(0), F.lit("UTC"))
    lo = F.date_trunc("hour", F.lit(start).cast("timestamp"))
    hi = F.lit(end).cast("timestamp")
    return (archive.where((hour_start >= lo) & (hour_start < hi))
            .select("year", "month", "day", "hour",
                    archived_payload(F.col("value")).alias("payload")))
