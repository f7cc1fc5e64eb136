"""Reports over parsed telemetry points.

All of them are single aggregations with partial (map-side) steps. Picking
"the first received copy" or "the latest position" uses ``min``/``max`` over a
struct whose leading field is the ordering key, which Spark aggregates
partially like any other ``min`` - a vehicle that sends a large share of the
feed never gathers into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.telemetry import with_parsed_lines
from quayside.functions.timeparts import utc_day, utc_hour_start

EARTH_RADIUS_KM = 6371.0


def dedup_points(points: DataFrame) -> DataFrame:
    """One row per (vehicle_id, ts): the copy received first, ties broken by the
    smallest (latitude, longitude, speed)."""
    first = F.min(F.struct("received_ts", "latitude", "longitude", "speed"))
    return (points.groupBy("vehicle_id", "ts").agg(first.alias("_k"))
            .select("vehicle_id", "ts", "_k.latitude", "_k.longitude", "_k.speed",
                    "_k.received_ts"))


def latest_positions(deduped: DataFrame) -> DataFrame:
    """Per vehicle the point with the greatest event time, and its point count."""
    latest = F.max(F.struct("ts", "latitude", "longitude", "speed"))
    return (deduped.groupBy("vehicle_id")
            .agg(latest.alias("_k"), F.count(F.lit(1)).alias("points"))
            .select("vehicle_id", "_k.ts", "_k.latitude", "_k.longitude", "_k.speed", "points"))


def hourly_speed(deduped: DataFrame) -> DataFrame:
    """Per vehicle and UTC hour of event time: points, mean, max and min speed."""
    return (deduped.groupBy("vehicle_id", utc_hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("points"), F.avg("speed").alias("avg_speed"),
                 F.max("speed").alias("max_speed"), F.min("speed").alias("min_speed")))


def speed_quantiles(deduped: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per vehicle: exact point count and approximate speed quartiles and 95th
    percentile, each within ``1/accuracy`` of the count in rank."""
    q = F.percentile_approx("speed", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (deduped.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("points"), q.alias("_q"))
            .select("vehicle_id", "points", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
                    F.col("_q")[3].alias("p95")))


def quality_report(lines: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per UTC day of receipt: lines, good, dead letters, re-sent good lines and
    good lines received more than ``late_after_s`` after their event time."""
    parsed = with_parsed_lines(lines)
    good = F.col("_t.good")
    delay = F.unix_micros("received_ts") - F.unix_micros("_t.ts")
    point = F.when(good, F.struct(F.col("_t.vehicle_id"), F.col("_t.ts")))
    out = parsed.groupBy(utc_day(F.col("received_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(good).alias("good"),
        F.count_distinct(point).alias("_distinct"),
        F.count_if(good & (delay > late_after_s * 1000000)).alias("late"))
    return out.select("day", "lines", "good",
                      (F.col("lines") - F.col("good")).alias("dead_letters"),
                      (F.col("good") - F.col("_distinct")).alias("repeats"), "late")


def dead_letter_reasons(lines: DataFrame) -> DataFrame:
    """Per UTC day of receipt and rejection reason: how many lines failed the
    declared schema, to see which kind of damage dominates the feed."""
    parsed = with_parsed_lines(lines)
    return (parsed.where(~F.col("_t.good"))
            .groupBy(utc_day(F.col("received_ts")).alias("day"),
                     F.col("_t.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def _distance_km(one: Column, other: Column) -> Column:
    """Great-circle distance between two points with ``latitude`` and ``longitude``."""
    lat_1, lat_2 = F.radians(one["latitude"]), F.radians(other["latitude"])
    across = F.radians(other["longitude"]) - F.radians(one["longitude"])
    half = (F.pow(F.sin((lat_2 - lat_1) / 2), F.lit(2))
            + F.cos(lat_1) * F.cos(lat_2) * F.pow(F.sin(across / 2), F.lit(2)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def daily_distance(deduped: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: points, distance driven and the longest gap in seconds.

    A leg leads to a point from the vehicle's point before it, however old, and belongs
    to the later point's day. Legs within a day are measured day by day; the one over
    midnight joins a day's first point to the last point of the vehicle's day before.
    """
    point = F.struct("ts", "latitude", "longitude")
    days = deduped.select("vehicle_id", utc_day(F.col("ts")).alias("day"), point.alias("point"))
    before = F.lag("point").over(Window.partitionBy("vehicle_id", "day").orderBy("point.ts"))

    def gap(one: Column, other: Column) -> Column:
        return F.unix_seconds(other["ts"]) - F.unix_seconds(one["ts"])

    inner = days.withColumn("before", before).groupBy("vehicle_id", "day").agg(
        F.count(F.lit(1)).alias("points"), F.sum(_distance_km(F.col("before"), F.col("point"))).alias("km"),
        F.max(gap(F.col("before"), F.col("point"))).alias("gap"), F.min("point").alias("first"), F.max("point").alias("last"))
    carried = F.lag("last").over(Window.partitionBy("vehicle_id").orderBy("day"))
    both = inner.withColumn("carried", carried)
    over_night = _distance_km(F.col("carried"), F.col("first"))
    return both.select(
        "vehicle_id", "day", "points",
        (F.coalesce("km", F.lit(0.0)) + F.coalesce(over_night, F.lit(0.0))).alias("distance_km"),
        F.greatest("gap", gap(F.col("carried"), F.col("first"))).alias("longest_gap_s"))
