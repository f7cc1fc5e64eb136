"""Jobs over the vehicle telemetry feed ``telemetry_lines``.

Conversion and dead-lettering read the feed as a stream; the reports read the
parsed points in batch. The SQL constants give the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.telemetry import POINT_COLUMNS, encode_points, good_points
from quayside.functions.timeparts import utc_day
from quayside.operators import telemetry as t
from quayside.session import scratch, use_utc
from quayside.sources.scans import scan_points
from quayside.sources.tables import read_table, stream_table
from quayside.streaming import hourly_table
from quayside.streaming import telemetry as st

SCAN_VEHICLE = "TRUCK-007"
SCAN_START = "2024-03-10T00:00:00Z"
SCAN_END = "2024-03-11T00:00:00Z"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "telemetry_lines")


def telemetry_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into hour-partitioned Parquet and read the table back."""
    use_utc(spark)
    root = scratch(spark, "telemetry_parquet")
    st.convert_to_parquet(stream_table(spark, folder, "telemetry_lines"),
                          f"{root}/points", f"{root}/checkpoint")
    return st.read_points(spark, f"{root}/points")


def telemetry_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into good points and dead letters; return the dead letters."""
    use_utc(spark)
    root = scratch(spark, "telemetry_dead_letters")
    st.write_dead_letter_batches(stream_table(spark, folder, "telemetry_lines"),
                                 f"{root}/points", f"{root}/dead", f"{root}/checkpoint")
    return st.read_dead_letters(spark, f"{root}/dead")


def recovered_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of the feed parsed again under the revised layout; the
    recovered points are returned and the rest stays in the store."""
    use_utc(spark)
    root = scratch(spark, "telemetry_reprocess")
    st.write_dead_letter_batches(stream_table(spark, folder, "telemetry_lines"),
                                 f"{root}/points", f"{root}/dead", f"{root}/checkpoint")
    recovered, _ = st.reprocess_dead_letters(spark, f"{root}/dead", f"{root}/points")
    return recovered


def telemetry_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return encode_points(good_points(_lines(spark, folder)))


def telemetry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the feed to Parquet, then read one vehicle's day touching only the
    asked columns and the date partitions in range."""
    use_utc(spark)
    root = scratch(spark, "telemetry_scan")
    st.convert_to_parquet(stream_table(spark, folder, "telemetry_lines"),
                          f"{root}/points", f"{root}/checkpoint")
    return scan_points(spark, f"{root}/points", ["vehicle_id", "ts", "speed"],
                       SCAN_VEHICLE, SCAN_START, SCAN_END)


def _deduped(spark: SparkSession, folder: str) -> DataFrame:
    return t.dedup_points(good_points(_lines(spark, folder)))


def telemetry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return _deduped(spark, folder).select(*POINT_COLUMNS)


def telemetry_latest(spark: SparkSession, folder: str) -> DataFrame:
    return t.latest_positions(_deduped(spark, folder))


def telemetry_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return t.hourly_speed(_deduped(spark, folder))


def hourly_refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the hourly speed table up to date day by day as the feed was received, and
    return which hours each day's run changed."""
    root = scratch(spark, "telemetry_hourly")
    points = good_points(_lines(spark, folder)).withColumn("received_day", utc_day(F.col("received_ts")))
    by_day = points.hint("rebalance", F.col("received_day")).write.partitionBy("received_day")
    by_day.parquet(f"{root}/received")
    received = spark.read.schema(points.schema).parquet(f"{root}/received")
    hourly_table.refresh_received_days(spark, received, f"{root}/hourly")
    return hourly_table.read_runs(spark, f"{root}/hourly")


def fleet_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance driven per vehicle and day."""
    return t.daily_distance(_deduped(spark, folder))


def telemetry_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return t.speed_quantiles(_deduped(spark, folder))


def telemetry_quality(spark: SparkSession, folder: str) -> DataFrame:
    return t.quality_report(_lines(spark, folder))


def telemetry_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-lettered telemetry lines per day of receipt and reason."""
    return t.dead_letter_reasons(_lines(spark, folder))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests: TELEMETRY_PARSED applies the
# declared schema.

_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"

TELEMETRY_PARSED = f"""
SELECT line, received_ts, good,
  CASE WHEN good THEN json_extract_string(line, '$.vehicle_id') END AS vehicle_id,
  CASE WHEN good THEN TRY_CAST(json_extract_string(line, '$.timestamp') || '+00' AS TIMESTAMPTZ)
  END AS ts,
  CASE WHEN good THEN CAST(json_extract(line, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN good THEN CAST(json_extract(line, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN good THEN CAST(json_extract(line, '$.speed') AS DOUBLE) END AS speed
FROM (SELECT *, coalesce(CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN
        json_type(line, '$.vehicle_id') = 'VARCHAR'
        AND json_type(line, '$.timestamp') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(line, '$.timestamp'), '{_TIME}')
        AND TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMP) IS NOT NULL
        AND json_type(line, '$.latitude') IN {_NUM}
        AND json_type(line, '$.longitude') IN {_NUM}
        AND json_type(line, '$.speed') IN {_NUM} END, false) AS good
      FROM telemetry_lines)
"""

TELEMETRY_POINTS_SQL = f"""
SELECT vehicle_id, ts, latitude, longitude, speed, received_ts
FROM ({TELEMETRY_PARSED}) WHERE good
"""

TELEMETRY_DEAD_LETTERS_SQL = f"""
SELECT line, received_ts FROM ({TELEMETRY_PARSED}) WHERE NOT good
"""

TELEMETRY_DEDUP_SQL = f"""
SELECT vehicle_id, ts, k.latitude, k.longitude, k.speed, k.received_ts
FROM (SELECT vehicle_id, ts,
             min({{'received_ts': received_ts, 'latitude': latitude, 'longitude': longitude,
                  'speed': speed}}) AS k
      FROM ({TELEMETRY_POINTS_SQL}) GROUP BY vehicle_id, ts)
"""

TELEMETRY_LATEST_SQL = f"""
SELECT vehicle_id, arg_max(ts, ts) AS ts, arg_max(latitude, ts) AS latitude,
       arg_max(longitude, ts) AS longitude, arg_max(speed, ts) AS speed, count(*) AS points
FROM ({TELEMETRY_DEDUP_SQL}) GROUP BY vehicle_id
"""

TELEMETRY_HOURLY_SQL = f"""
SELECT vehicle_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS points,
       avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed
FROM ({TELEMETRY_DEDUP_SQL}) GROUP BY 1, 2
"""

HOURLY_REFRESH_SQL = f"""
WITH points AS (SELECT CAST(min(received_ts) AS DATE) AS run_day, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start
                FROM ({TELEMETRY_POINTS_SQL}) GROUP BY vehicle_id, ts)
SELECT run_day, hour_start, count(*) AS new_points,
       CAST(sum(count(*)) OVER (PARTITION BY hour_start ORDER BY run_day) AS BIGINT) AS total_points
FROM points GROUP BY run_day, hour_start
"""

FLEET_DISTANCE_SQL = f"""
WITH legs AS (
  SELECT vehicle_id, ts, latitude, longitude, lag(ts) OVER w AS ts0,
         lag(latitude) OVER w AS latitude0, lag(longitude) OVER w AS longitude0
  FROM ({TELEMETRY_DEDUP_SQL}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts))
SELECT vehicle_id, CAST(ts AS DATE) AS day, count(*) AS points,
       coalesce(sum(CASE WHEN ts0 IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
         pow(sin(radians(latitude - latitude0) / 2), 2) + cos(radians(latitude)) * cos(radians(latitude0))
         * pow(sin(radians(longitude - longitude0) / 2), 2)))) END), 0) AS distance_km,
       max(CAST(epoch(ts) - epoch(ts0) AS BIGINT)) AS longest_gap_s
FROM legs GROUP BY 1, 2
"""

TELEMETRY_QUALITY_SQL = f"""
SELECT CAST(received_ts AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS dead_letters,
       count(*) FILTER (WHERE good) - count(DISTINCT CASE WHEN good THEN (vehicle_id, ts) END)
         AS repeats,
       count(*) FILTER (WHERE good AND epoch_us(received_ts) - epoch_us(ts) > 600000000) AS late
FROM ({TELEMETRY_PARSED}) GROUP BY 1
"""

TELEMETRY_SCAN_SQL = f"""
SELECT vehicle_id, ts, speed FROM ({TELEMETRY_POINTS_SQL})
WHERE vehicle_id = 'TRUCK-007' AND ts >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
  AND ts < TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""

_ISO_Z = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

RECOVERED_TELEMETRY_SQL = f"""
WITH d AS (SELECT line, received_ts,
                  json_valid(line) AND json_type(line) = 'OBJECT' AS obj
           FROM ({TELEMETRY_PARSED}) WHERE NOT good),
s AS (SELECT *,
        CASE WHEN obj THEN json_extract_string(line, '$.timestamp') END AS tt,
        CASE WHEN obj THEN (CASE WHEN coalesce(json_type(line, '$.latitude'), 'NULL') = 'NULL'
                                 THEN '$.lat' ELSE '$.latitude' END) END AS lat_path,
        CASE WHEN obj THEN (CASE WHEN coalesce(json_type(line, '$.longitude'), 'NULL') = 'NULL'
                                 THEN '$.long' ELSE '$.longitude' END) END AS lon_path
      FROM d),
v AS (SELECT *,
        CASE WHEN regexp_full_match(tt, '{_TIME}') THEN TRY_CAST(tt || '+00' AS TIMESTAMPTZ)
             WHEN regexp_full_match(tt, '{_ISO_Z}') THEN TRY_CAST(tt AS TIMESTAMPTZ) END AS t
      FROM s)
SELECT json_extract_string(line, '$.vehicle_id') AS vehicle_id, t AS ts,
       CAST(json_extract(line, lat_path) AS DOUBLE) AS latitude,
       CAST(json_extract(line, lon_path) AS DOUBLE) AS longitude,
       CAST(json_extract(line, '$.speed') AS DOUBLE) AS speed, received_ts
FROM v
WHERE obj AND json_type(line, '$.vehicle_id') = 'VARCHAR'
  AND json_type(line, '$.timestamp') = 'VARCHAR' AND t IS NOT NULL
  AND json_type(line, lat_path) IN {_NUM} AND json_type(line, lon_path) IN {_NUM}
  AND json_type(line, '$.speed') IN {_NUM}
"""
