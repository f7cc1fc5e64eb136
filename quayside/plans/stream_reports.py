"""Jobs over the playback stream table ``stream_records`` and the archive log
``deliveries``.

Batch reports read the table directly; the per-minute series read it as a
stream and keep running partials under a checkpoint, so they continue across
restarts. The SQL constants state the same results over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.payloads import EVENT_TYPES, decode_records, encode_playback
from quayside.operators import stream_metrics as m
from quayside.session import scratch, use_utc
from quayside.sources.tables import read_table, stream_table
from quayside.streaming import monitor
from quayside.streaming.event_time import run_event_time_metrics

REPLAY_AS_OF = "2024-03-15T12:00:00Z"
RETENTION_HOURS = 24
SHARDS = 4
READ_LIMIT_PER_SHARD_SECOND = 5
SHARD_CAPACITY = 1000


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "stream_records")


def decoded_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Every stream record with its payload decoded into typed columns."""
    return decode_records(_records(spark, folder))


def playback_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Valid decoded events of the eight known types, encoded again as keyed
    UTF-8 JSON payloads."""
    decoded = decode_records(_records(spark, folder))
    known = decoded.where(F.col("valid") & F.col("event_type").isin(*EVENT_TYPES))
    return encode_playback(known)


def processing_log(spark: SparkSession, folder: str) -> DataFrame:
    return m.record_latency(_records(spark, folder))


def throttling_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents in which a shard of the premieres' stream exceeds its read allowance."""
    use_utc(spark)
    return m.throttling_incidents(read_table(spark, folder, "live_records"), READ_LIMIT_PER_SHARD_SECOND)


THROTTLING_INCIDENTS_SQL = f"""
WITH k AS (SELECT shard_id, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s, partition_key AS k,
                  count(*) AS n FROM live_records GROUP BY 1, 2, 3),
s AS (SELECT shard_id, s, CAST(sum(n) AS BIGINT) AS n FROM k GROUP BY 1, 2
      HAVING sum(n) > {READ_LIMIT_PER_SHARD_SECOND}),
r AS (SELECT *, s - row_number() OVER (PARTITION BY shard_id ORDER BY s) AS run FROM s),
b AS (SELECT shard_id, run, k, sum(k.n) AS n FROM r JOIN k USING (shard_id, s) GROUP BY 1, 2, 3),
t AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY shard_id, run ORDER BY n DESC, k) = 1)
SELECT shard_id, make_timestamptz(min(s) * 1000000) AS started, count(*) AS seconds,
       CAST(sum(r.n) AS BIGINT) AS requests,
       CAST(sum(r.n) - {READ_LIMIT_PER_SHARD_SECOND} * count(*) AS BIGINT) AS excess, max(r.n) AS peak,
       any_value(t.k) AS busiest_key, any_value(t.n) / sum(r.n) AS busiest_share
FROM r JOIN t USING (shard_id, run) GROUP BY shard_id, run
"""


def key_routes(spark: SparkSession, folder: str) -> DataFrame:
    return m.route_by_key(_records(spark, folder), SHARDS)


def retained_records(spark: SparkSession, folder: str) -> DataFrame:
    return m.replay_retained(_records(spark, folder), REPLAY_AS_OF, RETENTION_HOURS)


def shard_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return m.stream_throughput(_records(spark, folder), SHARD_CAPACITY)


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    return m.hot_key_report(_records(spark, folder), 10)


def latency_percentiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return m.latency_percentiles_from_records(_records(spark, folder))


def viewers_per_content_day(spark: SparkSession, folder: str) -> DataFrame:
    return m.distinct_viewers(decode_records(_records(spark, folder)))


def error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return m.playback_error_breakdown(decode_records(_records(spark, folder)))


def late_arrivals_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return m.late_arrivals(decode_records(_records(spark, folder)))


def key_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return m.per_key_order_audit(decode_records(_records(spark, folder)))


def throttled_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return m.throttled_reads(_records(spark, folder), READ_LIMIT_PER_SHARD_SECOND)


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, "stream_records")


def incoming_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.incoming_records(spark, _stream(spark, folder),
                                    scratch(spark, "incoming_records"))


def incoming_bytes_stream(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.incoming_bytes(spark, _stream(spark, folder),
                                  scratch(spark, "incoming_bytes"))


def consumer_lag_stream(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.max_consumer_lag(spark, _stream(spark, folder),
                                    scratch(spark, "consumer_lag"))


def processed_by_type_stream(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.events_processed_by_type(spark, _stream(spark, folder),
                                            scratch(spark, "processed_by_type"))


def running_total_stream(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.running_total(spark, _stream(spark, folder), scratch(spark, "running_total"))


def totals_every_ten_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's running total as reported every 10 seconds."""
    return monitor.timed_totals(spark, _stream(spark, folder), scratch(spark, "timed_totals"))


RUNNING_TOTAL_REPORTS_SQL = """
WITH c AS (SELECT CAST(ceil(epoch_us(processed_ts) / 10000000) AS BIGINT) * 10 AS r, count(*) AS n
           FROM stream_records WHERE processed_ts IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(range(min(r), max(r) + 1, 10)) AS r FROM c)
SELECT make_timestamptz(r * 1000000) AS reported_at,
       CAST(sum(coalesce(n, 0)) OVER (ORDER BY r) AS BIGINT) AS total_records, coalesce(n, 0) AS new_records
FROM g LEFT JOIN c USING (r)
"""


def _both_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records of the regular and the premieres' stream."""
    columns = ["partition_key", "shard_id", "seq", "arrival_ts", "data"]
    live = read_table(spark, folder, "live_records").select(*columns)
    return decode_records(_records(spark, folder).select(*columns).unionByName(live))


def viewer_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Playback quality per day and video over both streams."""
    return m.viewer_experience(_both_streams(spark, folder))


def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's viewing sessions over both streams."""
    return m.viewing_sessions(_both_streams(spark, folder))


def stream_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.stream_dashboard(spark, _stream(spark, folder),
                                    scratch(spark, "stream_dashboard"),
                                    READ_LIMIT_PER_SHARD_SECOND)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests. PLAYBACK_DECODED is the strict
# payload decoding: json_valid rejects anything after the object, json_type
# keeps JSON's types.

_ISO_UTC = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"
_STRING_FIELDS = ("event_id", "user_id", "session_id", "content_id", "event_type",
                  "device_type", "quality", "previous_quality", "error_code")
_INT_FIELDS = ("position_seconds", "seek_to_seconds", "buffer_duration_ms")

_CHECKS = " AND ".join(
    [f"coalesce(json_type(t, '$.{f}') IN ('VARCHAR', 'NULL'), true)" for f in _STRING_FIELDS]
    + [f"coalesce(json_type(t, '$.{f}') = 'NULL' OR (json_type(t, '$.{f}') IN "
       f"('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(t, '$.{f}') AS INTEGER) IS NOT NULL),"
       f" true)" for f in _INT_FIELDS]
    + [f"coalesce(json_type(t, '$.timestamp') = 'NULL' OR (json_type(t, '$.timestamp') = "
       f"'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.timestamp'), '{_ISO_UTC}')"
       f" AND TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL),"
       f" true)"])

PLAYBACK_DECODED = f"""
SELECT partition_key, shard_id, seq, arrival_ts, processed_ts, data, valid,
  CASE WHEN valid THEN json_extract_string(t, '$.event_id') END AS event_id,
  CASE WHEN valid THEN json_extract_string(t, '$.user_id') END AS user_id,
  CASE WHEN valid THEN json_extract_string(t, '$.session_id') END AS session_id,
  CASE WHEN valid THEN json_extract_string(t, '$.content_id') END AS content_id,
  CASE WHEN valid THEN json_extract_string(t, '$.event_type') END AS raw_event_type,
  CASE WHEN valid THEN TRY_CAST(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ) END
    AS event_ts,
  CASE WHEN valid THEN json_extract_string(t, '$.device_type') END AS device_type,
  CASE WHEN valid THEN json_extract_string(t, '$.quality') END AS quality,
  CASE WHEN valid THEN TRY_CAST(json_extract(t, '$.position_seconds') AS INTEGER) END
    AS position_seconds,
  CASE WHEN valid THEN TRY_CAST(json_extract(t, '$.seek_to_seconds') AS INTEGER) END
    AS seek_to_seconds,
  CASE WHEN valid THEN TRY_CAST(json_extract(t, '$.buffer_duration_ms') AS INTEGER) END
    AS buffer_duration_ms,
  CASE WHEN valid THEN json_extract_string(t, '$.previous_quality') END AS previous_quality,
  CASE WHEN valid THEN json_extract_string(t, '$.error_code') END AS error_code
FROM (SELECT *, coalesce(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
                              THEN {_CHECKS} END, false) AS valid
      FROM (SELECT *, decode(data) AS t FROM stream_records))
"""

DECODED_PLAYBACK_SQL = f"""
SELECT partition_key, shard_id, seq, arrival_ts, valid, event_id, user_id, session_id,
       content_id, coalesce(raw_event_type, 'unknown') AS event_type, event_ts, device_type,
       quality, position_seconds, seek_to_seconds, buffer_duration_ms, previous_quality,
       error_code
FROM ({PLAYBACK_DECODED})
"""

PROCESSING_LOG_SQL = f"""
SELECT shard_id, seq, right(shard_id, 4) AS shard,
       coalesce(raw_event_type, '?') AS event_type, coalesce(user_id, '?') AS user_id,
       CAST(trunc((epoch_us(processed_ts) - epoch_us(arrival_ts)) / 1000) AS BIGINT)
         AS latency_ms
FROM ({PLAYBACK_DECODED}) WHERE processed_ts IS NOT NULL
"""

KEY_ROUTES_SQL = """
SELECT partition_key,
       CAST(('0x' || substr(md5(partition_key), 1, 8))::BIGINT * 4 // 4294967296 AS INTEGER)
         AS shard,
       count(*) AS records
FROM stream_records GROUP BY partition_key
"""

RETAINED_RECORDS_SQL = """
SELECT * FROM stream_records
WHERE arrival_ts > TIMESTAMPTZ '2024-03-14 12:00:00+00'
  AND arrival_ts <= TIMESTAMPTZ '2024-03-15 12:00:00+00'
"""

SHARD_THROUGHPUT_SQL = """
WITH s AS (SELECT shard_id, floor(epoch_us(arrival_ts) / 1000000) AS sec, count(*) AS n
           FROM stream_records GROUP BY 1, 2),
     t AS (SELECT shard_id, count(*) AS records, min(arrival_ts) AS first_arrival,
                  max(arrival_ts) AS last_arrival FROM stream_records GROUP BY 1)
SELECT t.shard_id, t.records, first_arrival, last_arrival,
       (epoch_us(last_arrival) - epoch_us(first_arrival)) / 1e6 AS elapsed_s,
       CASE WHEN last_arrival > first_arrival
            THEN records / ((epoch_us(last_arrival) - epoch_us(first_arrival)) / 1e6) END
         AS rate,
       max(n) AS peak_per_second, max(n) / 1000.0 AS peak_ratio
FROM t JOIN s USING (shard_id)
GROUP BY t.shard_id, t.records, first_arrival, last_arrival
"""

HOT_KEYS_SQL = """
WITH k AS (SELECT partition_key, min(shard_id) AS shard_id, count(*) AS records
           FROM stream_records GROUP BY 1),
     s AS (SELECT shard_id, count(*) AS n FROM stream_records GROUP BY 1),
     t AS (SELECT count(*) AS n FROM stream_records)
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INTEGER) AS rank,
       partition_key, k.shard_id, records, records / s.n AS shard_share,
       records / t.n AS stream_share
FROM k JOIN s USING (shard_id), t
ORDER BY records DESC, partition_key LIMIT 10
"""

ERROR_BREAKDOWN_SQL = f"""
SELECT CAST(event_ts AS DATE) AS day, content_id, device_type, error_code,
       count(DISTINCT event_id) AS errors
FROM ({PLAYBACK_DECODED}) WHERE valid AND raw_event_type = 'error'
GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > 600000000) AS late,
       max(CAST(trunc((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT))
         AS max_delay_s
FROM ({PLAYBACK_DECODED}) WHERE valid AND event_ts IS NOT NULL
GROUP BY 1
"""

KEY_ORDER_AUDIT_SQL = f"""
WITH d AS (SELECT partition_key, shard_id, seq, event_ts,
                  lag(event_ts) OVER (PARTITION BY partition_key ORDER BY seq, shard_id) AS prev
           FROM ({PLAYBACK_DECODED}) WHERE valid AND event_ts IS NOT NULL)
SELECT partition_key, count(DISTINCT shard_id) AS shards, count(*) AS records,
       count(*) FILTER (WHERE event_ts < prev) AS inversions
FROM d GROUP BY 1
"""

THROTTLED_SQL = """
WITH s AS (SELECT shard_id, floor(epoch_us(arrival_ts) / 1000000) AS sec, count(*) AS n
           FROM stream_records GROUP BY 1, 2)
SELECT to_timestamp(floor(sec / 60) * 60) AS window_start,
       to_timestamp(floor(sec / 60) * 60 + 60) AS window_end,
       CAST(sum(greatest(n - 5, 0)) AS BIGINT) AS throttled
FROM s GROUP BY 1, 2
"""

INCOMING_RECORDS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, arrival_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS records
FROM stream_records GROUP BY 1, 2
"""

INCOMING_BYTES_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, arrival_ts) + INTERVAL 1 MINUTE AS window_end,
       CAST(sum(octet_length(data)) AS BIGINT) AS bytes
FROM stream_records GROUP BY 1, 2
"""

CONSUMER_LAG_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, processed_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, processed_ts) + INTERVAL 1 MINUTE AS window_end,
       max(CAST(trunc((epoch_us(processed_ts) - epoch_us(arrival_ts)) / 1000) AS BIGINT))
         AS max_lag_ms
FROM stream_records WHERE processed_ts IS NOT NULL GROUP BY 1, 2
"""

PROCESSED_BY_TYPE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, processed_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, processed_ts) + INTERVAL 1 MINUTE AS window_end,
       coalesce(raw_event_type, 'unknown') AS event_type, count(*) AS events_processed
FROM ({PLAYBACK_DECODED}) WHERE processed_ts IS NOT NULL GROUP BY 1, 2, 3
"""

RUNNING_TOTAL_SQL = "SELECT count(*) AS total_records FROM stream_records"

STREAM_DASHBOARD_SQL = """
WITH a AS (SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) AS window_start,
                  count(*) AS records, CAST(sum(octet_length(data)) AS BIGINT) AS bytes
           FROM stream_records GROUP BY 1),
     l AS (SELECT time_bucket(INTERVAL 1 MINUTE, processed_ts) AS window_start,
                  max(CAST(trunc((epoch_us(processed_ts) - epoch_us(arrival_ts)) / 1000)
                      AS BIGINT)) AS max_lag_ms
           FROM stream_records WHERE processed_ts IS NOT NULL GROUP BY 1),
     s AS (SELECT shard_id, floor(epoch_us(arrival_ts) / 1000000) AS sec, count(*) AS n
           FROM stream_records GROUP BY 1, 2),
     t AS (SELECT to_timestamp(floor(sec / 60) * 60) AS window_start,
                  CAST(sum(greatest(n - 5, 0)) AS BIGINT) AS throttled FROM s GROUP BY 1)
SELECT coalesce(a.window_start, l.window_start) AS window_start, records, bytes,
       max_lag_ms, throttled
FROM a FULL JOIN l ON a.window_start = l.window_start
LEFT JOIN t ON t.window_start = a.window_start
"""


def event_time_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute event-time counts by type under a 10-minute watermark; every
    record is archived, late ones included."""
    return run_event_time_metrics(spark, _stream(spark, folder), scratch(spark, "event_time"))

_BOTH_STREAMS = """(SELECT partition_key, shard_id, seq, arrival_ts, NULL AS processed_ts, data FROM stream_records
  UNION ALL SELECT partition_key, shard_id, seq, arrival_ts, NULL, data FROM live_records)"""

VIEWER_EXPERIENCE_SQL = f"""
WITH u AS (SELECT *, try(decode(data)) AS t FROM {_BOTH_STREAMS}),
d AS ({PLAYBACK_DECODED.replace("(SELECT *, decode(data) AS t FROM stream_records)", "u")}),
e AS (SELECT *, list_position(['480p', '720p', '1080p', '4K'], quality) AS q,
             list_position(['480p', '720p', '1080p', '4K'], previous_quality) AS p
      FROM d WHERE valid AND event_id IS NOT NULL AND event_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, shard_id, seq) = 1)
SELECT CAST(event_ts AS DATE) AS day, content_id, count(DISTINCT user_id) AS viewers,
       count(*) FILTER (WHERE raw_event_type = 'play') AS plays,
       count(*) FILTER (WHERE raw_event_type = 'complete') AS completions,
       count(*) FILTER (WHERE raw_event_type = 'error') AS errors,
       count(*) FILTER (WHERE raw_event_type = 'buffer') AS stalls,
       CAST(coalesce(sum(buffer_duration_ms) FILTER (WHERE raw_event_type = 'buffer'), 0) AS BIGINT) AS stall_ms,
       count(*) FILTER (WHERE raw_event_type = 'quality_change' AND q > 0 AND p > 0 AND q < p) AS quality_drops,
       count(*) FILTER (WHERE raw_event_type = 'buffer')
         / nullif(count(*) FILTER (WHERE raw_event_type = 'play'), 0) AS stalls_per_play
FROM e GROUP BY 1, 2
"""

VIEWING_SESSIONS_SQL = f"""
WITH u AS (SELECT *, try(decode(data)) AS t FROM {_BOTH_STREAMS}),
d AS ({PLAYBACK_DECODED.replace("(SELECT *, decode(data) AS t FROM stream_records)", "u")}),
e AS (SELECT * FROM d
      WHERE valid AND event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, shard_id, seq) = 1),
o AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                         > INTERVAL 30 MINUTE, true) AS opens FROM e),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_ts) AS number FROM o)
SELECT user_id, min(event_ts) AS started, max(event_ts) AS ended, count(*) AS events,
       count(DISTINCT content_id) AS videos, count(*) FILTER (WHERE raw_event_type = 'buffer') AS stalls,
       count(*) FILTER (WHERE raw_event_type = 'error') AS errors,
       coalesce(max(event_ts) FILTER (WHERE raw_event_type = 'error') = max(event_ts), false) AS ended_on_error
FROM n GROUP BY user_id, number
"""
