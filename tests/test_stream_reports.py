import math

import pytest

from compare import assert_matches_sql, duck, rows_of
from quayside.functions.payloads import decode_records
from quayside.plans import stream_reports as s

CASES = [
    (s.decoded_playback, s.DECODED_PLAYBACK_SQL),
    (s.processing_log, s.PROCESSING_LOG_SQL),
    (s.key_routes, s.KEY_ROUTES_SQL),
    (s.retained_records, s.RETAINED_RECORDS_SQL),
    (s.shard_throughput, s.SHARD_THROUGHPUT_SQL),
    (s.hot_keys, s.HOT_KEYS_SQL),
    (s.error_breakdown, s.ERROR_BREAKDOWN_SQL),
    (s.late_arrivals_per_hour, s.LATE_ARRIVALS_SQL),
    (s.key_order_audit, s.KEY_ORDER_AUDIT_SQL),
    (s.throttled_per_minute, s.THROTTLED_SQL),
    (s.incoming_records_stream, s.INCOMING_RECORDS_SQL),
    (s.incoming_bytes_stream, s.INCOMING_BYTES_SQL),
    (s.consumer_lag_stream, s.CONSUMER_LAG_SQL),
    (s.processed_by_type_stream, s.PROCESSED_BY_TYPE_SQL),
    (s.running_total_stream, s.RUNNING_TOTAL_SQL),
    (s.stream_dashboard, s.STREAM_DASHBOARD_SQL),
    (s.viewing_sessions, s.VIEWING_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_report_matches_sql(spark, odd_folder, job, sql):
    assert_matches_sql(job(spark, odd_folder), odd_folder, sql)


def test_encoded_payloads_decode_back(spark, small_folder):
    payloads = s.playback_payloads(spark, small_folder)
    again = decode_records(payloads.selectExpr(
        "partition_key", "data", "'s' AS shard_id", "0L AS seq",
        "current_timestamp() AS arrival_ts"))
    assert again.where("NOT valid").count() == 0
    original = s.decoded_playback(spark, small_folder).where("valid").where(
        "event_type IN ('play','pause','resume','seek','buffer','quality_change','error',"
        "'complete')")
    cols = ["event_id", "user_id", "session_id", "content_id", "event_type", "event_ts",
            "device_type", "quality", "position_seconds", "seek_to_seconds",
            "buffer_duration_ms", "previous_quality", "error_code"]

    def only_typed(df):
        # Type-specific fields survive only where the type carries them.
        return df.selectExpr(
            *cols[:8],
            "CASE WHEN event_type IN ('play','resume','seek') THEN position_seconds END",
            "CASE WHEN event_type = 'seek' THEN seek_to_seconds END",
            "CASE WHEN event_type = 'buffer' THEN buffer_duration_ms END",
            "CASE WHEN event_type = 'quality_change' THEN previous_quality END",
            "CASE WHEN event_type = 'error' THEN error_code END")

    assert sorted(map(tuple, only_typed(original).collect()), key=repr) == \
        sorted(map(tuple, only_typed(again).collect()), key=repr)


def _exact_rank_value(values, q):
    values = sorted(values)
    return values, math.ceil(q * len(values))


def test_latency_percentiles_within_rank_error(spark, odd_folder):
    got = {(r["shard"], r["hour_start"]): r for r in
           s.latency_percentiles_by_hour(spark, odd_folder).collect()}
    _, rows = duck(odd_folder, """
        SELECT right(shard_id, 4), time_bucket(INTERVAL 1 HOUR, processed_ts),
               list(CAST(trunc((epoch_us(processed_ts) - epoch_us(arrival_ts)) / 1000) AS BIGINT))
        FROM stream_records WHERE processed_ts IS NOT NULL GROUP BY 1, 2""")
    assert len(rows) == len(got)
    for shard, hour, lats in rows:
        row = got[(shard, hour.replace(tzinfo=None))]
        assert row["records"] == len(lats)
        for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            ordered, target = _exact_rank_value(lats, q)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(lats) + 1e-9


def test_viewers_within_five_percent(spark, mid_folder):
    got = {(r[0], r[1]): r for r in rows_of(s.viewers_per_content_day(spark, mid_folder))}
    _, rows = duck(mid_folder, f"""
        SELECT content_id, CAST(event_ts AS DATE), count(*), count(DISTINCT user_id)
        FROM ({s.PLAYBACK_DECODED})
        WHERE valid AND content_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY 1, 2""")
    assert len(rows) == len(got)
    for content, day, events, users in rows:
        row = got[(content, day)]
        assert row[2] == events and abs(row[3] - users) <= 0.05 * users


def test_dirty_payloads_are_invalid(spark):
    # Payloads made up for the test: one good, then the kinds of damage a
    # producer can cause.
    good = ('{"event_id": "e1", "user_id": "u1", "event_type": "play", '
            '"timestamp": "2024-03-01T00:00:00Z", "position_seconds": 5}')
    cases = [good, good + " junk", good[:-10], "", "[1]",
             good.replace('"position_seconds": 5', '"position_seconds": "5"'),
             good.replace('"user_id": "u1"', '"user_id": 7'),
             good.replace('"event_type": "play"', '"event_type": null'),
             good.replace('"timestamp": "2024-03-01T00:00:00Z"', '"timestamp": "yesterday"'),
             good[:-1] + ', "extra": {"a": [1, 2]}}', "  " + good + "\n"]
    df = spark.createDataFrame([(c.encode(), i) for i, c in enumerate(cases)],
                               "data binary, seq long").selectExpr(
        "'k' AS partition_key", "data", "'shard' AS shard_id", "seq",
        "current_timestamp() AS arrival_ts")
    got = {r["seq"]: r for r in decode_records(df).collect()}
    valid = [got[i]["valid"] for i in range(len(cases))]
    assert valid == [True, False, False, False, False, False, False, True, False, True, True]
    assert got[7]["event_type"] == "unknown" and got[1]["event_type"] == "unknown"
    assert got[0]["position_seconds"] == 5
