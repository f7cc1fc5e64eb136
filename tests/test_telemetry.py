import json
import math

import pytest

from compare import assert_matches_sql, duck, rows_of
from quayside.functions.telemetry import good_points, with_parsed_lines
from quayside.plans import telemetry_jobs as j
from quayside.session import scratch
from quayside.sources.tables import read_table, stream_table
from quayside.streaming import telemetry
from quayside.streaming.sinks import committed_attempts

CASES = [
    (j.telemetry_to_parquet, j.TELEMETRY_POINTS_SQL),
    (j.telemetry_dedup, j.TELEMETRY_DEDUP_SQL),
    (j.telemetry_latest, j.TELEMETRY_LATEST_SQL),
    (j.telemetry_hourly, j.TELEMETRY_HOURLY_SQL),
    (j.telemetry_quality, j.TELEMETRY_QUALITY_SQL),
    (j.telemetry_scan, j.TELEMETRY_SCAN_SQL),
    (j.recovered_telemetry, j.RECOVERED_TELEMETRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_telemetry_matches_sql(spark, odd_folder, job, sql):
    assert_matches_sql(job(spark, odd_folder), odd_folder, sql)


def test_dead_letters_plus_good_equal_all_lines(spark, odd_folder):
    dead = j.telemetry_dead_letters(spark, odd_folder)
    assert dead.where("reason IS NULL").count() == 0
    assert_matches_sql(dead.select("line", "received_ts"), odd_folder,
                       j.TELEMETRY_DEAD_LETTERS_SQL)


def test_encoded_lines_decode_to_rounded_points(spark, small_folder):
    lines = rows_of(j.telemetry_json_lines(spark, small_folder))
    _, points = duck(small_folder, j.TELEMETRY_POINTS_SQL)
    assert len(lines) == len(points)
    decoded = sorted((o["vehicle_id"], o["timestamp"], o["latitude"], o["longitude"], o["speed"])
                     for o in (json.loads(r[0]) for r in lines))
    expected = sorted((v, ts.strftime("%Y-%m-%d %H:%M:%S"), round(la, 6), round(lo, 6),
                       round(sp, 2))
                      for v, ts, la, lo, sp, _ in points)
    assert all(a[:2] == b[:2] and all(math.isclose(x, y, abs_tol=1.5e-6)
                                      for x, y in zip(a[2:], b[2:]))
               for a, b in zip(decoded, expected))


def test_quantiles_within_rank_error(spark, odd_folder):
    got = {r["vehicle_id"]: r for r in j.telemetry_quantiles(spark, odd_folder).collect()}
    _, rows = duck(odd_folder, f"SELECT vehicle_id, list(speed) FROM ({j.TELEMETRY_DEDUP_SQL}) "
                               "GROUP BY 1")
    assert len(rows) == len(got)
    for vehicle, speeds in rows:
        speeds = sorted(speeds)
        row = got[vehicle]
        assert row["points"] == len(speeds)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * len(speeds))
            ranks = [i + 1 for i, v in enumerate(speeds) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(speeds) + 1e-9


def test_line_rules(spark):
    # Lines made up for the test.
    ok = '{"vehicle_id": "TRUCK-001", "timestamp": "2024-03-01 00:00:00", "latitude": 6.1, ' \
         '"longitude": -0.2, "speed": 12}'
    cases = [ok, "", ok[:30], "[1]", ok.replace('"speed": 12', '"speed": "12 km/h"'),
             ok.replace('"speed": 12', '"speed": null'),
             ok.replace('"vehicle_id": "TRUCK-001", ', ''),
             ok.replace("2024-03-01 00:00:00", "2024-03-01T00:00:00Z"),
             ok.replace('"latitude"', '"lat"').replace('"longitude"', '"long"'),
             ok + " x", ok[:-1] + ', "extra": 1}']
    df = spark.createDataFrame([(c, i) for i, c in enumerate(cases)], "line string, n int") \
        .selectExpr("line", "n", "current_timestamp() AS received_ts")
    strict = {r["n"]: r["_t"] for r in with_parsed_lines(df).collect()}
    revised = {r["n"]: r["_t"] for r in with_parsed_lines(df, revised=True).collect()}
    assert [strict[i]["good"] for i in range(len(cases))] == \
        [True] + [False] * 8 + [False, True]
    assert all(strict[i]["reason"] for i in range(1, 10))
    assert revised[7]["good"] and revised[8]["good"] and not revised[4]["good"]
    assert revised[8]["latitude"] == 6.1 and revised[8]["longitude"] == -0.2


def test_rejection_reasons_add_up_to_dead_letters(spark, odd_folder):
    reasons = j.telemetry_rejection_reasons(spark, odd_folder)
    assert reasons.where("reason IS NULL").count() == 0
    per_day = {r["day"]: r["n"] for r in
               reasons.groupBy("day").agg({"lines": "sum"}).withColumnRenamed("sum(lines)", "n")
               .collect()}
    quality = {r["day"]: r["dead_letters"] for r in j.telemetry_quality(spark, odd_folder)
               .where("dead_letters > 0").collect()}
    assert per_day == quality


def test_backlog_is_taken_in_bounded_batches(spark, small_folder):
    root = scratch(spark, "backlog")
    lines = read_table(spark, small_folder, "telemetry_lines")
    lines.repartition(3).write.parquet(f"{root}/telemetry_lines.parquet")
    telemetry.convert_to_parquet(stream_table(spark, root, "telemetry_lines", batch_bytes=1), f"{root}/points", f"{root}/checkpoint")
    assert len(committed_attempts(spark, f"{root}/points")) == 3
    points = telemetry.read_points(spark, f"{root}/points")
    assert sorted(rows_of(points), key=repr) == sorted(rows_of(good_points(lines)), key=repr)
