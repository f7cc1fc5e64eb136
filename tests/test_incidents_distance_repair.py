import datetime as dt
import math

import pytest

from compare import assert_matches_sql, rows_of
from quayside.operators.delivery import delivery_audit
from quayside.operators.stream_metrics import throttling_incidents
from quayside.operators.telemetry import daily_distance
from quayside.plans import delivery_jobs, stream_reports, telemetry_jobs
from quayside.session import scratch
from quayside.sources.tables import read_table
from quayside.streaming import archive, repair

CASES = [
    (stream_reports.throttling_incidents, stream_reports.THROTTLING_INCIDENTS_SQL),
    (telemetry_jobs.fleet_daily_distance, telemetry_jobs.FLEET_DISTANCE_SQL),
    (delivery_jobs.repaired_gaps, delivery_jobs.REPAIRED_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_folder, job, sql):
    assert_matches_sql(job(spark, odd_folder), odd_folder, sql)


@pytest.mark.parametrize("bucket_s", [1, 2, 7, 3600])
def test_incidents_cross_bucket_borders(spark, bucket_s):
    start = dt.datetime(2024, 3, 1, 23, 59, 55)
    counts = {0: 3, 1: 3, 2: 1, 3: 4, 4: 3, 5: 3, 6: 5, 7: 3, 8: 3, 9: 0, 10: 3, 12: 2, 13: 9}
    rows = [("s", start + dt.timedelta(seconds=s), "b" if i % 2 else "a") for s, n in counts.items() for i in range(n)]
    table = spark.createDataFrame(rows, "shard_id string, arrival_ts timestamp, partition_key string")
    found = sorted(rows_of(throttling_incidents(table, 2, bucket_s)))
    offsets = [((r[1] - start).seconds, *r[2:7]) for r in found]
    assert offsets == [(0, 2, 6, 2, 3, "a"), (3, 6, 21, 9, 5, "a"), (10, 1, 3, 1, 3, "a"), (13, 1, 9, 7, 9, "a")]


def test_distance_over_midnight_and_missing_days(spark):
    rows = [("v", "2024-03-01 23:00:00", 0.0, 0.0), ("v", "2024-03-01 23:30:00", 0.0, 1.0),
            ("v", "2024-03-04 00:30:00", 0.0, 3.0), ("w", "2024-03-04 00:00:00", 90.0, 0.0)]
    points = spark.createDataFrame(rows, "vehicle_id string, t string, latitude double, longitude double")
    found = rows_of(daily_distance(points.selectExpr("*", "cast(t AS timestamp) AS ts")).orderBy("vehicle_id", "day"))
    degree = math.pi * 6371 / 180
    assert [r[3] for r in found] == pytest.approx([degree, 2 * degree, 0])
    assert [(r[0], r[2], r[4]) for r in found] == [("v", 2, 1800), ("v", 1, 49 * 3600), ("w", 1, None)]


def test_a_second_repair_delivers_nothing(spark, odd_folder):
    root = scratch(spark, "repair_twice")
    records, deliveries = (read_table(spark, odd_folder, t) for t in ("stream_records", "deliveries"))
    first = repair.repair_archive(spark, records, deliveries, root)
    audit = delivery_audit(records, deliveries).first()
    assert first.count() == audit["missing"] > 0
    assert archive.read_archive(spark, f"{root}/archive").count() == audit["missing"]
    assert repair.repair_archive(spark, records, deliveries, root).isEmpty()
    log = repair.repaired_deliveries(spark, root)
    assert delivery_audit(records, deliveries.unionByName(log)).first()["missing"] == 0
    assert repair.unidentified_records(spark, root).where("records > 0").count() == 2


def test_a_stopped_repair_is_finished_with_the_same_records(spark, odd_folder, monkeypatch):
    root = scratch(spark, "repair_stopped")
    records, deliveries = (read_table(spark, odd_folder, t) for t in ("stream_records", "deliveries"))

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(archive, "archive_batch", stop)
        repair.repair_archive(spark, records.where("seq % 2 = 0"), deliveries, root)
    first = repair.repair_archive(spark, records, deliveries, root)
    second = repair.repair_archive(spark, records, deliveries, root)
    assert first.where("seq % 2 = 1").isEmpty() and first.join(second, "event_id").isEmpty()
    assert archive.read_archive(spark, f"{root}/archive").count() == delivery_audit(records, deliveries).first()["missing"]
