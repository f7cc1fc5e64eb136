import datetime as dt

import pytest

from compare import assert_matches_sql, rows_of
from quayside.operators import lake
from quayside.plans import lake_jobs, stream_reports, warehouse_load
from quayside.session import scratch
from quayside.sources.tables import read_table
from quayside.streaming import catch_up, monitor

UTC = dt.timezone.utc
CASES = [
    (warehouse_load.customers_merge, warehouse_load.CUSTOMERS_MERGE_SQL),
    (warehouse_load.event_field_errors, warehouse_load.EVENT_FIELD_ERRORS_SQL),
    (warehouse_load.customer_profile_table, warehouse_load.CUSTOMER_PROFILES_SQL),
    (lake_jobs.recover_lake, lake_jobs.RECOVERY_SQL),
    (stream_reports.totals_every_ten_seconds, stream_reports.RUNNING_TOTAL_REPORTS_SQL),
    (stream_reports.viewer_experience, stream_reports.VIEWER_EXPERIENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_folder, job, sql):
    assert_matches_sql(job(spark, odd_folder), odd_folder, sql)
LINES = {"in/a": ["id,name", "1,old", "2,", "2,both", "3,three", "x,bad", "9,toolong"],
         "in/b": ["id,name", "1,new", ",none", "4,four\r"], "in/c": ["id,name", "5,five", "x", "x", "x"]}


def test_kept_and_restored_objects_are_those_of_the_incident(spark, odd_folder):
    versions = read_table(spark, odd_folder, "lake_objects")
    plan = lake.recovery_plan(versions, lake_jobs.RESTORE_BEFORE).where("action != 'isolate'").select("object_key", "version_id")
    restored = lake.restore_as_of(versions, lake_jobs.RESTORE_BEFORE).select("object_key", "version_id")
    assert sorted(rows_of(plan)) == sorted(rows_of(restored))


@pytest.mark.parametrize("stopped_hours_ago", [3, 24, 60])
def test_each_unread_record_is_caught_up_once(spark, stopped_hours_ago):
    now = dt.datetime(2024, 3, 5, 12, 30, tzinfo=UTC)
    root = scratch(spark, "catch_up_test")
    rows = [("k", b"x", now - dt.timedelta(minutes=30 * i), f"s{i % 2}", i) for i in range(-2, 200)]
    records = spark.createDataFrame(rows, catch_up.RECORD_SCHEMA)
    records.where("seq >= 0").write.parquet(f"{root}/in")
    stream = spark.readStream.schema(catch_up.RECORD_SCHEMA).parquet(f"{root}/in")
    catch_up.archive_records(stream, f"{root}/archive", f"{root}/checkpoint")
    position = now - dt.timedelta(hours=stopped_hours_ago)
    for _ in range(2):
        expired = catch_up.catch_up(spark, records.where("seq < 48"), f"{root}/archive", position, now, f"{root}/sink")
    assert expired == (stopped_hours_ago > 24)
    found = catch_up.read_caught_up(spark, f"{root}/sink")
    assert sorted(r["seq"] for r in found.collect()) == list(range(2 * stopped_hours_ago))
    report = {r["shard_id"]: r for r in catch_up.catch_up_report(found).collect()}
    assert sum(r["expired_records"] for r in report.values()) == max(0, 2 * stopped_hours_ago - 48)
    assert report["s1"]["resumed_at"].replace(tzinfo=UTC) == now - dt.timedelta(minutes=30 * min(47, 2 * stopped_hours_ago - 1))


def test_totals_go_on_through_days_without_records(spark):
    root = scratch(spark, "totals_test")
    for part in (["2024-03-01 23:59:40", "2024-03-01 23:59:41"], ["2024-03-01 23:59:50", "2024-03-03 00:00:00.1", None]):
        spark.createDataFrame([(t,) for t in part], "t string").selectExpr("cast(t AS timestamp) AS processed_ts") \
            .write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema("processed_ts timestamp").parquet(f"{root}/in")
        totals = [tuple(r)[1:] for r in monitor.timed_totals(spark, stream, root).orderBy("reported_at").collect()]
    assert totals[:3] == [(1, 1), (3, 2), (3, 0)] and totals[-2:] == [(3, 0), (4, 1)]
    assert len(totals) == 3 + 8640 + 1
