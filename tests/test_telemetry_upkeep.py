from datetime import date

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck, rows_of, same_rows
from quayside.functions.telemetry import good_points
from quayside.plans import telemetry_jobs as j
from quayside.session import scratch, table_name
from quayside.sources.tables import read_table
from quayside.streaming import compaction, hourly_table
from quayside.streaming.telemetry import with_hour_partitions


@pytest.fixture
def delivered(spark, small_folder):
    """A catalog table of the points, with up to three files in each hour."""
    points = with_hour_partitions(good_points(read_table(spark, small_folder, "telemetry_lines")))
    root, name = scratch(spark, "delivered"), table_name("delivered")
    points.repartition(3).write.partitionBy("date", "hour").parquet(root)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (date, hour) LOCATION '{root}'")
    spark.catalog.recoverPartitions(name)
    return name


def _rows(spark, table):
    return sorted(rows_of(spark.table(table)), key=repr)


def test_merging_keeps_all_rows_and_ends(spark, delivered):
    rows = _rows(spark, delivered)
    report = compaction.merge_small_files(spark, delivered, scratch(spark, "merged")).collect()
    assert any(r["files_before"] > 1 for r in report) and all(r["files_after"] == 1 for r in report)
    assert _rows(spark, delivered) == rows and sum(r["points"] for r in report) == len(rows)
    files = set(spark.table(delivered).inputFiles())
    again = compaction.merge_small_files(spark, delivered, scratch(spark, "merged")).collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in again)
    assert set(spark.table(delivered).inputFiles()) == files


def test_large_hours_get_several_files(spark):
    root, name = scratch(spark, "large"), table_name("large")
    rows = spark.range(60000).selectExpr("uuid() AS vehicle_id", "DATE'2024-03-01' AS date", "CAST(id % 2 AS int) AS hour")
    rows.repartition(20).write.partitionBy("date", "hour").parquet(root)
    spark.sql(f"CREATE TABLE {name} (vehicle_id string, date date, hour int) USING parquet "
              f"PARTITIONED BY (date, hour) LOCATION '{root}'")
    spark.catalog.recoverPartitions(name)
    before, limit = _rows(spark, name), 300_000
    report = compaction.merge_small_files(spark, name, scratch(spark, "merged"), limit).collect()
    sizes = [r[0] for r in spark.table(name).select("_metadata.file_size", "_metadata.file_path").distinct().collect()]
    assert _rows(spark, name) == before
    assert all(1 < r["files_after"] < r["files_before"] for r in report)
    assert len(sizes) == sum(r["files_after"] for r in report) and max(sizes) <= limit


def test_a_stopped_merge_can_be_repeated(spark, delivered, monkeypatch):
    rows, use_folder, calls = _rows(spark, delivered), compaction.use_folder, []

    def stop_at_the_fourth(*args):
        calls.append(args)
        if len(calls) == 4:
            raise RuntimeError("stopped on purpose")
        use_folder(*args)

    monkeypatch.setattr(compaction, "use_folder", stop_at_the_fourth)
    with pytest.raises(RuntimeError):
        compaction.merge_small_files(spark, delivered, scratch(spark, "merged"))
    spark.catalog.refreshTable(delivered)
    assert _rows(spark, delivered) == rows
    compaction.merge_small_files(spark, delivered, scratch(spark, "merged"))
    assert _rows(spark, delivered) == rows


def test_hourly_runs_match_sql(spark, small_folder):
    assert_matches_sql(j.hourly_refresh_log(spark, small_folder), small_folder, j.HOURLY_REFRESH_SQL)


def test_hourly_table_follows_late_and_repeated_points(spark, odd_folder):
    received = good_points(read_table(spark, odd_folder, "telemetry_lines")).where(
        "received_ts < TIMESTAMP'2024-03-06 00:00:00'").withColumn("received_day", F.to_date("received_ts")).persist()
    root = scratch(spark, "hourly")
    hourly_table.refresh_received_days(spark, received, root)
    expected = duck(odd_folder, j.TELEMETRY_HOURLY_SQL.replace(
        "FROM telemetry_lines", "FROM telemetry_lines WHERE received_ts < TIMESTAMPTZ '2024-03-06 00:00:00+00'"))[1]
    assert same_rows(rows_of(hourly_table.read_speeds(spark, root)), expected)
    runs = rows_of(hourly_table.read_runs(spark, root))
    hourly_table.refresh_day(spark, received.where("received_day = DATE'2024-03-02'"), root, date(2024, 3, 2))
    assert same_rows(rows_of(hourly_table.read_runs(spark, root)), runs)
    assert same_rows(rows_of(hourly_table.read_speeds(spark, root)), expected)
    received.unpersist()
