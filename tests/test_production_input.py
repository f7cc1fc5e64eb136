"""Tables stored as directories, damaged payloads, empty inputs and repeated runs."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.payloads import archive_line, archived_payload, with_decoded
from quayside.plans import delivery_jobs, stream_reports, telemetry_jobs
from quayside.session import scratch
from quayside.streaming import archive


@pytest.fixture(scope="module")
def split_folder(spark, small_folder):
    """The stream tables, each as a directory of three files."""
    folder = scratch(spark, "split_tables")
    for name in ("stream_records", "telemetry_lines"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").repartition(3).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    stream_reports.incoming_records_stream, stream_reports.consumer_lag_stream,
    stream_reports.running_total_stream, delivery_jobs.archived_payloads,
    delivery_jobs.archive_scan, telemetry_jobs.telemetry_to_parquet,
    telemetry_jobs.telemetry_dead_letters, telemetry_jobs.telemetry_scan])
def test_streams_read_directory_tables(spark, small_folder, split_folder, job):
    one, several = job(spark, small_folder), job(spark, split_folder)
    assert one.count() > 0
    assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


# Made-up payloads: cut inside a letter, with line breaks, with the escape itself.
PAYLOADS = [b'{"event_id":"a"}', '{"event_id":"é'.encode()[:-1], b'{\n"event_id":\r\n"b"}\n',
            b"\x10n\x100\n", b""]


def test_damaged_payloads_are_invalid_and_archived_unchanged(spark):
    rows = spark.createDataFrame([(bytearray(p),) for p in PAYLOADS], "data binary")
    assert [r[0] for r in with_decoded(rows).select("_p.valid").collect()] == [
        True, False, True, False, False]
    records = rows.withColumn("arrival_ts", F.lit("2024-03-01 05:00:00").cast("timestamp"))
    path = scratch(spark, "archive_test")
    archive.archive_batch(records, 0, path)
    back = archive.read_archive(spark, path).select(F.col("payload").cast("binary")).collect()
    assert sorted(bytes(r[0]) for r in back) == sorted(PAYLOADS)
    line = rows.select(archived_payload(archive_line(F.col("data"))).cast("binary"))
    assert [bytes(r[0]) for r in line.collect()] == PAYLOADS


def test_times_may_have_long_fractions(spark):
    data = b'{"timestamp":"2024-03-01T05:00:00.123456789Z"}'
    row = with_decoded(spark.createDataFrame([(bytearray(data),)], "data binary")).select("_p.*").first()
    assert row["valid"] and row["event_ts"].microsecond == 123456
