import datetime as dt
import glob
import os

import pytest

from compare import assert_matches_sql
from quayside.operators import delivery
from quayside.plans import delivery_jobs as d

CASES = [
    (d.delivery_batches, d.DELIVERY_BATCHES_SQL),
    (d.archive_delivery_audit, d.DELIVERY_AUDIT_SQL),
    (d.archived_payloads, d.ARCHIVE_SQL),
    (d.archive_scan, d.ARCHIVE_SCAN_SQL),
    (d.archive_delivery_job, d.DELIVERY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_delivery_matches_sql(spark, small_folder, job, sql):
    assert_matches_sql(job(spark, small_folder), small_folder, sql)


def test_archive_scan_prunes_hours(spark, small_folder):
    df = d.archive_scan(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_archive_job_writes_one_file_per_batch(spark, tmp_path):
    # Made-up records: two shards over three days, with one batch that is full after two of them.
    start = dt.datetime(2024, 3, 1)
    rows = [(f"user_{i % 3}", bytearray(b'{"event_id": "%d"}' % i), start + dt.timedelta(minutes=i), f"shard-{i % 2}", i)
            for i in range(0, 4000, 50)]
    rows += [("user_9", bytearray(b"x" * 40_000), start, "shard-9", i) for i in range(3)]
    spark.createDataFrame(rows, "partition_key string, data binary, arrival_ts timestamp, shard_id string, seq long") \
        .coalesce(1).write.parquet(f"{tmp_path}/stream_records.parquet")
    spark.createDataFrame([("0", "a.gz", start)], "event_id string, object_key string, delivered_ts timestamp") \
        .write.parquet(f"{tmp_path}/deliveries.parquet")
    pattern = f"{spark.conf.get('spark.checkpoint.dir')}/quayside/archive_delivery-*"
    before = set(glob.glob(pattern))
    assert tuple(d.archive_delivery_job(spark, str(tmp_path)).first()) == (80, 1, 79, 0, 0, 0)
    root, = set(glob.glob(pattern)) - before
    files = glob.glob(f"{root}/archive/**/*.gz", recursive=True)
    assert len(files) == len({os.path.dirname(f) for f in files}) == 82


def test_sent_payloads_are_parsed_once(spark, small_folder):
    sent = delivery.sent_event_ids(spark.read.parquet(f"{small_folder}/stream_records.parquet"))
    plan = sent._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
