import datetime as dt

from compare import assert_matches_sql, rows_of
from quayside.plans import log_jobs as j
from quayside.session import scratch
from quayside.streaming import log as record_log


def test_published_matches_sql(spark, odd_folder):
    assert_matches_sql(j.published_records(spark, odd_folder), odd_folder, j.PUBLISHED_SQL)


def test_consumed_matches_sql(spark, odd_folder):
    assert_matches_sql(j.consumed_records(spark, odd_folder), odd_folder, j.CONSUMED_SQL)


def _records(spark, rows):
    return spark.createDataFrame(
        [(k, b"x", dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s), i)
         for i, (k, s) in enumerate(rows)],
        "partition_key string, data binary, arrival_ts timestamp, seq long")


def test_second_publish_continues_each_shard(spark):
    log = f"{scratch(spark, 'publish_twice')}/log"
    first = _records(spark, [("user_0001", 1), ("user_0002", 2), ("user_0001", 3)])
    second = _records(spark, [("user_0001", 10), ("user_0003", 11)])
    record_log.publish(spark, first, log)
    record_log.publish(spark, second, log)
    rows = rows_of(record_log.read_log(spark, log).select("shard", "new_seq", "partition_key",
                                                           "arrival_ts"))
    by_shard = {}
    for shard, seq, key, ts in rows:
        by_shard.setdefault(shard, []).append((seq, ts, key))
    for entries in by_shard.values():
        entries.sort()
        assert [e[0] for e in entries] == list(range(1, len(entries) + 1))
        assert [e[1] for e in entries] == sorted(e[1] for e in entries)


def test_numbering_goes_on_after_a_publish_that_noted_nothing(spark):
    log = f"{scratch(spark, 'publish_stopped')}/log"
    record_log.publish(spark, _records(spark, [("user_0001", 1), ("user_0002", 2)]), log)
    shard = record_log.read_log(spark, log).where("partition_key = 'user_0001'").first()["shard"]
    expected = {r["shard"]: r["last_seq"] for r in record_log.shard_positions(spark, log).collect()}
    # The log gets two rows more, one of them in a shard without any, and no note of them.
    unused = min(set(range(4)) - set(expected))
    added = [("k", None, None, None, expected[shard] + 1, shard), ("k", None, None, None, 1, unused)]
    spark.createDataFrame(added, record_log.LOG_SCHEMA).write.mode("append").partitionBy("shard").parquet(log)
    expected |= {shard: expected[shard] + 1, unused: 1}
    assert {r["shard"]: r["last_seq"] for r in record_log.shard_positions(spark, log).collect()} == expected


def test_polls_take_at_most_the_limit_per_shard(spark):
    rows = spark.createDataFrame([("a", i) for i in range(1, 251)] + [("b", i) for i in range(5)],
                                 "shard_id string, seq long")
    polled = {(r[0], r[1]): r[2] for r in
              record_log.consume(spark, rows, "TRIM_HORIZON", 100).collect()}
    assert polled[("a", 1)] == 1 and polled[("a", 100)] == 1 and polled[("a", 101)] == 2
    assert polled[("a", 250)] == 3 and polled[("b", 4)] == 1
    start = spark.createDataFrame([("a", 200)], "shard_id string, last_seq long")
    latest = record_log.consume(spark, rows, "LATEST", 100, positions_at_start=start)
    assert latest.where("shard_id = 'a'").count() == 50
    assert latest.where("shard_id = 'b'").count() == 5
