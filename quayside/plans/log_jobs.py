"""Jobs on the sharded record log: publishing with per-shard sequence numbers
and consuming in bounded parallel polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import scratch, use_utc
from quayside.sources.tables import read_table
from quayside.streaming import log as record_log

SHARDS = 4
POLL_LIMIT = 100


def published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stream's records to a new 4-shard log in send order."""
    use_utc(spark)
    path = f"{scratch(spark, 'publish')}/log"
    published = record_log.publish(spark, read_table(spark, folder, "stream_records"), path,
                                   SHARDS)
    return published.select("partition_key", "arrival_ts", "old_seq", "shard", "new_seq")


def write_shard_log(records: DataFrame, path: str) -> None:
    """Store stream records as a log with one directory per shard."""
    records.write.mode("append").partitionBy("shard_id").parquet(path)


def consumed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every shard of the stored log from the oldest record, 100 records per
    shard per poll, and return each record with the poll that delivered it."""
    use_utc(spark)
    path = f"{scratch(spark, 'consume')}/log"
    write_shard_log(read_table(spark, folder, "stream_records"), path)
    rows = spark.read.parquet(path)
    polled = record_log.consume(spark, rows, "TRIM_HORIZON", POLL_LIMIT)
    return polled.select("partition_key", "data", "arrival_ts", "shard_id", "seq",
                         "processed_ts", "poll")


PUBLISHED_SQL = """
SELECT partition_key, arrival_ts, seq AS old_seq, shard,
       row_number() OVER (PARTITION BY shard ORDER BY arrival_ts, seq, partition_key) AS new_seq
FROM (SELECT *, CAST(('0x' || substr(md5(partition_key), 1, 8))::BIGINT * 4 // 4294967296
                     AS INTEGER) AS shard FROM stream_records)
"""

CONSUMED_SQL = """
SELECT partition_key, data, arrival_ts, shard_id, seq, processed_ts,
       CAST(ceil(row_number() OVER (PARTITION BY shard_id ORDER BY seq) / 100) AS BIGINT) AS poll
FROM stream_records
"""
