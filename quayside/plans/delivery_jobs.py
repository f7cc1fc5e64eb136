"""Archive and delivery jobs for the playback stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.payloads import archive_line
from quayside.operators import delivery
from quayside.operators.greedy_buffers import greedy_buffers, with_closing_reason
from quayside.session import scratch, use_utc
from quayside.sources.scans import scan_archive
from quayside.sources.tables import read_table, stream_table
from quayside.streaming import archive, repair
from quayside.streaming.erasure import erase_users
from quayside.streaming.sinks import COMMIT_MARKER, attempt_path, write_parquet_attempt

MAX_BATCH_BYTES = 65536
BATCH_INTERVAL = "300 seconds"
SCAN_START = "2024-03-10T00:00:00Z"
SCAN_END = "2024-03-12T00:00:00Z"


def delivery_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stream records to size-or-time delivery batches, write one file per
    batch and return one summary row per batch."""
    use_utc(spark)
    root = scratch(spark, "delivery_batches")
    assigned = delivery.batch_assignment(read_table(spark, folder, "stream_records"),
                                         MAX_BATCH_BYTES, BATCH_INTERVAL)
    assigned.select("shard_id", "seq", "data", "window_start", "batch_no", "_bytes") \
        .write.parquet(f"{root}/assigned")
    staged = spark.read.parquet(f"{root}/assigned")
    delivery.write_batches(staged, f"{root}/files")
    return delivery.batch_summary(staged)


def archive_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return delivery.delivery_audit(read_table(spark, folder, "stream_records"),
                                   read_table(spark, folder, "deliveries"))


def repaired_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the playback events again that the archive log lacks, and return them."""
    use_utc(spark)
    return repair.repair_archive(spark, read_table(spark, folder, "stream_records"),
                                 read_table(spark, folder, "deliveries"), scratch(spark, "archive_repair"))


REPAIRED_GAPS_SQL = """
WITH t AS (SELECT *, decode(data) AS t FROM stream_records),
s AS (SELECT *, json_extract_string(t, '$.event_id') AS event_id FROM t
      WHERE coalesce(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
                          THEN json_type(t, '$.event_id') = 'VARCHAR' END, false))
SELECT event_id, partition_key, shard_id, seq, arrival_ts, data FROM s
WHERE event_id NOT IN (SELECT event_id FROM deliveries WHERE event_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, shard_id, seq) = 1
"""


def archived_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stream and read the archive back."""
    use_utc(spark)
    root = scratch(spark, "archive")
    archive.archive_stream(stream_table(spark, folder, "stream_records"),
                           f"{root}/archive", f"{root}/checkpoint")
    return archive.read_archive(spark, f"{root}/archive")


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stream, then read two days of it touching only their hours."""
    use_utc(spark)
    root = scratch(spark, "archive_scan")
    archive.archive_stream(stream_table(spark, folder, "stream_records"),
                           f"{root}/archive", f"{root}/checkpoint")
    return scan_archive(spark, f"{root}/archive", SCAN_START, SCAN_END)


def archive_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole archive job: buffer the stream into size-or-time batches, write them
    as gzip files under their arrival hour, count batches per shard and audit
    delivery against what was sent. Returns the audit row."""
    use_utc(spark)
    root = scratch(spark, "archive_delivery")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        assigned = archive.with_arrival_hour(
            delivery.batch_assignment(batch, MAX_BATCH_BYTES, BATCH_INTERVAL))
        assigned = assigned.withColumn("batch", F.concat_ws(
            "-", F.lit(f"b{batch_id}"), delivery.batch_key(assigned)))
        # Ranges of hours: each writer then makes folders for few hours, not for all of them.
        (assigned.repartitionByRange(*archive.HOUR_PARTITIONS, "batch")
         .sortWithinPartitions(*archive.HOUR_PARTITIONS, "batch", "seq")
         .select(*archive.HOUR_PARTITIONS, "batch", archive_line(F.col("data")).alias("value"))
         .write.mode("errorifexists").options(**COMMIT_MARKER)
         .partitionBy(*archive.HOUR_PARTITIONS, "batch")
         .option("compression", "gzip").text(attempt_path(f"{root}/archive", batch_id)))
        write_parquet_attempt(
            delivery.batch_summary(assigned).groupBy("shard_id")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("records").alias("records")),
            f"{root}/batch_counts", batch_id)

    query = (stream_table(spark, folder, "stream_records").writeStream.foreachBatch(deliver)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    audit = delivery.delivery_audit(read_table(spark, folder, "stream_records"),
                                    read_table(spark, folder, "deliveries"))
    audit.write.parquet(f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


#: Users whose erasure was asked for.
USERS_TO_ERASE = ("user_0042", "user_0007")


def erased_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase users from the archive log and name the archive objects to rewrite."""
    use_utc(spark)
    _, report = erase_users(spark, read_table(spark, folder, "stream_records"),
                            read_table(spark, folder, "deliveries"), USERS_TO_ERASE, scratch(spark, "erasure"))
    return report


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.

DELIVERY_BATCHES_SQL = """
WITH r AS (SELECT shard_id, seq, coalesce(octet_length(data), 0) AS b,
                  time_bucket(INTERVAL 300 SECOND, arrival_ts) AS w FROM stream_records),
x AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY shard_id, w ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS before FROM r)
SELECT shard_id, w AS window_start, CAST(floor(before / 65536) AS BIGINT) AS batch_no,
       count(*) AS records, CAST(sum(b) AS BIGINT) AS bytes, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM x GROUP BY 1, 2, 3
"""

DELIVERY_AUDIT_SQL = """
WITH t AS (SELECT decode(data) AS t FROM stream_records),
s AS (SELECT json_extract_string(t, '$.event_id') AS event_id, count(*) AS sent FROM t
      WHERE coalesce(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
                          THEN json_type(t, '$.event_id') = 'VARCHAR' END, false)
      GROUP BY 1),
d AS (SELECT event_id, count(*) AS delivered FROM deliveries GROUP BY 1),
j AS (SELECT coalesce(s.event_id, d.event_id) AS event_id, sent, delivered
      FROM s FULL JOIN d ON s.event_id = d.event_id)
SELECT count(*) FILTER (WHERE sent IS NOT NULL) AS sent_ids,
       count(*) FILTER (WHERE event_id IS NOT NULL AND delivered IS NOT NULL) AS delivered_ids,
       count(*) FILTER (WHERE sent IS NOT NULL AND delivered IS NULL) AS missing,
       count(*) FILTER (WHERE sent IS NOT NULL AND delivered > sent) AS duplicated,
       count(*) FILTER (WHERE event_id IS NOT NULL AND sent IS NULL) AS unexpected,
       CAST(coalesce(sum(delivered) FILTER (WHERE event_id IS NULL), 0) AS BIGINT)
         AS unidentified
FROM j
"""

ARCHIVE_SQL = """
SELECT CAST(year(arrival_ts) AS INTEGER) AS year, CAST(month(arrival_ts) AS INTEGER) AS month,
       CAST(day(arrival_ts) AS INTEGER) AS day, CAST(hour(arrival_ts) AS INTEGER) AS hour,
       decode(data) AS payload
FROM stream_records
"""

ARCHIVE_SCAN_SQL = f"""
SELECT * FROM ({ARCHIVE_SQL}) a
WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2024-03-10 00:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2024-03-12 00:00:00'
"""


def exact_delivery_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact size-or-time buffers per shard, the way a buffering writer closes
    them (64 KiB or 300 s)."""
    use_utc(spark)
    return greedy_buffers(read_table(spark, folder, "stream_records"), MAX_BATCH_BYTES, 300)


def dense_delivery_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact buffers of the premieres' stream, and whether size or time closed each."""
    use_utc(spark)
    root = scratch(spark, "dense_buffers")
    greedy_buffers(read_table(spark, folder, "live_records"), MAX_BATCH_BYTES, 300).write.parquet(f"{root}/buffers")
    return with_closing_reason(spark.read.parquet(f"{root}/buffers"), 300)


ERASED_USERS_SQL = """
WITH t AS (SELECT try(decode(data)) AS t FROM stream_records WHERE partition_key IN ('user_0042', 'user_0007')),
u AS (SELECT DISTINCT json_extract_string(t, '$.event_id') AS event_id FROM t
      WHERE coalesce(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
                          THEN json_type(t, '$.event_id') = 'VARCHAR' END, false))
SELECT object_key, count(*) AS payloads, count(u.event_id) AS erased, count(*) - count(u.event_id) AS remaining,
       count(*) FILTER (WHERE d.event_id IS NULL) AS unidentified
FROM deliveries d LEFT JOIN u ON d.event_id = u.event_id GROUP BY 1 HAVING count(u.event_id) > 0
"""
