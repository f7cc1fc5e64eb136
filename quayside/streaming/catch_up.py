"""Catch up a consumer that stopped for longer than the stream keeps its records.

Its stored position has then expired. It goes on at the oldest record still retained,
never at the latest, and what arrived before that is fetched from the hourly archive of
whole records. Both are cut at the same instant, so no record is missed or read twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.streaming.archive import HOUR_PARTITIONS, with_arrival_hour
from quayside.streaming.sinks import (COMMIT_MARKER, read_committed, run_batches, write_batch,
                                     write_once)

RECORD_SCHEMA = "partition_key string, data binary, arrival_ts timestamp, shard_id string, seq long"
HOURS = ", ".join(f"{p} int" for p in HOUR_PARTITIONS)
#: Numbers of the two parts in the sink.
FROM_ARCHIVE, FROM_STREAM = 0, 1


def archive_records(records: DataFrame, path: str, checkpoint: str) -> None:
    """Archive everything available on the stream as whole records by hour of arrival."""
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = with_arrival_hour(batch.select(*columns)).withColumn("_order", F.col("arrival_ts"))
        write_batch(staged, batch_id, path, HOUR_PARTITIONS, "_order")

    run_batches(records, handle, checkpoint)


def archived_between(spark: SparkSession, path: str, after: datetime, upto: datetime) -> DataFrame:
    """Archived records with ``after < arrival_ts <= upto``, reading only their hours."""
    rows = read_committed(spark, path, f"{RECORD_SCHEMA}, batch_id long, {HOURS}")
    hour = F.make_timestamp(*HOUR_PARTITIONS, F.lit(0), F.lit(0), F.lit("UTC"))
    within = (hour > F.lit(after - timedelta(hours=1))) & (hour <= F.lit(upto))
    arrived = (F.col("arrival_ts") > F.lit(after)) & (F.col("arrival_ts") <= F.lit(upto))
    return rows.where(within & arrived).drop("batch_id", *HOUR_PARTITIONS)


def catch_up(spark: SparkSession, stream: DataFrame, archive_path: str, position: datetime,
             now: datetime, sink: str, retention: timedelta = timedelta(hours=24)) -> bool:
    """Write every record that arrived after ``position`` and up to ``now`` to ``sink``.

    ``stream`` holds the records of the last ``retention``. Returns whether the position
    had expired. A run that stopped may be repeated with the same arguments: a part that
    is complete is not written again. Times must have a zone.
    """
    oldest = now - retention
    expired = position < oldest

    def write(rows: DataFrame, number: int) -> None:
        write_once(spark, sink, number, lambda path: rows.write.mode("errorifexists").options(**COMMIT_MARKER).parquet(path))

    if expired:
        write(archived_between(spark, archive_path, position, oldest), FROM_ARCHIVE)
    arrival = F.col("arrival_ts")
    write(stream.where((arrival > F.lit(max(position, oldest))) & (arrival <= F.lit(now)))
          .select(*[c.split()[0] for c in RECORD_SCHEMA.split(", ")]), FROM_STREAM)
    return expired


def read_caught_up(spark: SparkSession, sink: str) -> DataFrame:
    """The records that ``catch_up`` wrote, with ``expired`` for those from the archive."""
    rows = read_committed(spark, sink, f"{RECORD_SCHEMA}, batch_id long")
    return rows.withColumn("expired", F.col("batch_id") == FROM_ARCHIVE).drop("batch_id")


def catch_up_report(caught_up: DataFrame) -> DataFrame:
    """Per shard: how many records had expired and when they arrived, how many were still
    retained, and at which arrival time reading the stream resumed."""
    gone, kept = F.when(F.col("expired"), F.col("arrival_ts")), F.when(~F.col("expired"), F.col("arrival_ts"))
    return caught_up.groupBy("shard_id").agg(
        F.count_if("expired").alias("expired_records"), F.min(gone).alias("expired_from"), F.max(gone).alias("expired_to"),
        F.count_if(~F.col("expired")).alias("retained_records"), F.min(kept).alias("resumed_at"))
