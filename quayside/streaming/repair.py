"""Deliver again what is missing from the archive of the playback stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.delivery import missing_events, with_event_id
from quayside.streaming import archive
from quayside.streaming.sinks import COMMIT_MARKER, committed_attempts, read_committed, write_once

MISSING_SCHEMA = ("event_id string, partition_key string, shard_id string, seq long, "
                  "arrival_ts timestamp, data binary")
LOG_SCHEMA = "event_id string, object_key string, delivered_ts timestamp"


def repaired_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Log of all deliveries that repairs under ``root`` made."""
    return read_committed(spark, f"{root}/log", f"{LOG_SCHEMA}, batch_id long").drop("batch_id")


def unidentified_records(spark: SparkSession, root: str) -> DataFrame:
    """Records without an event id that each repair met: ``records`` and its ``batch_id``."""
    return read_committed(spark, f"{root}/unidentified", "records long, batch_id long")


def repair_archive(spark: SparkSession, records: DataFrame, deliveries: DataFrame, root: str,
                   delivered_at: str | None = None) -> DataFrame:
    """Write the payloads of sent but undelivered events to the archive ``root/archive``
    as gzip text by arrival hour, log them as delivered, and return their records.

    An event is missing if neither ``deliveries`` nor the log of earlier repairs has it,
    so a second run delivers nothing. The missing records are stored first; a run that
    stops later is finished by the next one with the same records.
    """
    number = max(committed_attempts(spark, f"{root}/log"), default=-1) + 1

    def write(df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").options(**COMMIT_MARKER).parquet(path)

    identified = with_event_id(records.select("partition_key", "shard_id", "seq", "arrival_ts", "data"))
    known = deliveries.select("event_id").unionByName(repaired_deliveries(spark, root).select("event_id"))
    path = write_once(spark, f"{root}/missing", number, lambda p: write(missing_events(identified, known), p))
    missing = spark.read.schema(MISSING_SCHEMA).parquet(path)
    write_once(spark, f"{root}/unidentified", number, lambda p: write(
        identified.where("event_id IS NULL").agg(F.count(F.lit(1)).alias("records")), p))
    if number not in committed_attempts(spark, f"{root}/archive"):
        archive.archive_batch(missing, number, f"{root}/archive")
    at = F.lit(delivered_at).cast("timestamp") if delivered_at else F.current_timestamp()
    place = F.concat(F.date_format("arrival_ts", "yyyy/MM/dd/HH"), F.lit(f"/repair-{number}.gz"))
    write_once(spark, f"{root}/log", number, lambda p: write(
        missing.select("event_id", place.alias("object_key"), at.alias("delivered_ts")), p))
    return missing
