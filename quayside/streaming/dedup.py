"""A table keyed by playback event id, fed by the stream, keeping the first
copy of every event (by arrival time, shard, sequence).

Spark has no MERGE on plain Parquet, so the table is merge-on-read: each
micro-batch appends, as a new attempt under ``batch_id=<n>``, its own first copies
without looking at earlier batches, and reading the table takes the first copy
per id. Readers use one committed attempt per batch (see ``sinks``), so a retried
batch neither loses nor duplicates rows. ``compact_table``, run now and then,
keeps reads from growing with the number of repeated events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.payloads import decode_records
from quayside.streaming.sinks import compact, read_committed, run_batches, write_parquet_attempt

ORDER = ["arrival_ts", "shard_id", "seq"]
KEPT = ["user_id", "session_id", "content_id", "event_type", "event_ts", "device_type",
        "quality"]
COLUMNS = ["event_id", "shard_id", "seq", "arrival_ts", *KEPT]
SCHEMA = ("event_id string, arrival_ts timestamp, shard_id string, seq long, user_id string, "
          "session_id string, content_id string, event_type string, event_ts timestamp, "
          "device_type string, quality string, batch_id long")


def _first_copies(events: DataFrame) -> DataFrame:
    first = F.min(F.struct(*ORDER, *KEPT))
    return (events.groupBy("event_id").agg(first.alias("_k"))
            .select("event_id", *[F.col(f"_k.{c}").alias(c) for c in ORDER + KEPT]))


def merge_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    decoded = decode_records(batch).where(F.col("valid") & F.col("event_id").isNotNull())
    write_parquet_attempt(_first_copies(decoded), table, batch_id)


def run_dedup(stream: DataFrame, table: str, checkpoint: str) -> None:
    run_batches(stream, lambda b, i: merge_batch(b, i, table), checkpoint)


def compact_table(spark: SparkSession, table: str) -> None:
    """Merge the batches so far into one row per event id."""
    compact(spark, table, SCHEMA, _first_copies)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per event id: its first copy."""
    return _first_copies(read_committed(spark, table, SCHEMA)).select(*COLUMNS)
