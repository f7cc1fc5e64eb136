"""The playback consumer: read every shard from a checkpoint, decode payloads,
log latency, dead-letter invalid payloads and keep a running total and
per-type minute metrics.

Each micro-batch is decoded once (persisted for the four writes) and every
output of batch ``n`` is written as a new attempt under ``.../batch_id=<n>``;
readers take one committed attempt per batch (see ``sinks``). A restart on the
same checkpoint continues after the last committed batch; a batch that failed
half way is written again and counted once. Invalid
payloads are never retried: they go to the dead letters with the raw bytes and
a reason, and the batch moves on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.payloads import latency_ms, with_decoded
from quayside.streaming.sinks import read_committed, run_batches, write_parquet_attempt

OUTPUTS = ("processing_log", "dead_letters", "running_total", "events_by_type")


def consume_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    decoded = with_decoded(batch).persist()
    try:
        processed = decoded.where(F.col("processed_ts").isNotNull())
        log_rows = processed.select(
            "shard_id", "seq", F.right(F.col("shard_id"), F.lit(4)).alias("shard"),
            F.coalesce(F.col("_p.event_type"), F.lit("?")).alias("event_type"),
            F.coalesce(F.col("_p.user_id"), F.lit("?")).alias("user_id"),
            latency_ms(F.col("processed_ts"), F.col("arrival_ts")).alias("latency_ms"))
        write_parquet_attempt(log_rows, f"{root}/processing_log", batch_id)
        letters = decoded.where(~F.col("_p.valid")).select(
            "partition_key", "shard_id", "seq", "arrival_ts", "data",
            F.col("_p.reason").alias("reason"))
        write_parquet_attempt(letters, f"{root}/dead_letters", batch_id)
        write_parquet_attempt(decoded.agg(F.count(F.lit(1)).alias("records")),
                              f"{root}/running_total", batch_id)
        by_type = (processed.groupBy(F.window("processed_ts", "60 seconds").alias("w"),
                                     F.coalesce(F.col("_p.event_type"), F.lit("unknown"))
                                     .alias("event_type"))
                   .agg(F.count(F.lit(1)).alias("events_processed"))
                   .select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "event_type",
                           "events_processed"))
        write_parquet_attempt(by_type, f"{root}/events_by_type", batch_id)
    finally:
        decoded.unpersist()


def run_consumer(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Consume everything available from the stored position, then return."""
    run_batches(stream, lambda b, i: consume_batch(b, i, root), checkpoint)


def processing_log(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, f"{root}/processing_log",
                          "shard_id string, seq long, shard string, event_type string, "
                          "user_id string, latency_ms long, batch_id long").drop("batch_id")


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, f"{root}/dead_letters",
                          "partition_key string, shard_id string, seq long, "
                          "arrival_ts timestamp, data binary, reason string, batch_id long"
                          ).drop("batch_id")


def running_total(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, f"{root}/running_total", "records long, batch_id long").agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("total_records"))


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return (read_committed(spark, f"{root}/events_by_type",
                           "window_start timestamp, window_end timestamp, event_type string, "
                           "events_processed long, batch_id long")
            .groupBy("window_start", "window_end", "event_type")
            .agg(F.sum("events_processed").cast("long").alias("events_processed")))
