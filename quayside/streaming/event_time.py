"""Per-minute event-time counts by type with a watermark.

Metrics follow event time, so records can arrive late. A watermark of
``delay`` behind the latest event time seen bounds the aggregation state:
windows older than the watermark are final and dropped from state, and records
arriving for them are left out of the metrics. The archive, a separate query
on the same stream, keeps every record, late or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.payloads import decode_records
from quayside.streaming.archive import archive_stream
from quayside.streaming.sinks import read_committed, write_parquet_attempt


def event_time_counts(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    decoded = decode_records(records).where(F.col("valid") & F.col("event_ts").isNotNull())
    return (decoded.withWatermark("event_ts", delay)
            .groupBy(F.window("event_ts", "1 minute").alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events"))


def run_event_time_metrics(spark: SparkSession, records: DataFrame, root: str,
                           delay: str = "10 minutes") -> DataFrame:
    """Run the metrics (update mode, each batch's updated windows written as an
    attempt under its batch id) and the archive to the end of the available input; return the
    latest count of every window."""
    query = (event_time_counts(records, delay).writeStream.outputMode("update")
             .foreachBatch(lambda b, i: write_parquet_attempt(b, f"{root}/updates", i))
             .option("checkpointLocation", f"{root}/metrics_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    archive_stream(records, f"{root}/archive", f"{root}/archive_checkpoint")
    updates = read_committed(spark, f"{root}/updates",
                             "window_start timestamp, window_end timestamp, event_type string, "
                             "events long, batch_id long")
    latest = F.row_number().over(Window.partitionBy("window_start", "event_type")
                                 .orderBy(F.col("batch_id").desc()))
    return (updates.withColumn("_n", latest).where("_n = 1")
            .select("window_start", "window_end", "event_type", "events"))
