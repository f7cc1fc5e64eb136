"""Streaming metric jobs over the playback stream.

Each job reads the stream, reduces every micro-batch to partial aggregates
(see ``partials``) and merges the partials into the final series. Restarting
a job on the same checkpoint continues where it stopped; a retried batch is
read from one committed attempt only, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import stream_metrics as m
from quayside.streaming.partials import read_partials, run_partials, run_to_end

WINDOW_KEYS = ["window_start", "window_end"]
WINDOW_SCHEMA = "batch_id long, window_start timestamp, window_end timestamp"


def incoming_records(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_to_end(stream, m.incoming_records, f"{root}/partials", f"{root}/checkpoint")
    return (read_partials(spark, f"{root}/partials", WINDOW_SCHEMA + ", records long")
            .groupBy(*WINDOW_KEYS).agg(F.sum("records").cast("long").alias("records")))


def incoming_bytes(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_to_end(stream, m.incoming_bytes, f"{root}/partials", f"{root}/checkpoint")
    return (read_partials(spark, f"{root}/partials", WINDOW_SCHEMA + ", bytes long")
            .groupBy(*WINDOW_KEYS).agg(F.sum("bytes").cast("long").alias("bytes")))


def max_consumer_lag(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_to_end(stream, m.max_consumer_lag, f"{root}/partials", f"{root}/checkpoint")
    return (read_partials(spark, f"{root}/partials", WINDOW_SCHEMA + ", max_lag_ms long")
            .groupBy(*WINDOW_KEYS).agg(F.max("max_lag_ms").alias("max_lag_ms")))


def events_processed_by_type(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_to_end(stream, m.events_processed_by_type, f"{root}/partials", f"{root}/checkpoint")
    return (read_partials(spark, f"{root}/partials",
                          WINDOW_SCHEMA + ", event_type string, events_processed long")
            .groupBy(*WINDOW_KEYS, "event_type")
            .agg(F.sum("events_processed").cast("long").alias("events_processed")))


def batch_counts(batch: DataFrame) -> DataFrame:
    return batch.agg(F.count(F.lit(1)).alias("records"))


def running_total(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Count of all records read so far. Each batch adds its own count, so the
    cumulative reports by batch never decrease."""
    run_to_end(stream, batch_counts, f"{root}/partials", f"{root}/checkpoint")
    return read_partials(spark, f"{root}/partials", "records long, batch_id long").agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("total_records"))


def start_running_total(stream: DataFrame, root: str, seconds: int = 10) -> StreamingQuery:
    """Count on every ``seconds`` seconds until the returned query is stopped.
    ``running_total_reports`` gives the totals so far at any time."""
    return run_partials(stream, batch_counts, f"{root}/partials", f"{root}/checkpoint", seconds)


def running_total_reports(spark: SparkSession, root: str) -> DataFrame:
    """The running total after each batch, in batch order."""
    parts = read_partials(spark, f"{root}/partials", "records long, batch_id long")
    return parts.select("batch_id", F.sum("records").over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
        .cast("long").alias("total_records"))


def monitor_partials(batch: DataFrame) -> dict[str, DataFrame]:
    """Partials of the four dashboard series for one micro-batch."""
    arrivals = (batch.groupBy(F.window("arrival_ts", m.MINUTE).alias("w"))
                .agg(F.count(F.lit(1)).alias("records"),
                     F.sum(F.octet_length("data")).cast("long").alias("bytes"))
                .select(F.col("w.start").alias("window_start"), "records", "bytes"))
    lag = m.max_consumer_lag(batch).select("window_start", "max_lag_ms")
    seconds = m.requests_per_shard_second(batch).select("shard_id", "second", "n")
    return {"arrivals": arrivals, "lag": lag, "seconds": seconds}


def stream_dashboard(spark: SparkSession, stream: DataFrame, root: str,
                     throttle_limit: int = 5) -> DataFrame:
    """Per-minute dashboard: incoming records and bytes, maximum consumer lag and
    throttled reads, maintained incrementally from per-batch partials.

    A series without a record in a window is NULL; throttled is NULL only when
    the window has no arrivals. Per shard-second request counts are merged
    across batches before the allowance is applied, so a second split over
    two batches is still judged as a whole.
    """
    run_to_end(stream, monitor_partials, f"{root}/partials", f"{root}/checkpoint")
    arrivals = (read_partials(spark, f"{root}/partials/arrivals",
                              "window_start timestamp, records long, bytes long, batch_id long")
                .groupBy("window_start")
                .agg(F.sum("records").cast("long").alias("records"),
                     F.sum("bytes").cast("long").alias("bytes")))
    lag = (read_partials(spark, f"{root}/partials/lag",
                         "window_start timestamp, max_lag_ms long, batch_id long")
           .groupBy("window_start")
           .agg(F.max("max_lag_ms").alias("max_lag_ms")))
    seconds = (read_partials(spark, f"{root}/partials/seconds",
                             "shard_id string, second long, n long, batch_id long")
               .groupBy("shard_id", "second")
               .agg(F.sum("n").alias("n")))
    throttled = m.throttled_from_counts(seconds, throttle_limit).select(
        "window_start", "throttled")
    return (arrivals.join(lag, "window_start", "full")
            .join(throttled, "window_start", "left")
            .select("window_start", "records", "bytes", "max_lag_ms", "throttled"))


def report_counts(batch: DataFrame, seconds: int = 10) -> DataFrame:
    """Processed records per report that first includes them, in seconds since the epoch."""
    report = F.ceil(F.unix_micros("processed_ts") / (seconds * 1000000)) * seconds
    return batch.where("processed_ts IS NOT NULL").groupBy(report.cast("long").alias("report")).agg(
        F.count(F.lit(1)).alias("records"))


def timed_totals(spark: SparkSession, stream: DataFrame, root: str, seconds: int = 10) -> DataFrame:
    """The running total at every multiple of ``seconds``, quiet intervals included.

    Columns: ``reported_at``, ``total_records`` processed until then and ``new_records``
    since the report before. Counts are kept per micro-batch, so restarts change nothing.
    Totals run within each day and start from the sum of the days before.
    """
    run_to_end(stream, lambda batch: report_counts(batch, seconds), f"{root}/partials", f"{root}/checkpoint")
    counts = read_partials(spark, f"{root}/partials", "report long, records long, batch_id long") \
        .groupBy("report").agg(F.sum("records").alias("records"))
    day_s = 86400 - 86400 % seconds or seconds
    ends = counts.agg(F.min("report").alias("low"), F.max("report").alias("high")).where("low IS NOT NULL")
    days = ends.select("*", F.explode(F.sequence(F.floor(F.col("low") / day_s), F.floor(F.col("high") / day_s))).alias("day"))
    grid = days.select("day", F.explode(F.sequence(
        F.greatest("low", F.col("day") * day_s), F.least("high", (F.col("day") + 1) * day_s - seconds),
        F.lit(seconds).cast("long"))).alias("report"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = counts.groupBy(F.floor(F.col("report") / day_s).alias("day")).agg(F.sum("records").alias("n"))
    per_day = days.select("day").join(per_day, "day", "left").select("day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("until"))
    new = F.coalesce("records", F.lit(0)).cast("long")
    return grid.join(counts, "report", "left").join(per_day, "day").select(
        F.timestamp_seconds("report").alias("reported_at"),
        (F.col("until") + F.sum(new).over(Window.partitionBy("day").orderBy("report"))).alias("total_records"),
        new.alias("new_records"))
