"""Metrics over stream records: routing, latency, per-minute series, throughput,
hot keys, approximate percentiles and distinct counts, late arrivals and
per-key ordering.

Every metric is an aggregation that Spark can split into partial and final
steps, so a hot key or a hot shard only ever adds one partial row per task.
Per-minute windows come from ``F.window`` and are aligned to the UTC minute.
Functions taking ``records`` work on the stream table's columns
(``partition_key``, ``data``, ``arrival_ts``, ``shard_id``, ``seq``,
``processed_ts``), batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.payloads import latency_ms, with_decoded
from quayside.functions.sharding import shard_of
from quayside.functions.timeparts import (truncate_div, utc_day, utc_hour_start,
                                          utc_second, window_of_second)

MINUTE = "60 seconds"


def record_latency(records: DataFrame) -> DataFrame:
    """Processing log: per processed record its shard suffix, event type, user and
    whole milliseconds from arrival to processing ('?' for an absent, null or
    unreadable type or user)."""
    processed = records.where(F.col("processed_ts").isNotNull()).select(
        "shard_id", "seq", "data", "processed_ts", "arrival_ts")
    return (with_decoded(processed)
            .select("shard_id", "seq", F.right(F.col("shard_id"), F.lit(4)).alias("shard"),
                    "_p", "processed_ts", "arrival_ts")
            .select("shard_id", "seq", "shard",
                    F.coalesce(F.col("_p.event_type"), F.lit("?")).alias("event_type"),
                    F.coalesce(F.col("_p.user_id"), F.lit("?")).alias("user_id"),
                    latency_ms(F.col("processed_ts"), F.col("arrival_ts")).alias("latency_ms")))


def route_by_key(records: DataFrame, shards: int = 4) -> DataFrame:
    """Shard of each distinct partition key and how many records carry it."""
    return (records.groupBy("partition_key").agg(F.count(F.lit(1)).alias("records"))
            .select("partition_key", shard_of(F.col("partition_key"), shards).alias("shard"),
                    "records"))


def _windowed(df: DataFrame, ts: str, period: str) -> Column:
    return F.window(F.col(ts), period)


def incoming_records(records: DataFrame, period: str = MINUTE) -> DataFrame:
    """Records accepted per window of arrival time."""
    return (records.groupBy(_windowed(records, "arrival_ts", period).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "records"))


def incoming_bytes(records: DataFrame, period: str = MINUTE) -> DataFrame:
    """Payload bytes accepted per window of arrival time."""
    return (records.groupBy(_windowed(records, "arrival_ts", period).alias("w"))
            .agg(F.sum(F.octet_length("data")).cast("long").alias("bytes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "bytes"))


def max_consumer_lag(records: DataFrame, period: str = MINUTE) -> DataFrame:
    """Largest arrival-to-processing lag (ms) per window of processing time."""
    lag = latency_ms(F.col("processed_ts"), F.col("arrival_ts"))
    return (records.where(F.col("processed_ts").isNotNull())
            .groupBy(_windowed(records, "processed_ts", period).alias("w"))
            .agg(F.max(lag).alias("max_lag_ms"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "max_lag_ms"))


def events_processed_by_type(records: DataFrame, period: str = MINUTE) -> DataFrame:
    """Records processed per window of processing time and event type
    ('unknown' for an absent, null or unreadable type)."""
    processed = with_decoded(records.where(F.col("processed_ts").isNotNull())
                             .select("data", "processed_ts"))
    etype = F.coalesce(F.col("_p.event_type"), F.lit("unknown"))
    return (processed
            .groupBy(_windowed(processed, "processed_ts", period).alias("w"),
                     etype.alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events_processed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events_processed"))


def requests_per_shard_second(records: DataFrame) -> DataFrame:
    """Request count per shard and whole UTC second of arrival."""
    return (records.groupBy("shard_id", utc_second(F.col("arrival_ts")).alias("second"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival")))


def throttled_from_counts(per_second: DataFrame, limit: int, seconds: int = 60) -> DataFrame:
    """Requests over ``limit`` per shard-second, summed per window."""
    start, end = window_of_second(F.col("second"), seconds)
    excess = F.greatest(F.col("n") - F.lit(limit), F.lit(0))
    return (per_second.groupBy(start.alias("window_start"), end.alias("window_end"))
            .agg(F.sum(excess).cast("long").alias("throttled")))


def throttled_reads(records: DataFrame, limit: int = 5, seconds: int = 60) -> DataFrame:
    """Read requests over a per-shard-second allowance, summed per window; each
    record stands for one read request at its arrival time."""
    return throttled_from_counts(requests_per_shard_second(records), limit, seconds)


def replay_retained(records: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Records still replayable at ``as_of`` from a stream retaining ``hours``:
    ``as_of - hours < arrival_ts <= as_of``."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return records.where((F.col("arrival_ts") > start) & (F.col("arrival_ts") <= end))


def stream_throughput(records: DataFrame, capacity: int = 1000) -> DataFrame:
    """Per shard: records, first and last arrival, elapsed seconds, mean rate and
    the busiest second against the per-shard capacity."""
    per_second = requests_per_shard_second(records)
    out = per_second.groupBy("shard_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.max("n").alias("peak_per_second"))
    elapsed = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 1e6
    return out.select(
        "shard_id", "records", "first_arrival", "last_arrival", elapsed.alias("elapsed_s"),
        F.when(elapsed > 0, F.col("records") / elapsed).alias("rate"),
        "peak_per_second", (F.col("peak_per_second") / F.lit(float(capacity))).alias("peak_ratio"))


def hot_key_report(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` partition keys by records (ties by key), with their share of
    their shard and of the whole stream.

    Counting is a partial aggregation; the top-k is a per-partition top-k merged
    once, so no step holds more than ``top`` rows per task.
    """
    per_key = records.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("shard_id").alias("shard_id"))
    leaders = per_key.orderBy(F.col("records").desc(), F.col("partition_key").asc()).limit(top)
    per_shard = records.groupBy("shard_id").agg(F.count(F.lit(1)).alias("_shard_records"))
    # One row per shard: a bounded table, so the stream total is a window over
    # it and the join to the leaders is a broadcast.
    per_shard = per_shard.withColumn("_total", F.sum("_shard_records").over(Window.partitionBy()))
    joined = leaders.join(F.broadcast(per_shard), "shard_id")
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(),
                                              F.col("partition_key").asc()))
    return joined.select(rank.cast("int").alias("rank"), "partition_key", "shard_id", "records",
                         (F.col("records") / F.col("_shard_records")).alias("shard_share"),
                         (F.col("records") / F.col("_total")).alias("stream_share"))


def latency_percentiles_from_records(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of latency per shard and UTC
    hour of processing. ``percentile_approx`` keeps a bounded sketch per group,
    with rank error at most ``1/accuracy`` of the group's size."""
    processed = records.where(F.col("processed_ts").isNotNull())
    lat = latency_ms(F.col("processed_ts"), F.col("arrival_ts"))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (processed.groupBy(F.right(F.col("shard_id"), F.lit(4)).alias("shard"),
                              utc_hour_start(F.col("processed_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("shard", "hour_start", "records",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def approx_distinct(column: str, lg_k: int = 14) -> Column:
    """Distinct count from a DataSketches HLL sketch of 2^lg_k buckets: exact
    while a group holds few values (the sketch keeps a coupon list), about
    1.04/sqrt(2^lg_k) relative error beyond, in bounded memory per group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def distinct_viewers(decoded: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact events and approximate distinct users per content item and UTC day of
    event time, over valid events with content, user and time."""
    kept = decoded.where(F.col("valid") & F.col("content_id").isNotNull()
                         & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return (kept.groupBy("content_id", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 approx_distinct("user_id", lg_k).cast("long").alias("viewers")))


def playback_error_breakdown(decoded: DataFrame) -> DataFrame:
    """Distinct erroring events per UTC day, content item, device and error code."""
    errors = decoded.where(F.col("valid") & (F.col("event_type") == "error"))
    return (errors.groupBy(utc_day(F.col("event_ts")).alias("day"), "content_id",
                           "device_type", "error_code")
            .agg(F.count_distinct("event_id").alias("errors")))


def late_arrivals(decoded: DataFrame, threshold_s: int = 600) -> DataFrame:
    """Per UTC hour of arrival: valid timed records, those arriving more than
    ``threshold_s`` after their event time, and the largest delay in seconds."""
    kept = decoded.where(F.col("valid") & F.col("event_ts").isNotNull())
    delay = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    return (kept.groupBy(utc_hour_start(F.col("arrival_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(delay > threshold_s * 1000000).alias("late"),
                 F.max(truncate_div(delay, 1000000)).alias("max_delay_s")))


def per_key_order_audit(decoded: DataFrame, bucket_width: int = 65536) -> DataFrame:
    """Per partition key: shards used, records, and inversions of event time along
    the sequence order (a record earlier than the one just before it).

    The previous record is found inside fixed-width sequence buckets, so a hot key
    is spread over many tasks. Each bucket then gives one row, and its first record
    is compared with the last one of the key's previous bucket. The records are read
    and decoded once.
    """
    order = [F.col("seq"), F.col("shard_id")]
    kept = decoded.where(F.col("valid") & F.col("event_ts").isNotNull()).select(
        "partition_key", "shard_id", "seq", "event_ts",
        F.floor(F.col("seq") / bucket_width).alias("_b"))
    before = F.lag("event_ts").over(Window.partitionBy("partition_key", "_b").orderBy(*order))
    buckets = kept.withColumn("_prev", before).groupBy("partition_key", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("event_ts") < F.col("_prev")).alias("_in"),
        F.min_by("event_ts", F.struct(*order)).alias("_first"),
        F.max_by("event_ts", F.struct(*order)).alias("_last"),
        F.sort_array(F.collect_set("shard_id")).alias("_shards"))
    last_before = F.lag("_last").over(Window.partitionBy("partition_key").orderBy("_b"))
    return (buckets.withColumn("_before", last_before).groupBy("partition_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("_shards")))).cast("long").alias("shards"),
        F.sum("_n").alias("records"),
        (F.sum("_in") + F.count_if(F.col("_first") < F.col("_before"))).alias("inversions")))


def throttling_incidents(records: DataFrame, limit: int = 5, bucket_s: int = 3600) -> DataFrame:
    """Runs of consecutive seconds in which a shard gets more than ``limit`` requests.

    Per incident: its first second ``started``, length in ``seconds``, ``requests``,
    those over the allowance (``excess``), the busiest second's (``peak``), and the
    partition key with most of them, the least in byte order on a tie.

    Runs are found within buckets of ``bucket_s`` seconds. Only those that touch a
    bucket's border may go on in the next one, at most two per bucket, and are put
    together per shard; so no task goes through all seconds of a busy shard.
    """
    second = F.col("second")
    per_key = records.groupBy("shard_id", utc_second(F.col("arrival_ts")).alias("second"), "partition_key").agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("shard_id", "second"))
    over = per_key.withColumn("total", total).where(F.col("total") > limit).withColumn(
        "bucket", F.floor(second / bucket_s))
    place = F.dense_rank().over(Window.partitionBy("shard_id", "bucket").orderBy("second"))
    pieces = over.withColumn("run", second - place).groupBy("shard_id", "bucket", "run", "partition_key").agg(
        F.sum("n").alias("n"), F.min("second").alias("first"), F.max("second").alias("last"), F.max("total").alias("peak"))
    own = Window.partitionBy("shard_id", "bucket", "run")
    pieces = pieces.withColumn("first", F.min("first").over(own)).withColumn("last", F.max("last").over(own))

    low = F.col("bucket") * bucket_s
    at_border = (F.col("first") == low) | (F.col("last") == low + bucket_s - 1)
    inner = pieces.where(~at_border).withColumn("started", F.col("first"))
    border = pieces.where(at_border)
    along = Window.partitionBy("shard_id").orderBy("first")
    joined = F.col("first") == F.lag("last").over(along) + 1
    starts = border.select("shard_id", "first", "last").distinct().withColumn(
        "opens", F.when(F.coalesce(joined, F.lit(False)), None).otherwise(F.col("first")))
    starts = starts.select("shard_id", "first", F.last("opens", ignorenulls=True).over(along).alias("started"))
    whole = inner.unionByName(border.join(starts, ["shard_id", "first"]))

    per_key = whole.groupBy("shard_id", "started", "partition_key").agg(
        F.sum("n").alias("n"), F.max("last").alias("last"), F.max("peak").alias("peak"))
    busiest = F.min(F.struct((-F.col("n")).alias("less"), F.col("partition_key").alias("key")))
    found = per_key.groupBy("shard_id", "started").agg(
        F.sum("n").alias("requests"), (F.max("last") - F.col("started") + 1).alias("seconds"),
        F.max("peak").alias("peak"), busiest.alias("busiest"))
    return found.select(
        "shard_id", F.timestamp_seconds("started").alias("started"), "seconds", "requests",
        (F.col("requests") - limit * F.col("seconds")).alias("excess"), "peak",
        F.col("busiest.key").alias("busiest_key"), (-F.col("busiest.less") / F.col("requests")).alias("busiest_share"))


QUALITIES = ("480p", "720p", "1080p", "4K")


def viewer_experience(decoded: DataFrame) -> DataFrame:
    """Per UTC day and content item: viewers, plays, completions, errors, stalls with their
    time in ms, drops in quality, and stalls per play.

    Valid events with an id and a time count, each id by its first copy only.
    """
    fields = ["event_ts", "content_id", "user_id", "event_type", "buffer_duration_ms", "quality", "previous_quality"]
    events = decoded.where(F.col("valid") & F.col("event_id").isNotNull() & F.col("event_ts").isNotNull())
    first = events.groupBy("event_id").agg(F.min(F.struct("arrival_ts", "shard_id", "seq", *fields)).alias("e")).select("e.*")

    def rank(quality: str) -> Column:
        return F.when(F.col(quality).isin(*QUALITIES), F.array_position(F.lit(list(QUALITIES)), F.col(quality)))

    def of_type(event_type: str) -> Column:
        return F.col("event_type") == event_type

    stalled = F.when(of_type("buffer"), F.col("buffer_duration_ms"))
    return first.groupBy(utc_day(F.col("event_ts")).alias("day"), "content_id").agg(
        F.count_distinct("user_id").alias("viewers"), F.count_if(of_type("play")).alias("plays"),
        F.count_if(of_type("complete")).alias("completions"), F.count_if(of_type("error")).alias("errors"),
        F.count_if(of_type("buffer")).alias("stalls"), F.coalesce(F.sum(stalled), F.lit(0)).cast("long").alias("stall_ms"),
        F.count_if(of_type("quality_change") & (rank("quality") < rank("previous_quality"))).alias("quality_drops"),
    ).withColumn("stalls_per_play", F.try_divide("stalls", "plays"))


def viewing_sessions(decoded: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Viewing sessions by the times of each user's events: a new one begins after more
    than ``gap_s`` seconds without any.

    Valid events with an id, a user and a time count, each id by its first copy only.
    Events are first cut into pieces within each user and day, and only these, one row per
    piece and video, are put together per user.
    """
    fields = ["user_id", "event_ts", "content_id", "event_type"]
    events = decoded.where(F.col("valid") & F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
                           & F.col("event_ts").isNotNull())
    first = events.groupBy("event_id").agg(F.min(F.struct("arrival_ts", "shard_id", "seq", *fields)).alias("e"))
    timed = first.select("e.*").withColumn("at", F.unix_micros("event_ts")).withColumn(
        "day", utc_day(F.col("event_ts")))
    gap = gap_s * 1000000
    daily = Window.partitionBy("user_id", "day").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(daily) > gap, F.lit(True))
    is_error = F.col("event_type") == "error"
    pieces = (timed.withColumn("opens", opens.cast("int")).withColumn("piece", F.sum("opens").over(daily))
              .groupBy("user_id", "day", "piece", "content_id").agg(
                  F.min("at").alias("since"), F.max("at").alias("until"), F.count(F.lit(1)).alias("events"),
                  F.count_if(F.col("event_type") == "buffer").alias("stalls"), F.count_if(is_error).alias("errors"),
                  F.max(F.when(is_error, F.col("at"))).alias("last_error")))
    piece = Window.partitionBy("user_id", "day", "piece")
    per_user = Window.partitionBy("user_id").orderBy("begun")
    earlier = per_user.rangeBetween(Window.unboundedPreceding, -1)
    joined = (pieces.withColumn("begun", F.min("since").over(piece))
              .withColumn("before", F.max("until").over(earlier))
              .withColumn("started", F.max(F.when(F.coalesce(F.col("begun") - F.col("before") > gap, F.lit(True)),
                                                  F.col("begun"))).over(per_user)))
    return joined.groupBy("user_id", "started").agg(
        F.max("until").alias("ended"), F.sum("events").alias("events"),
        F.count_distinct("content_id").alias("videos"), F.sum("stalls").alias("stalls"),
        F.sum("errors").alias("errors"), F.max("last_error").alias("last_error")).select(
        "user_id", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"),
        "events", "videos", "stalls", "errors",
        F.coalesce(F.col("last_error") == F.col("ended"), F.lit(False)).alias("ended_on_error"))
