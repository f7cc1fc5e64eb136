"""A sharded, append-only record log on files, with per-shard sequence numbers,
bounded polling and resumable consumption.

Layout: Parquet files under ``<log>/shard=<n>/``. Each record carries
``partition_key``, ``data``, ``arrival_ts``, ``old_seq`` (its sequence before
publishing, if any), ``shard`` and ``new_seq``; within a shard ``new_seq``
numbers records 1, 2, 3, ... in send order with no gap, and a later publish
continues after the shard's previous maximum. Readers list one shard
directory per shard, so shards are read in parallel and can be pruned.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.sharding import shard_of
from quayside.operators.ordering import sequence_within
from quayside.session import path_exists
from quayside.streaming.sinks import read_committed, write_parquet_attempt

LOG_SCHEMA = T.StructType([
    T.StructField("partition_key", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("old_seq", T.LongType()),
    T.StructField("new_seq", T.LongType()),
    T.StructField("shard", T.IntegerType()),
])
HOUR_MICROS = 3600 * 1000000
POSITIONS = "shard int, last_seq long"
#: Ending of the folder beside a log that holds the numbers each publish reached.
NOTED = "_positions"


def shard_positions(spark: SparkSession, log: str) -> DataFrame:
    """Highest sequence number per shard of the log (one row per shard).

    Each publish notes the numbers it reached beside the log. Of the log itself only rows
    beyond those are looked for, which file statistics rule out unless a publish stopped
    before it could note them.
    """
    if not path_exists(spark, log):
        return spark.createDataFrame([], POSITIONS)
    rows = spark.read.schema(LOG_SCHEMA).parquet(log)
    noted = {}
    if path_exists(spark, f"{log}{NOTED}"):
        notes = spark.read.schema(POSITIONS).parquet(f"{log}{NOTED}")
        noted = {r["shard"]: r["last_seq"] for r in notes.groupBy("shard").agg(F.max("last_seq").alias("last_seq")).collect()}
    # One part per shard, so that each shard's own number reaches its files.
    beyond = [rows.where(~F.col("shard").isin(list(noted)))]
    beyond += [rows.where((F.col("shard") == shard) & (F.col("new_seq") > last)) for shard, last in noted.items()]
    found = reduce(DataFrame.unionByName, [part.select("shard", F.col("new_seq").alias("last_seq")) for part in beyond])
    return (found.unionByName(spark.createDataFrame(list(noted.items()), POSITIONS))
            .groupBy("shard").agg(F.max("last_seq").alias("last_seq")))


def publish(spark: SparkSession, records: DataFrame, log: str, shards: int = 4) -> DataFrame:
    """Append ``records`` (``partition_key``, ``data``, ``arrival_ts`` and an
    optional ``seq``) to the log in send order: by arrival time, then the given
    sequence. Returns the published rows as numbered.

    Numbering is done in bounded pieces: the records of one shard and one hour
    of arrival are numbered locally and shifted by the count of the shard's
    earlier hours and by the shard's last sequence in the log, so a shard
    holding a large share of the traffic never sits in a single task.
    """
    old_seq = F.col("seq").cast("long") if "seq" in records.columns else F.lit(None).cast("long")
    keyed = records.select("partition_key", "data", "arrival_ts", old_seq.alias("old_seq"),
                           shard_of(F.col("partition_key"), shards).alias("shard"))
    numbered = sequence_within(
        keyed, ["shard"], [F.col("arrival_ts"), F.col("old_seq"), F.col("partition_key")],
        F.floor(F.unix_micros("arrival_ts") / HOUR_MICROS), "_local")
    # One row per shard: bounded, so broadcast.
    start = F.broadcast(shard_positions(spark, log))
    out = (numbered.join(start, "shard", "left")
           .withColumn("new_seq", F.coalesce(F.col("last_seq"), F.lit(0)) + F.col("_local"))
           .select(*[f.name for f in LOG_SCHEMA.fields]))
    staging = f"{log}_publishing/{uuid.uuid4().hex[:12]}"
    out.write.mode("errorifexists").parquet(staging)
    published = spark.read.schema(LOG_SCHEMA).parquet(staging)
    published.write.mode("append").partitionBy("shard").parquet(log)
    reached = published.groupBy("shard").agg(F.max("new_seq").alias("last_seq"))
    reached.coalesce(1).write.mode("append").parquet(f"{log}{NOTED}")
    return published


def read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def poll_index(log_rows: DataFrame, batch_limit: int, shard_col: str, seq_col: str,
               after: DataFrame | None = None) -> DataFrame:
    """Assign each record the 1-based poll that delivers it when every shard is
    polled in parallel for at most ``batch_limit`` records in sequence order,
    starting after the per-shard positions in ``after`` (``shard_col``,
    ``last_seq``) or from the oldest record."""
    rows = log_rows
    if after is not None:
        rows = (rows.join(F.broadcast(after), shard_col, "left")
                .where(F.col("last_seq").isNull() | (F.col(seq_col) > F.col("last_seq")))
                .drop("last_seq"))
    ranked = sequence_within(rows, [shard_col], [F.col(seq_col)],
                             F.floor(F.col(seq_col) / F.lit(1 << 20)), "_rank")
    return ranked.withColumn("poll", F.ceil(F.col("_rank") / batch_limit).cast("long")) \
        .drop("_rank")


def consume(spark: SparkSession, log_rows: DataFrame, start: str = "TRIM_HORIZON",
            batch_limit: int = 100, shard_col: str = "shard_id", seq_col: str = "seq",
            positions_at_start: DataFrame | None = None) -> DataFrame:
    """Records of a log with the poll that delivers them.

    ``TRIM_HORIZON`` reads from the oldest record. ``LATEST`` reads only what
    follows ``positions_at_start`` (the last sequence per shard when the reader
    started).
    """
    if start == "TRIM_HORIZON":
        return poll_index(log_rows, batch_limit, shard_col, seq_col)
    if start == "LATEST":
        if positions_at_start is None:
            raise ValueError("LATEST needs the positions at the reader's start")
        return poll_index(log_rows, batch_limit, shard_col, seq_col, positions_at_start)
    raise ValueError(f"unknown start position {start}")


def stream_log(spark: SparkSession, log: str, schema: T.StructType,
               files_per_trigger: int | None = None) -> DataFrame:
    """The log directory as a streaming source."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(log)


def copy_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str,
                after_batch=None) -> None:
    """Consume ``source`` into the Parquet folder ``sink`` from the stored read
    position in ``checkpoint`` until no input is left.

    Each micro-batch is written as a new attempt under ``sink/batch_id=<n>``;
    ``read_copied`` takes one committed attempt per batch, so a batch that
    failed after writing is written again and still read once. ``after_batch`` (if
    given) is called with the batch id after its data is written, e.g. to emit
    metrics; an exception there fails the query before the read position is
    committed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_parquet_attempt(batch, sink, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    query = (source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def read_copied(spark: SparkSession, sink: str, empty_schema: str) -> DataFrame:
    """The records ``copy_stream`` delivered to ``sink`` (one attempt per batch)."""
    return read_committed(spark, sink, empty_schema).drop("batch_id")
