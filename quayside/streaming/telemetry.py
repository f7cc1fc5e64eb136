"""Streaming telemetry conversion: JSON lines to hour-partitioned Parquet, with
dead letters for every line that fails the declared schema.

Every micro-batch is written from ``foreachBatch`` as a new attempt under its
own ``batch_id`` folder and readers use one committed attempt per batch (see
``sinks``): a retried batch is counted once, nothing is deleted, and a restart
on the same checkpoint continues after the last committed batch. Each batch is
parsed once and kept in memory for its writes. ``ingest`` writes the good rows
and the dead letters of a micro-batch together, and registers the batch's
partitions with a catalog table created before the first batch, so rows are
queryable as soon as they land.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.functions.telemetry import POINT_COLUMNS, POINT_SCHEMA, with_parsed_lines
from quayside.functions.timeparts import utc_day
from quayside.streaming.sinks import (COMMIT_MARKER, committed_attempts, read_committed,
                                     run_batches, write_batch, write_once,
                                     write_parquet_attempt)

PARTITIONS = ["date", "hour"]
POINTS_EMPTY = ("vehicle_id string, ts timestamp, latitude double, longitude double, "
                "speed double, received_ts timestamp, batch_id long, date date, hour int")
ATTEMPT_SCHEMA = POINTS_EMPTY.replace("batch_id long, ", "")
LETTER_SCHEMA = "line string, received_ts timestamp, reason string"
DEAD_EMPTY = f"{LETTER_SCHEMA}, batch_id long"
#: Ending of the folder beside a dead-letter store that holds its rewrites.
REWRITTEN = "_rewritten"
PLAN_SCHEMA = "upto long, batch long"


def with_hour_partitions(points: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour`` of the point's event time."""
    return points.withColumn("date", utc_day(F.col("ts"))).withColumn(
        "hour", F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).cast("int"))


def split_lines(lines: DataFrame, revised: bool = False) -> tuple[DataFrame, DataFrame]:
    """(good points, dead letters) of a batch or stream of lines."""
    return _split_parsed(with_parsed_lines(lines, revised))


def _split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = parsed.where(F.col("_t.good")).select(
        "_t.vehicle_id", "_t.ts", "_t.latitude", "_t.longitude", "_t.speed", "received_ts")
    dead = parsed.where(~F.col("_t.good")).select(
        "line", "received_ts", F.col("_t.reason").alias("reason"))
    return good, dead


def convert_to_parquet(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Stream the good points into Parquet under ``path``, partitioned by UTC
    date and hour, until no input is left."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_lines(batch).persist()
        try:
            good, _ = _split_parsed(parsed)
            write_batch(with_hour_partitions(good).withColumn("_order", F.col("ts")), batch_id,
                        path, PARTITIONS, "_order")
        finally:
            parsed.unpersist()

    run_batches(lines, handle, checkpoint)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Points written by ``convert_to_parquet`` or ``ingest``, without layout columns."""
    return read_committed(spark, path, POINTS_EMPTY).select(*POINT_COLUMNS)


def store_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """How often a dead-letter store was rewritten, and the last batch of the stream
    that the rewritten store took over (-1 for none)."""
    version = max(committed_attempts(spark, f"{path}{REWRITTEN}/remaining"), default=0)
    return version, _rewrite_plan(spark, path, version)["upto"] if version else -1


def read_dead_letters(spark: SparkSession, path: str, last_batch: int | None = None) -> DataFrame:
    """Dead letters in the store now: those that the last rewrite left, and those that
    the stream added since, up to its batch ``last_batch`` if given."""
    version, upto = store_version(spark, path)
    before = None if last_batch is None else last_batch + 1
    added = read_committed(spark, path, DEAD_EMPTY, before_batch=before).where(F.col("batch_id") > upto)
    columns = ["line", "received_ts", "reason"]
    if not version:
        return added.select(*columns)
    left = committed_attempts(spark, f"{path}{REWRITTEN}/remaining")[version]
    return spark.read.schema(LETTER_SCHEMA).parquet(left).unionByName(added.select(*columns))


def write_batch_split(batch: DataFrame, batch_id: int, good_path: str, dead_path: str,
                      catalog_table: str | None = None) -> None:
    """Write one micro-batch's good points and dead letters, replacing any earlier
    attempt of the same batch; then register the batch's partitions with
    ``catalog_table``, if given, so its rows are queryable at once."""
    parsed = with_parsed_lines(batch).persist()
    try:
        good, dead = _split_parsed(parsed)
        staged = with_hour_partitions(good).withColumn("_order", F.col("ts"))
        attempt = write_batch(staged, batch_id, good_path, PARTITIONS, "_order")
        write_parquet_attempt(dead, dead_path, batch_id)
    finally:
        parsed.unpersist()
    if catalog_table is not None:
        register_attempt(batch.sparkSession, catalog_table, batch_id, attempt)


def register_attempt(spark: SparkSession, catalog_table: str, batch_id: int,
                     attempt: str) -> None:
    """Add the (date, hour) partitions of one committed attempt to the catalog
    table, pointing at that attempt's folders only."""
    # One row per (date, hour) the batch touched: a handful per batch.
    hours = spark.read.schema(ATTEMPT_SCHEMA).parquet(attempt).select(*PARTITIONS).distinct().collect()
    specs = " ".join(
        f"PARTITION (batch_id={batch_id}, date='{r['date']}', hour={r['hour']}) "
        f"LOCATION '{attempt}/date={r['date']}/hour={r['hour']}'" for r in hours)
    if specs:
        spark.sql(f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {specs}")


def register_points_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Catalog table over the good points, partitioned by batch, date and hour;
    partitions are added per committed attempt by ``register_attempt``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POINT_SCHEMA.fields)
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.{table}
                  ({columns}, batch_id bigint, date date, hour int)
                  USING parquet PARTITIONED BY (batch_id, date, hour) LOCATION '{path}'""")


def ingest(spark: SparkSession, lines: DataFrame, good_path: str, dead_path: str,
           checkpoint: str, database: str, table: str) -> None:
    """Run the telemetry ingest over everything available and return when done.

    Restarting with the same ``checkpoint`` continues after the last committed
    batch.
    """
    register_points_table(spark, database, table, good_path)
    name = f"{database}.{table}"
    run_batches(lines, lambda b, i: write_batch_split(b, i, good_path, dead_path, name),
                checkpoint)
    spark.catalog.refreshTable(name)


def write_dead_letter_batches(lines: DataFrame, good_path: str, dead_path: str,
                              checkpoint: str) -> None:
    """Stream lines into good points and dead letters until no input is left."""
    run_batches(lines, lambda b, i: write_batch_split(b, i, good_path, dead_path), checkpoint)


def _rewrite_plan(spark: SparkSession, path: str, version: int) -> Row:
    """What rewrite ``version`` takes from the stream, and its batch in the points table."""
    plans = committed_attempts(spark, f"{path}{REWRITTEN}/plans")
    return spark.read.schema(PLAN_SCHEMA).parquet(plans[version]).first()


@dataclass(frozen=True)
class Rewrite:
    """A rewrite of the store at ``path`` whose lines are parsed and stored at ``parsed``."""

    path: str
    version: int
    batch: int
    parsed: str

    def lines(self, spark: SparkSession, good: bool) -> DataFrame:
        parsed = spark.read.schema(f"line string, good boolean, reason string, {POINTS_EMPTY.split(', batch_id')[0]}")
        return parsed.parquet(self.parsed).where(F.col("good") == good)


def begin_rewrite(spark: SparkSession, dead_path: str) -> Rewrite:
    """Parse all lines of the store under the revised layout, as a new rewrite.

    A rewrite that was begun but not finished is taken up again with the lines it had,
    so nothing that the stream adds meanwhile slips in between its outputs.
    """
    version, upto = store_version(spark, dead_path)
    root, version = f"{dead_path}{REWRITTEN}", version + 1
    newest = max(committed_attempts(spark, dead_path), default=upto)
    # Batches of the stream count up from 0; those of rewrites lie below.
    plan = spark.createDataFrame([(newest, -(uuid.uuid4().int >> 66) - 1)], PLAN_SCHEMA)
    write_once(spark, f"{root}/plans", version, lambda path: _write(plan, path))
    plan = _rewrite_plan(spark, dead_path, version)

    def parse(path: str) -> None:
        letters = read_dead_letters(spark, dead_path, plan["upto"]).select("line", "received_ts")
        _write(with_parsed_lines(letters, revised=True).select("line", "received_ts", "_t.*"), path)

    return Rewrite(dead_path, version, plan["batch"], write_once(spark, f"{root}/parsed", version, parse))


def append_recovered(spark: SparkSession, rewrite: Rewrite, good_path: str) -> DataFrame:
    """Add the points that a rewrite recovered to the Parquet table, once."""
    recovered = rewrite.lines(spark, True).select(*POINT_COLUMNS)
    write_once(spark, good_path, rewrite.batch, lambda path: _write(
        with_hour_partitions(recovered).repartitionByRange("ts"), path, PARTITIONS))
    return recovered


def replace_store(spark: SparkSession, rewrite: Rewrite) -> DataFrame:
    """Let the store hold only the lines that still fail. This ends the rewrite."""
    remaining = rewrite.lines(spark, False).select("line", "received_ts", "reason")
    write_once(spark, f"{rewrite.path}{REWRITTEN}/remaining", rewrite.version, lambda path: _write(remaining, path))
    return remaining


def _write(df: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
    df.write.mode("errorifexists").options(**COMMIT_MARKER).partitionBy(*partitions).parquet(path)


def reprocess_dead_letters(spark: SparkSession, dead_path: str, good_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the stored dead letters again under the revised layout.

    Recovered points are appended to the good Parquet table, and the store then holds
    only the lines still failing. The stream may go on adding dead letters to it. If a
    run stops anywhere, the next one finishes its work first, and every line is recovered
    once. One run at a time may rewrite a store. Returns (recovered, remaining).
    """
    rewrite = begin_rewrite(spark, dead_path)
    return append_recovered(spark, rewrite, good_path), replace_store(spark, rewrite)
