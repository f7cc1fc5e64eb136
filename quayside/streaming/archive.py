"""Archiving the playback stream: every payload, unchanged, as one line of gzip
text (line feeds escaped) under ``year=/month=/day=/hour=`` directories of its UTC arrival time.

Late and invalid payloads are archived like any other. Each micro-batch is
written as a new attempt under its own ``batch_id`` folder and readers take one
committed attempt per batch (see ``sinks``), so a restart on the same
checkpoint neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.payloads import archive_line, archived_payload
from quayside.functions.timeparts import utc_day
from quayside.streaming.sinks import ONE_LINE, read_committed, run_batches, write_batch

HOUR_PARTITIONS = ["year", "month", "day", "hour"]


def with_arrival_hour(records: DataFrame) -> DataFrame:
    """Add UTC ``year``, ``month``, ``day`` and ``hour`` of ``arrival_ts``."""
    day = utc_day(F.col("arrival_ts"))
    return (records.withColumn("year", F.year(day)).withColumn("month", F.month(day))
            .withColumn("day", F.dayofmonth(day))
            .withColumn("hour", F.pmod(F.floor(F.unix_seconds("arrival_ts") / 3600),
                                       F.lit(24)).cast("int")))


def archive_lines(records: DataFrame) -> DataFrame:
    """Payload text per record with its arrival hour and time."""
    return with_arrival_hour(records).select(
        *HOUR_PARTITIONS, "arrival_ts", archive_line(F.col("data")).alias("value"))


def archive_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    write_batch(archive_lines(batch), batch_id, path, HOUR_PARTITIONS, "arrival_ts", "text",
                {"compression": "gzip"})


def archive_stream(records: DataFrame, path: str, checkpoint: str) -> None:
    """Archive everything available on the stream, then return."""
    run_batches(records, lambda b, i: archive_batch(b, i, path), checkpoint)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived lines with their hour partition values."""
    lines = read_committed(spark, path, "value string, batch_id long, year int, month int, "
                                        "day int, hour int", fmt="text", options=ONE_LINE)
    return lines.select(*HOUR_PARTITIONS, archived_payload(F.col("value")).alias("payload"))
