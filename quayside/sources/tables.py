"""Readers for the Parquet tables the jobs start from.

Each table lives at ``<folder>/<name>.parquet``. Readers return lazy DataFrames,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Bytes of files that a stream takes in one micro-batch. A backlog becomes several
#: batches, and a failure repeats one of them only.
BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read one named table of a folder as a streaming source, in micro-batches of
    at most ``batch_bytes`` or a single file.

    The file source needs a directory or a pattern; the braces make the path a
    pattern, which matches a table stored as one file and one stored as a
    directory of files alike.
    """
    sample = read_table(spark, folder, name)
    reader = spark.readStream.schema(sample.schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")
