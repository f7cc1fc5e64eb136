"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from quayside.session import scratch

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, most: int) -> Iterator[None]:
    """Rows go to Python workers in batches of about ``most`` bytes for what runs inside."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(most))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def stored(df: DataFrame, purpose: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return it as read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation, and
    values such as generated row numbers stay the same for every later use.
    ``batch_bytes`` bounds the batches that Python workers get: Spark and the worker each
    hold a batch several times over, which counts where texts are long.
    """
    path = scratch(df.sparkSession, purpose)
    with batches_of(df.sparkSession, batch_bytes) if batch_bytes else nullcontext():
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
