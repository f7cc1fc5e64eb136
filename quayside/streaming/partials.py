"""Incremental aggregation by per-batch partials.

A streaming job hands each micro-batch to a function that reduces it to
partial aggregates (counts, sums, maxima per window or key). The partials of
batch ``n`` are written as a new attempt under ``<root>/batch_id=<n>`` and
readers take one committed attempt per batch (see ``sinks``), so a batch
retried after a failure is counted once, and a restarted query resumes from
its checkpoint. Merging the partials (sum of sums, max of maxima) gives the
exact result over everything consumed so far. No state store is involved, so
state never grows with the key space and no watermark has to drop late rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.streaming.sinks import read_committed, write_parquet_attempt


def run_partials(stream: DataFrame,
                 reduce_batch: Callable[[DataFrame], DataFrame | dict[str, DataFrame]],
                 root: str, checkpoint: str, trigger_seconds: int | None = None):
    """Run ``stream`` through ``reduce_batch`` until no input is left (or, with
    ``trigger_seconds``, on a timer) and return the query handle.

    ``reduce_batch`` returns one DataFrame, written under ``root``, or a dict of
    named DataFrames, each written under ``root/<name>``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = reduce_batch(batch)
        parts = result if isinstance(result, dict) else {"": result}
        for name, df in parts.items():
            folder = f"{root}/{name}" if name else root
            write_parquet_attempt(df, folder, batch_id)

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame,
               reduce_batch: Callable[[DataFrame], DataFrame | dict[str, DataFrame]],
               root: str, checkpoint: str) -> None:
    """Consume everything available now and wait for it."""
    query = run_partials(stream, reduce_batch, root, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_partials(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    """All committed partials so far, with their ``batch_id``; ``empty_schema``
    (which should include ``batch_id long``) describes the result before any
    batch has run."""
    return read_committed(spark, root, empty_schema)
