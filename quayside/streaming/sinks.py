"""Exactly-once micro-batch outputs that never delete anything.

``foreachBatch`` may run a batch again after a failure or a restart, with the
same input. Every attempt writes into a new folder,
``<root>/batch_id=<n>/attempt=<id>``, with Spark's job commit, which leaves a
``_SUCCESS`` marker only when the whole write succeeded. Readers take exactly
one committed attempt per batch id, so a batch retried after a partial write is
counted once, and files of failed attempts are simply never read.

Before a partitioned write, a batch is range-partitioned on a time column, so
each writer task holds a contiguous, evenly sized slice of time instead of one
task per hour (a busy hour would be a single task).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Writer option that makes the job commit leave ``_SUCCESS`` even where a
#: cluster turned the marker off; readers rely on it.
COMMIT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
#: Reader option for text whose lines end in a line feed only; a carriage return
#: belongs to the line.
ONE_LINE = {"lineSep": "\n"}
#: Ending of the folder beside an output that holds its merged batches.
COMPACTED = "_compacted"


def attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing batch ``batch_id`` under ``root``."""
    return f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:16]}"


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """batch id -> the one committed attempt folder that readers use (the
    smallest attempt name among those with a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in found:
        folder = status.getPath().getParent()
        batch = int(folder.getParent().getName().split("=", 1)[1])
        path = folder.toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return chosen


def read_committed(spark: SparkSession, root: str, schema: str, fmt: str = "parquet",
                   before_batch: int | None = None,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of the committed attempts under ``root`` (optionally only of batches
    before ``before_batch``), with ``batch_id`` and any inner partition columns. Batches
    that ``compact`` merged are read from their merged copy.
    ``schema`` is the declared schema with all of these columns, so batches without
    rows, and a root without batches, read as empty."""
    def wanted(folder: str) -> dict[int, str]:
        return {b: p for b, p in committed_attempts(spark, folder).items()
                if before_batch is None or b < before_batch}

    merged, single = wanted(f"{root}{COMPACTED}"), wanted(root)
    upto = max(merged, default=-1)
    sources = {f"{root}{COMPACTED}": [merged[upto]] if merged else [],
               root: [p for b, p in sorted(single.items()) if b < 0 or b > upto]}
    parts = [spark.read.format(fmt).schema(schema).options(**(options or {}))
             .option("basePath", base).load(paths).drop("attempt")
             for base, paths in sources.items() if paths]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def compact(spark: SparkSession, root: str, schema: str,
            merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a stream's Parquet batches so far into one, which readers take instead.

    ``merge`` turns their rows into fewer that mean the same to readers. Batches may be
    written meanwhile, and one that is retried after it was merged is not read again.
    The merged batches' own files stay. Batches with negative ids, which no stream
    numbers, are never merged.
    """
    newest = max(committed_attempts(spark, root), default=-1)
    if newest >= 0:
        rows = read_committed(spark, root, schema, before_batch=newest + 1)
        write_parquet_attempt(merge(rows.where("batch_id >= 0").drop("batch_id")), f"{root}{COMPACTED}", newest)


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_cols: Sequence[str],
                order_col: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> str:
    """Write one micro-batch attempt under ``path`` partitioned by
    ``partition_cols``; returns the attempt folder. ``order_col`` is used only
    to spread the writers and is not written."""
    target = attempt_path(path, batch_id)
    out = batch.repartitionByRange(F.col(order_col)).drop(order_col).write.mode("errorifexists")
    for k, v in {**COMMIT_MARKER, **(options or {})}.items():
        out = out.option(k, v)
    out.partitionBy(*partition_cols).format(fmt).save(target)
    return target


def write_parquet_attempt(df: DataFrame, root: str, batch_id: int) -> str:
    """Write an unpartitioned micro-batch output attempt; returns its folder."""
    target = attempt_path(root, batch_id)
    df.write.mode("errorifexists").options(**COMMIT_MARKER).parquet(target)
    return target


def write_once(spark: SparkSession, root: str, number: int, write: Callable[[str], None]) -> str:
    """Folder of the committed output ``number`` under ``root``; if there is none yet,
    ``write`` is called with a new folder. A job that stopped between several outputs
    may so be run again: those already written stay as they are."""
    done = committed_attempts(spark, root).get(number)
    if done is None:
        done = attempt_path(root, number)
        write(done)
    return done


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str) -> None:
    """Feed everything available to ``handle`` batch by batch, then return."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
