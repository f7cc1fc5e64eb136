"""Merge the small files that buffered delivery leaves in an hour-partitioned table.

The table lives in the catalog, and each of its partitions has a location of its own. A
partition's rows are written to a new folder first; then the catalog is pointed there,
one partition at a time. So readers find every partition complete whenever a run stops,
and a repeated run goes on with the partitions that are left. The small files stay where
they are, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.session import checkpoint_root
from quayside.streaming.sinks import COMMIT_MARKER
from quayside.streaming.telemetry import PARTITIONS

FILE_BYTES = 128 << 20
#: Files that one Spark job writes at most, unless a single partition needs more. Each is
#: one task. The partitions of a job are in use as soon as it ends.
FILES_PER_JOB = 4096
#: Room for files of a partition that get a little more than their share of its rows.
ROOM = 1.02


def partition_files(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Per partition: its ``points`` and ``files``, and the files that its data ``need``."""
    files = spark.table(table).groupBy(*PARTITIONS, "_metadata.file_path").agg(
        F.count(F.lit(1)).alias("points"), F.first("_metadata.file_size").alias("size"))
    size = F.sum("size")
    return files.groupBy(*PARTITIONS).agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("files"),
        F.when(size <= file_bytes, 1).otherwise(F.ceil(size * ROOM / file_bytes)).cast("int").alias("need"))


def merge_small_files(spark: SparkSession, table: str, folder: str,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each partition that has more files than its data need, below ``folder``.

    Merged data can turn out smaller than the files they came from, so this goes on until
    no partition has files to spare; a second run then finds nothing to do. Nothing else
    may write to the table meanwhile. Returns one row per partition: ``points``,
    ``files_before`` and ``files_after``.
    """
    checkpoint_root(spark)
    before = now = partition_files(spark, table, file_bytes).checkpoint()
    # One small row per hour with files to spare.
    while crowded := now.where("files > need").orderBy(*PARTITIONS).collect():
        for hours in _jobs(crowded):
            target = _write_merged(spark, table, hours, f"{folder}/merged-{uuid.uuid4().hex[:16]}")
            for hour in hours:
                use_folder(spark, table, hour, target)
            spark.catalog.refreshTable(table)
        now = partition_files(spark, table, file_bytes).checkpoint()
    return before.withColumnRenamed("files", "files_before").drop("points", "need").join(
        now.withColumnRenamed("files", "files_after"), PARTITIONS).select(
        *PARTITIONS, "points", "files_before", "files_after")


def use_folder(spark: SparkSession, table: str, hour: Row, folder: str) -> None:
    """Let readers of the table take one hour from its files below ``folder``."""
    spark.sql(f"ALTER TABLE {table} PARTITION (date='{hour['date']}', hour={hour['hour']}) "
              f"SET LOCATION '{folder}/date={hour['date']}/hour={hour['hour']}'")


def _jobs(crowded: list[Row]) -> Iterator[list[Row]]:
    job: list[Row] = []
    for hour in crowded:
        if job and sum(h["need"] for h in job) + hour["need"] > FILES_PER_JOB:
            yield job
            job = []
        job.append(hour)
    yield job


def _write_merged(spark: SparkSession, table: str, hours: list[Row], target: str) -> str:
    """Write the rows of some hours, each file by a task of its own."""
    places, files = [], 0
    for hour in hours:
        places.append((hour["date"], hour["hour"], files, hour["need"]))
        files += hour["need"]
    name = F.concat_ws("/", *PARTITIONS)
    rows = (spark.table(table).where(name.isin([f"{h['date']}/{h['hour']}" for h in hours]))
            .withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index")))
    # At most FILES_PER_JOB rows, so they may be broadcast.
    placed = rows.join(F.broadcast(spark.createDataFrame(places, "date date, hour int, _first int, _need int")), PARTITIONS)
    (placed.withColumn("_file", (F.col("_first") + F.pmod("_row", "_need")).cast("int"))
     .repartitionById(files, F.col("_file")).drop("_row", "_first", "_need", "_file")
     .write.options(**COMMIT_MARKER).partitionBy(*PARTITIONS).parquet(target))
    return target
