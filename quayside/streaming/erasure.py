"""Erase users' playback events from the archive log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.delivery import with_event_id
from quayside.streaming.sinks import COMMIT_MARKER, write_once


def erase_users(spark: SparkSession, records: DataFrame, deliveries: DataFrame, users: Sequence[str],
                root: str) -> tuple[DataFrame, DataFrame]:
    """Write the archive log without the given users' events, and a report of the archive
    objects that must be rewritten. Returns (log, report).

    An event belongs to a user if one of their records carries its id. Payloads without an
    id stay, and the report counts them. ``root`` belongs to one erasure: a run that
    stopped is finished by running it again.
    """
    theirs = (with_event_id(records.where(F.col("partition_key").isin(*users))).where("event_id IS NOT NULL")
              .select("event_id", F.lit(True).alias("erased")).distinct())
    # Payloads without an id never match; joining them would gather them in one task.
    marked = (deliveries.where("event_id IS NOT NULL").join(theirs, "event_id", "left").fillna(False, ["erased"])
              .unionByName(deliveries.where("event_id IS NULL").withColumn("erased", F.lit(False))))
    report = marked.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if("erased").alias("erased"),
        F.count_if(~F.col("erased")).alias("remaining"),
        F.count_if(F.col("event_id").isNull()).alias("unidentified")).where("erased > 0")
    outputs = {"report": report, "log": marked.where("NOT erased").select(*deliveries.columns)}
    written = {name: write_once(spark, f"{root}/{name}", 0, lambda path, df=df: df.write.options(**COMMIT_MARKER)
                                .parquet(path)) for name, df in outputs.items()}
    return spark.read.parquet(written["log"]), spark.read.parquet(written["report"])
