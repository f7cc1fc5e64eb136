"""Merge an export of delimited text files into a table that is already loaded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.catalog_tables import switch_table
from quayside.sources.csv_lines import parse_lines
from quayside.sources.specs import TableSpec


def merge_export(spark: SparkSession, name: str, current: DataFrame, lines: DataFrame, spec: TableSpec,
                 prefix: str, key: str, root: str, max_errors: int = 100) -> DataFrame:
    """Update ``current`` from an export and publish the result as catalog table ``name``.

    Rows whose ``key`` is in the export are replaced by its values, new keys are added,
    and all other rows stay, those without a key included. Each file is a load of its own:
    with ``max_errors`` or more bad lines, a line without a key among them, it contributes
    nothing. A key on several good lines takes the one in the last file, then the last line.

    Under ``root`` each run writes ``rejects-*``, the bad lines with their reason, and
    ``files-*``, good and bad lines of every file and whether it was taken. The table is
    switched once the merged version is complete; until then readers see the old one.
    Merging the same export again changes nothing.
    """
    run = uuid.uuid4().hex[:12]
    parsed = parse_lines(lines, spec, prefix).withColumn(
        "reason", F.coalesce("reason", F.when(F.col(key).isNull(), F.lit(f"{key} is empty"))))
    parsed.withColumn("good", F.col("reason").isNull()).write.partitionBy("good").parquet(f"{root}/staging-{run}")
    staged = spark.read.schema(parsed.schema.add("good", "boolean")).parquet(f"{root}/staging-{run}")
    staged.where("NOT good").select("object_key", "line_no", "line", "reason").write.parquet(f"{root}/rejects-{run}")
    files = staged.groupBy("object_key").agg(F.count_if("good").alias("good_lines"), F.count_if(~F.col("good")).alias("bad_lines"))
    files.withColumn("loaded", F.col("bad_lines") < max_errors).write.parquet(f"{root}/files-{run}")

    failed = spark.read.parquet(f"{root}/files-{run}").where("NOT loaded").select("object_key")
    values = F.struct("object_key", "line_no", *[c for c in spec.names if c != key])
    exported = (staged.where("good").join(failed, "object_key", "left_anti")
                .groupBy(key).agg(F.max(values).alias("v")).select(key, "v.*").select(*spec.names))
    kept = current.select(*spec.names).join(exported.select(key), key, "left_anti").select(*spec.names)
    version = f"{root}/version-{run}"
    kept.unionByName(exported).write.parquet(version)
    return switch_table(spark, name, version, spec)
