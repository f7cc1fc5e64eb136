"""Physical table design: distribution, sort order and per-column encoding, plus
reports that profile columns and check a design against the data.

* ``write_distributed`` stores rows with equal keys in the same bucket of a
  catalog table (``bucketBy``). Two tables bucketed alike on the join key join
  without an exchange on either side.
* ``write_sorted`` range-partitions and sorts by a compound key, so each file
  and Parquet row group covers a narrow key range and its min/max statistics
  let scans skip it.
* ``write_encoded`` rewrites a table with one codec (zstd) and a chosen
  encoding per column: dictionary, delta, or plain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parquet switches per encoding label. RAW stores values without a dictionary; LZO is the
#: label for dictionary encoding; DELTA disables the dictionary under the v2
#: writer, which then delta-encodes integers and timestamps; ZSTD keeps the
#: writer's defaults. Every column shares the zstd codec.
ENCODING_DICTIONARY = {"RAW": "false", "LZO": "true", "DELTA": "false", "ZSTD": None}


def write_distributed(df: DataFrame, table: str, key: str, buckets: int, path: str,
                      sort_keys: Sequence[str] = (),
                      writer_options: Mapping[str, str] | None = None,
                      files_per_bucket: int = 4) -> DataFrame:
    """Write ``df`` as catalog table ``table`` at ``path``, bucketed on ``key``.

    The catalog records the bucket count, key and sort columns. Each bucket is dealt
    over ``files_per_bucket`` writers by a hash of the whole row, so a bucket has no
    more files than that and a hot key does not funnel through a single task.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(files_per_bucket))
    writer = df.repartition(buckets * files_per_bucket, bucket, part).write.mode("errorifexists").format("parquet").option("path", path)
    for k, v in (writer_options or {}).items():
        writer = writer.option(k, v)
    writer = writer.bucketBy(buckets, key)
    if sort_keys:
        writer = writer.sortBy(*sort_keys)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None,
                 writer_options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` ordered by the compound key ``keys`` (NULLs last).

    Each output file holds one key range, sorted inside, so Parquet min/max
    statistics on the leading key bound every file and row group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_last() for k in keys]
    writer = df.repartitionByRange(n, *order).sortWithinPartitions(*order).write
    for k, v in (writer_options or {}).items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def encoding_options(encodings: Mapping[str, str]) -> dict[str, str]:
    """Parquet writer options that realise per-column encodings."""
    opts = {"compression": "zstd", "parquet.writer.version": "v2"}
    for column, label in encodings.items():
        flag = ENCODING_DICTIONARY[label.upper()]
        if flag is not None:
            opts[f"parquet.enable.dictionary#{column}"] = flag
    return opts


def bytes_on_disk(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a metadata call, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def write_encoded(df: DataFrame, path: str, encodings: Mapping[str, str]) -> DataFrame:
    """Rewrite ``df`` at ``path`` with per-column encodings; values unchanged."""
    writer = df.write.mode("errorifexists")
    for k, v in encoding_options(encodings).items():
        writer = writer.option(k, v)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def colocated_join(left: DataFrame, right: DataFrame, key: str,
                   columns: Sequence[str]) -> DataFrame:
    """Inner equi-join of two tables bucketed alike on ``key``.

    With equal bucket counts Spark's planner sees both sides already hash
    partitioned on the key and plans the join with no exchange. The hint keeps it
    from sending a small side to every task instead.
    """
    return left.alias("l").join(right.hint("merge").alias("r"), F.col(f"l.{key}") == F.col(f"r.{key}")) \
        .select(*[F.col(f"l.{c}") if c in left.columns else F.col(f"r.{c}") for c in columns])


def suggested_encoding(name: str, data_type: T.DataType, key_columns: Sequence[str],
                       distinct_ratio_col: str = "distinct_ratio") -> F.Column:
    """First match wins: key column RAW; date, timestamp or integer DELTA;
    string with distinct/rows <= 0.1 LZO; otherwise ZSTD."""
    if name in key_columns:
        return F.lit("RAW")
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType,
                              T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lit("DELTA")
    if isinstance(data_type, T.StringType):
        return F.when(F.col(distinct_ratio_col) <= 0.1, "LZO").otherwise("ZSTD")
    return F.lit("ZSTD")


def compression_advice(df: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct values, mean byte width of
    strings and a suggested encoding. All columns are profiled in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.avg(F.octet_length(c)).alias(f"_w{i}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"_w{i}"))
    profile = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
            F.col(f"_d{i}").alias("distinct_count"),
            F.col(f"_w{i}").alias("avg_bytes")))
    long = profile.select(F.inline(F.array(*rows)))
    out = long.withColumn("distinct_ratio", F.col("distinct_count") / F.col("row_count"))
    suggestion = None
    for f in df.schema.fields:
        s = suggested_encoding(f.name, f.dataType, key_columns)
        suggestion = (F.when(F.col("column_name") == f.name, s) if suggestion is None
                      else suggestion.when(F.col("column_name") == f.name, s))
    return out.select("column_name", "data_type", "row_count", "null_count",
                      "distinct_count", "avg_bytes",
                      suggestion.alias("suggested_encoding"))


def table_design(spark: SparkSession, table: str) -> dict:
    """Bucket columns, bucket count, sort columns and properties from the catalog."""
    info = {r["col_name"]: r["data_type"] for r in
            spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}

    def names(text):
        if not text:
            return []
        return [s.strip().strip("`") for s in text.strip("[]").split(",") if s.strip()]

    props = {r["key"]: r["value"] for r in
             spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return {"bucket_columns": names(info.get("Bucket Columns")),
            "num_buckets": info.get("Num Buckets"),
            "sort_columns": names(info.get("Sort Columns")),
            "properties": props}


def key_skew(df: DataFrame, key: str | None) -> DataFrame:
    """row_count, key_groups (NULL one group), max_key_rows and skew of ``key``."""
    if key is None:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", F.lit(None).cast("long").alias("key_groups"),
            F.lit(None).cast("long").alias("max_key_rows"),
            F.lit(None).cast("double").alias("skew"))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").cast("long").alias("row_count"),
                       F.count(F.lit(1)).alias("key_groups"),
                       F.max("_n").alias("max_key_rows")).select(
        "row_count", "key_groups", "max_key_rows",
        (F.col("max_key_rows") / (F.col("row_count") / F.col("key_groups"))).alias("skew"))


def table_layout_report(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per designed table (label -> catalog table): distribution style and
    key, first two sort keys, encoded flag, and row count and key skew measured on
    the data."""
    parts = []
    for label, table in tables.items():
        design = table_design(spark, table)
        key = design["bucket_columns"][0] if design["bucket_columns"] else None
        sort = design["sort_columns"] or [
            s for s in design["properties"].get("quayside.sort_keys", "").split(",") if s]
        encoded = design["properties"].get("quayside.encoded", "false") == "true"
        measured = key_skew(spark.table(table), key)
        parts.append(measured.select(
            F.lit(label).alias("table_name"),
            F.lit("KEY" if key else "EVEN").alias("dist_style"),
            F.lit(key).cast("string").alias("dist_key"),
            F.lit(sort[0] if sort else None).cast("string").alias("sort_key_1"),
            F.lit(sort[1] if len(sort) > 1 else None).cast("string").alias("sort_key_2"),
            F.lit(encoded).alias("encoded"),
            "row_count", "key_groups", "max_key_rows", "skew"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
