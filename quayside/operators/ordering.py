"""Global ordering and dense numbering without funnelling rows into one task.

``global_rank`` numbers rows 1..N in a total order. A window with no partition
would move every row into a single task; instead the rows are range-sorted
across many partitions, each partition's row count is taken (one small row per
partition), running offsets are computed over those counts, and each row's rank
is its offset plus its position inside its partition.

``sequence_within`` numbers rows 1, 2, 3, ... inside each group in a given
order. Groups may be huge (one shard of a stream can hold a third of all
records), so each group is cut into bounded buckets that follow the order; the
buckets are numbered independently and shifted by the running count of the
buckets before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Sort globally by ``order`` and add a 1-based ``rank_col`` position.

    ``order`` must be a total order (break every tie), otherwise equal rows may
    swap positions between runs.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialise once so counting and numbering see the same partitioning.
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranked.withColumn(rank_col, (F.col("_offset") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_offset")
            .orderBy(rank_col))


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    bucket: Column, out_col: str) -> DataFrame:
    """Number rows 1, 2, ... within each ``keys`` group following ``order``.

    ``bucket`` must be non-decreasing along ``order`` inside a group (for
    example the hour of an arrival time, or a sequence number divided by a
    constant); it bounds how many rows one numbering task sees.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
                Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    left = keyed.alias("_l")
    right = offsets.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
                           F.col("_bucket").alias("_b"), "_offset").alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_k_{i}")) for i, k in enumerate(keys)]
    cond.append(F.col("_l._bucket").eqNullSafe(F.col("_b")))
    joined = left.join(right, cond).select("_l.*", "_offset")
    return (joined.withColumn(out_col, (F.col("_offset") + local).cast("long"))
            .drop("_bucket", "_offset"))
