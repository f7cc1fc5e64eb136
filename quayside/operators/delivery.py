"""Delivery batching and delivery audits for the playback stream.

A buffering writer closes a file when it holds ``max_bytes`` or when its
interval ends. ``batch_for_delivery`` states that rule without sequential
state: a record's batch is ``(shard, interval window, bytes before it in that
window div max_bytes)``. The running byte count is a window function over one
shard's records in one interval, a group the shard's capacity bounds (1000
records per second times the interval), never a whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.payloads import archive_line, exactly_one_value, payload_text


def batch_assignment(records: DataFrame, max_bytes: int = 65536,
                     interval: str = "300 seconds") -> DataFrame:
    """Each record with ``window_start`` and ``batch_no`` of its delivery batch."""
    framed = records.withColumn("window_start", F.window("arrival_ts", interval).start) \
        .withColumn("_bytes", F.coalesce(F.octet_length("data"), F.lit(0)))
    before = F.coalesce(F.sum("_bytes").over(
        Window.partitionBy("shard_id", "window_start").orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return framed.withColumn("batch_no", F.floor(before / max_bytes).cast("long"))


def batch_summary(assigned: DataFrame) -> DataFrame:
    """One row per delivery batch: records, bytes and first and last sequence."""
    return (assigned.groupBy("shard_id", "window_start", "batch_no")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("long").alias("bytes"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def batch_key(assigned: DataFrame) -> F.Column:
    """A file-name-safe identifier of a record's delivery batch."""
    return F.concat_ws("-", F.col("shard_id"),
                       F.date_format("window_start", "yyyyMMdd'T'HHmmss"),
                       F.col("batch_no").cast("string"))


def write_batches(assigned: DataFrame, path: str, partition_cols=("batch",)) -> None:
    """Write one gzip text file per delivery batch (records in sequence order)."""
    out = assigned.withColumn("batch", batch_key(assigned))
    (out.repartition("batch").sortWithinPartitions("batch", "seq")
     .select(*[c for c in partition_cols if c != "batch"], "batch",
             archive_line(F.col("data")).alias("value"))
     .write.partitionBy(*partition_cols).option("compression", "gzip").text(path))


def with_event_id(records: DataFrame) -> DataFrame:
    """Add ``event_id`` of payloads that are one JSON object with a string ``event_id``,
    whatever their other fields; NULL for others.

    The id leaves through a one-row ``inline`` generator, as in ``with_decoded``, so that a
    filter on it is not pushed below and does not parse every payload several times more.
    """
    staged = (records.withColumn("_text", payload_text(F.col("data")))
              .withColumn("_digest", F.md5("_text"))
              .withColumn("_v", F.try_parse_json("_text")))
    kind = F.schema_of_variant(F.try_variant_get("_v", "$.event_id", "variant"))
    ok = (exactly_one_value(F.col("_text"), F.col("_digest"))
          & F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
          & F.coalesce(kind == "STRING", F.lit(False)))
    event_id = F.when(ok, F.try_variant_get("_v", "$.event_id", "string")).alias("event_id")
    return staged.select(*[F.col(f"`{c}`") for c in records.columns], F.inline(F.array(F.struct(event_id))))


def sent_event_ids(records: DataFrame) -> DataFrame:
    """Per event id, how many records carry it."""
    ids = with_event_id(records.select("data")).select("event_id")
    return ids.where(F.col("event_id").isNotNull()).groupBy("event_id") \
        .agg(F.count(F.lit(1)).alias("sent"))


def missing_events(identified: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The first record of each event that was sent but never delivered.

    Most events were delivered, so they are dropped before first copies are picked.
    Records and deliveries without an event id match nothing.
    """
    missing = identified.where(F.col("event_id").isNotNull()).join(
        deliveries.select("event_id"), "event_id", "left_anti")
    first = F.min(F.struct("arrival_ts", "shard_id", "seq", "partition_key", "data"))
    return missing.groupBy("event_id").agg(first.alias("r")).select(
        "event_id", "r.partition_key", "r.shard_id", "r.seq", "r.arrival_ts", "r.data")


def delivery_audit(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Check at-least-once delivery: distinct ids sent and delivered, sent ids
    never delivered, sent ids delivered more often than sent, delivered ids never
    sent, and archive rows without an id.

    Archive rows are counted per id with NULL as its own group; a NULL key never
    joins, so that group passes through the join alone and yields the count of
    unidentified rows in the same aggregation.
    """
    sent = sent_event_ids(records)
    delivered = deliveries.groupBy("event_id").agg(F.count(F.lit(1)).alias("delivered"))
    both = sent.join(delivered, "event_id", "full")
    known = F.col("event_id").isNotNull()
    return both.agg(
        F.count_if(F.col("sent").isNotNull()).alias("sent_ids"),
        F.count_if(known & F.col("delivered").isNotNull()).alias("delivered_ids"),
        F.count_if(F.col("sent").isNotNull() & F.col("delivered").isNull()).alias("missing"),
        F.count_if(F.col("sent").isNotNull() & (F.col("delivered") > F.col("sent")))
        .alias("duplicated"),
        F.count_if(known & F.col("sent").isNull()).alias("unexpected"),
        F.coalesce(F.sum(F.when(~known, F.col("delivered"))), F.lit(0)).cast("long")
        .alias("unidentified"))
