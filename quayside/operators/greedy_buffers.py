"""Exact size-or-time delivery buffers, as a buffering writer closes them.

Per shard, in sequence order, a record joins the open buffer when the buffer's
bytes plus its own stay within ``max_bytes`` and it arrived less than
``interval_s`` after the buffer opened; otherwise the buffer closes and the
record opens the next one. The rule is sequential, and where traffic is dense
two walks started at different records need never line up again, so the walk
cannot simply be restarted at arbitrary points. It is split three ways:

1. **Local exits.** A shard's records are cut into chunks of ``chunk_s``
   seconds of arrival time. A buffer lasts less than ``interval_s``, so the
   first buffer start inside a chunk (its *entry*) is one of the chunk's
   records arriving in its first ``interval_s`` seconds, or the first record
   after that. For every such candidate, one pass over the chunk (plus the
   first ``interval_s`` of the next chunk) finds where a walk entering there
   leaves the chunk: its *exit*, the next chunk's entry. Next-start pointers
   come from ``searchsorted`` on byte prefix sums and arrival times, and exits
   from following all pointers at once, twice as far each time, so a chunk costs
   O(n log n) whatever the number of candidates.
2. **Entries.** The true entries are the orbit of each shard's first record
   under entry -> exit. Pointer doubling over the (small) candidate table finds
   the orbit in log2(chunks) joins.
3. **Buffers.** Each chunk walks once from its true entry and emits its
   buffers; buffers are numbered per shard by running counts of earlier chunks.

No task ever holds more than one chunk of one shard plus ``interval_s`` of the
next chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.ordering import sequence_within
from quayside.session import checkpoint_root

MICROS = 1000000
#: Seconds of one shard's arrivals that a task holds. A shard that takes in 1,000
#: records a second has some 14 million records in them.
CHUNK_SECONDS = 4 * 3600

EXIT_SCHEMA = "shard_id string, entry_seq long, exit_seq long"
BUFFER_SCHEMA = ("shard_id string, chunk long, records long, bytes long, first_seq long, "
                 "last_seq long, opened_us long")


def _next_starts_function():
    """The next-start computation as a local function: grouped-map functions
    close over it, so it travels to executors with them by value."""

    def next_starts(ts: np.ndarray, b: np.ndarray, max_bytes: int,
                    interval_us: int) -> np.ndarray:
        """For every position, where the buffer opened there closes (next start)."""
        csum = np.cumsum(b)
        before = csum - b
        by_bytes = np.searchsorted(csum, before + max_bytes, side="right")
        by_time = np.searchsorted(ts, ts + interval_us, side="left")
        return np.maximum(np.minimum(by_bytes, by_time), np.arange(len(ts)) + 1)

    return next_starts


def _chunk_exits(max_bytes: int, interval_us: int):
    next_starts = _next_starts_function()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="mergesort")
        seq = pdf["seq"].to_numpy()
        own = pdf["own"].to_numpy()
        n_own = int(own.sum())
        nxt = next_starts(pdf["ts"].to_numpy(), pdf["b"].to_numpy(), max_bytes, interval_us)
        n = len(seq)
        exit_pos = nxt[:n_own].copy()
        inside = np.flatnonzero(exit_pos < n_own)
        while len(inside):
            exit_pos[inside] = exit_pos[exit_pos[inside]]
            inside = inside[exit_pos[inside] < n_own]
        cand = np.flatnonzero(pdf["candidate"].to_numpy()[:n_own])
        exits = pd.Series(seq[np.minimum(exit_pos[cand], n - 1)], dtype="Int64")
        return pd.DataFrame({"shard_id": pdf["shard_id"].iloc[0], "entry_seq": seq[cand],
                             "exit_seq": exits.mask(exit_pos[cand] >= n)})
    return run


def _chunk_buffers(max_bytes: int, interval_us: int):
    next_starts = _next_starts_function()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="mergesort")
        seq = pdf["seq"].to_numpy()
        ts = pdf["ts"].to_numpy()
        b = pdf["b"].to_numpy()
        n_own = int(pdf["own"].to_numpy().sum())
        nxt = next_starts(ts, b, max_bytes, interval_us)
        csum = np.concatenate([[0], np.cumsum(b)])
        pos = int(np.searchsorted(seq, pdf["entry_seq"].iloc[0]))
        rows = []
        while pos < n_own:
            end = int(min(nxt[pos], len(seq)))
            rows.append((end - pos, int(csum[end] - csum[pos]), int(seq[pos]),
                         int(seq[end - 1]), int(ts[pos])))
            pos = end
        out = pd.DataFrame(rows, columns=["records", "bytes", "first_seq", "last_seq",
                                          "opened_us"])
        out.insert(0, "chunk", int(pdf["chunk"].iloc[0]))
        out.insert(0, "shard_id", pdf["shard_id"].iloc[0])
        return out
    return run


def greedy_buffers(records: DataFrame, max_bytes: int = 65536, interval_s: int = 300,
                   chunk_s: int = CHUNK_SECONDS) -> DataFrame:
    """One row per buffer: shard_id, buffer_no, records, bytes, first_seq,
    last_seq, opened. ``chunk_s`` bounds what a task holds and does not change the
    result; take it shorter for busier shards."""
    spark = records.sparkSession
    checkpoint_root(spark)
    if chunk_s <= interval_s:
        raise ValueError("chunks must be longer than the buffer interval")
    interval_us, chunk_us = interval_s * MICROS, chunk_s * MICROS
    rows = records.select(
        "shard_id", "seq", F.unix_micros("arrival_ts").alias("ts"),
        F.coalesce(F.octet_length("data"), F.lit(0)).cast("long").alias("b")) \
        .withColumn("chunk", F.floor(F.col("ts") / chunk_us).cast("long"))
    rows = rows.checkpoint()

    # Per chunk: first record, first record after the window, neighbours.
    window_end = F.col("chunk") * chunk_us + interval_us
    chunks = rows.groupBy("shard_id", "chunk").agg(
        F.min("seq").alias("first_seq"),
        F.min(F.when(F.col("ts") >= window_end, F.col("seq"))).alias("after_window_seq"))
    by_shard = Window.partitionBy("shard_id").orderBy("chunk")
    chunks = (chunks.withColumn("prev_chunk", F.lag("chunk").over(by_shard))
              .withColumn("next_first_seq", F.lead("first_seq").over(by_shard))
              .withColumn("boundary_seq",
                          F.coalesce("after_window_seq", "next_first_seq"))).checkpoint()

    # Group rows: the chunk's own rows, its next chunk's first window, and the
    # boundary record right after that window.
    info = chunks.select("shard_id", "chunk", "prev_chunk", "after_window_seq")
    tagged = rows.join(info, ["shard_id", "chunk"])
    own = tagged.select("shard_id", "chunk", "seq", "ts", "b", F.lit(True).alias("own"),
                        ((F.col("ts") < window_end)
                         | (F.col("seq") == F.col("after_window_seq"))).alias("candidate"))
    window_rows = tagged.where(F.col("prev_chunk").isNotNull() & (F.col("ts") < window_end)) \
        .select("shard_id", F.col("prev_chunk").alias("chunk"), "seq", "ts", "b",
                F.lit(False).alias("own"), F.lit(False).alias("candidate"))
    boundaries = chunks.where(F.col("prev_chunk").isNotNull() & F.col("boundary_seq").isNotNull()) \
        .select("shard_id", F.col("boundary_seq").alias("seq"),
                F.col("prev_chunk").alias("group_chunk"))
    boundary_rows = rows.join(boundaries, ["shard_id", "seq"]).select(
        "shard_id", F.col("group_chunk").alias("chunk"), "seq", "ts", "b",
        F.lit(False).alias("own"), F.lit(False).alias("candidate"))
    groups = own.unionByName(window_rows).unionByName(boundary_rows).checkpoint()

    # 1. Exit of every candidate entry.
    exits = groups.groupBy("shard_id", "chunk").applyInPandas(
        _chunk_exits(max_bytes, interval_us), EXIT_SCHEMA).checkpoint()

    # 2. Orbit of each shard's first record under entry -> exit, by doubling.
    reached = rows.groupBy("shard_id").agg(F.min("seq").alias("seq")).checkpoint()
    most_chunks = chunks.groupBy("shard_id").count().agg(F.max("count")).collect()[0][0] or 1
    jump = exits.select("shard_id", F.col("entry_seq").alias("src"),
                        F.col("exit_seq").alias("dst"))
    for _ in range(max(1, math.ceil(math.log2(most_chunks + 1)))):
        moved = (reached.join(jump, (reached.shard_id == jump.shard_id)
                              & (reached.seq == jump.src))
                 .where(F.col("dst").isNotNull())
                 .select(reached.shard_id, F.col("dst").alias("seq")))
        reached = reached.unionByName(moved).distinct().checkpoint()
        a, b = jump.alias("a"), jump.alias("b")
        jump = (a.join(b, (F.col("a.shard_id") == F.col("b.shard_id"))
                       & (F.col("a.dst") == F.col("b.src")), "left")
                .select(F.col("a.shard_id").alias("shard_id"), F.col("a.src").alias("src"),
                        F.col("b.dst").alias("dst"))).checkpoint()

    # 3. Walk each chunk from its entry and number the buffers per shard.
    entries = (reached.join(own.select("shard_id", "seq", "chunk"), ["shard_id", "seq"])
               .select("shard_id", "chunk", F.col("seq").alias("entry_seq")))
    walk = groups.join(entries, ["shard_id", "chunk"])
    buffers = walk.groupBy("shard_id", "chunk").applyInPandas(
        _chunk_buffers(max_bytes, interval_us), BUFFER_SCHEMA)
    numbered = sequence_within(buffers, ["shard_id"], [F.col("first_seq")], F.col("chunk"),
                               "buffer_no")
    return numbered.select("shard_id", "buffer_no", "records", "bytes", "first_seq", "last_seq",
                           F.timestamp_micros("opened_us").alias("opened"))


def with_closing_reason(buffers: DataFrame, interval_s: int = 300) -> DataFrame:
    """Add ``closed_by``: ``time`` if the record that opened the shard's next buffer came
    ``interval_s`` or more after this one opened, else ``size``; ``end`` for the last one."""
    following = buffers.select("shard_id", (F.col("buffer_no") - 1).alias("buffer_no"), F.col("opened").alias("_next"))
    waited = F.unix_micros("_next") - F.unix_micros("opened")
    reason = F.when(waited.isNull(), "end").when(waited >= interval_s * MICROS, "time").otherwise("size")
    return buffers.join(following, ["shard_id", "buffer_no"], "left").withColumn("closed_by", reason).drop("_next")
