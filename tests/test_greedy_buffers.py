import datetime as dt
import random

import pytest

from quayside.operators.greedy_buffers import greedy_buffers
from quayside.plans import delivery_jobs as d


def brute_force(rows, max_bytes, interval_us):
    """Sequential buffering, one record at a time: rows are (shard, seq, ts_us, bytes)."""
    out = []
    for shard in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == shard), key=lambda r: r[1])
        no, cur = 0, None
        for _, seq, ts, b in mine:
            fits = cur is not None and cur["bytes"] + b <= max_bytes
            if fits and ts < cur["opened"] + interval_us:
                cur["bytes"] += b
                cur["records"] += 1
                cur["last"] = seq
                continue
            if cur is not None:
                out.append(cur)
            no += 1
            cur = {"shard": shard, "no": no, "records": 1, "bytes": b, "first": seq, "last": seq,
                   "opened": ts}
        if cur is not None:
            out.append(cur)
    return sorted((c["shard"], c["no"], c["records"], c["bytes"], c["first"], c["last"],
                   c["opened"]) for c in out)


def spark_rows(df):
    return sorted((r["shard_id"], r["buffer_no"], r["records"], r["bytes"], r["first_seq"],
                   r["last_seq"], int(r["opened"].replace(tzinfo=dt.timezone.utc).timestamp()
                                      * 1000000)) for r in df.collect())


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_brute_force_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = spark.read.parquet(f"{folder}/stream_records.parquet")
    raw = [(r["shard_id"], r["seq"], int(r["arrival_ts"].replace(tzinfo=dt.timezone.utc)
                                          .timestamp() * 1000000) // 1 * 1,
            len(r["data"]) if r["data"] is not None else 0) for r in recs.collect()]
    got = spark_rows(d.exact_delivery_buffers(spark, folder))
    assert got == brute_force(raw, 65536, 300 * 1000000)


def test_dense_traffic_across_chunks(spark):
    # Made-up traffic: bursts of many records per second with varied sizes, one
    # record larger than the limit, gaps, and a second shard.
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows, t = [], 0.0
    for i in range(3000):
        t += rng.choice([0.01, 0.02, 0.05, 0.5, 3.0]) if i % 700 else 40.0
        size = 5000 if i == 1234 else rng.randint(0, 400)
        rows.append(("s0" if i % 5 else "s1", i, base + dt.timedelta(seconds=t), b"x" * size))
    df = spark.createDataFrame(rows, "shard_id string, seq long, arrival_ts timestamp, data binary")
    got = spark_rows(greedy_buffers(df, max_bytes=2048, interval_s=5, chunk_s=30))
    raw = [(s, q, int(ts.timestamp() * 1000000), len(b)) for s, q, ts, b in rows]
    assert got == brute_force(raw, 2048, 5 * 1000000)


def test_dense_buffers_and_what_closed_them(spark, odd_folder):
    micros = "unix_micros(arrival_ts)"
    recs = spark.read.parquet(f"{odd_folder}/live_records.parquet").selectExpr("shard_id", "seq", micros, "octet_length(data)")
    expected = brute_force([tuple(r) for r in recs.collect()], 65536, 300 * 1000000)
    found = d.dense_delivery_buffers(spark, odd_folder).cache()
    assert spark_rows(found) == expected
    after = {(b[0], b[1] - 1): b[6] for b in expected}
    reasons = {(r["shard_id"], r["buffer_no"]): r["closed_by"] for r in found.collect()}
    for b in expected:
        opened = after.get(b[:2])
        assert reasons[b[:2]] == ("end" if opened is None else "time" if opened - b[6] >= 300 * 1000000 else "size")
    assert set(reasons.values()) == {"end", "time", "size"}
