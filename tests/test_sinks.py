import os

from quayside.session import scratch
from quayside.streaming.sinks import attempt_path, read_committed, write_parquet_attempt


def test_each_batch_is_read_from_one_committed_attempt(spark):
    root = scratch(spark, "attempts")
    rows = spark.createDataFrame([(1,), (2,)], "x long")
    write_parquet_attempt(rows, root, 0)
    write_parquet_attempt(rows, root, 0)  # a retry of batch 0 with the same rows
    write_parquet_attempt(spark.createDataFrame([(3,)], "x long"), root, 1)
    # A failed attempt: files written, no commit marker.
    broken = attempt_path(root, 2)
    spark.createDataFrame([(99,)], "x long").write.parquet(broken)
    os.remove(os.path.join(broken.replace("file:", ""), "_SUCCESS"))
    got = sorted(r["x"] for r in read_committed(spark, root, "x long, batch_id long").collect())
    assert got == [1, 2, 3]
    earlier = read_committed(spark, root, "x long, batch_id long", before_batch=1)
    assert sorted(r["x"] for r in earlier.collect()) == [1, 2]


def test_nothing_committed_gives_empty_rows(spark):
    root = scratch(spark, "no_attempts")
    assert read_committed(spark, root, "x long, batch_id long").count() == 0


def test_commit_marker_is_written_even_when_turned_off(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    before = conf.get(key)
    conf.set(key, "false")
    try:
        root = scratch(spark, "marker_off")
        write_parquet_attempt(spark.createDataFrame([(7,)], "x long"), root, 0)
        assert [r["x"] for r in read_committed(spark, root, "x long, batch_id long").collect()] \
            == [7]
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
