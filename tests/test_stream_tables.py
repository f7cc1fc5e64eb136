from quayside.session import scratch
from quayside.streaming import dedup, monitor


def test_first_copies_stay_the_same_through_compaction(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/stream_records.parquet")
    root = scratch(spark, "compacted_events")
    source, table = f"{root}/source", f"{root}/table"
    for k in range(3):
        records.where(f"seq % 3 = {k}").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(records.schema).parquet(source)
        dedup.run_dedup(stream, table, f"{root}/checkpoint")
        before = set(dedup.read_table(spark, table).collect())
        dedup.compact_table(spark, table)
        after = dedup.read_table(spark, table)
        assert set(after.collect()) == before
        assert all("_compacted/" in file for file in after.inputFiles())
    dedup.merge_batch(records, 0, f"{root}/at_once")
    assert set(dedup.read_table(spark, f"{root}/at_once").collect()) == before


def test_running_total_is_reported_after_every_trigger(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/stream_records.parquet")
    root = scratch(spark, "total_on_a_timer")
    for k in range(3):
        records.where(f"seq % 3 = {k}").coalesce(1).write.mode("append").parquet(f"{root}/source")
    stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{root}/source"))
    query = monitor.start_running_total(stream, f"{root}/out", seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    totals = [r["total_records"] for r in monitor.running_total_reports(spark, f"{root}/out").orderBy("batch_id").collect()]
    assert len(totals) == 3 and totals == sorted(totals) and totals[-1] == records.count()
