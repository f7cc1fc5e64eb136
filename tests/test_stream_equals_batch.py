from compare import assert_matches_sql
from quayside.plans import stream_reports
from quayside.session import scratch
from quayside.streaming import monitor


def test_dashboard_over_several_batches_and_a_restart_equals_batch(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/stream_records.parquet")
    root = scratch(spark, "dashboard_batches")
    source, out = f"{root}/source", f"{root}/out"
    # Three files interleaved by sequence, so one shard-second can straddle
    # micro-batches; the first two are consumed, then the job restarts.
    for k in range(3):
        records.where(f"seq % 3 = {k}").coalesce(1).write.mode("append").parquet(source)
        if k == 1:
            stream = spark.readStream.schema(records.schema) \
                .option("maxFilesPerTrigger", 1).parquet(source)
            monitor.stream_dashboard(spark, stream, out)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1) \
        .parquet(source)
    result = monitor.stream_dashboard(spark, stream, out)
    assert_matches_sql(result, small_folder, stream_reports.STREAM_DASHBOARD_SQL)
