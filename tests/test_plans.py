"""Plan properties the jobs rely on at scale."""

import re

from quayside.plans import stream_reports, telemetry_jobs, warehouse_load, warehouse_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushes_its_filter(spark, small_folder):
    plan = plan_of(warehouse_reports.customer_lookup(spark, small_folder))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,5)]" in plan


def test_time_filter_is_pushed_and_columns_pruned(spark, small_folder):
    plan = plan_of(warehouse_reports.web_event_type_stats_since(spark, small_folder))
    assert "GreaterThanOrEqual(event_timestamp" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "session_id" not in schema and "event_id" not in schema


def test_orders_are_aggregated_before_the_spend_join(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = warehouse_reports.active_customer_spend_report(spark, small_folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_at = plan.index("Join")
    below = plan[join_at:]
    # The orders side reaches the join already aggregated per customer.
    assert "HashAggregate(keys=[customer_id" in below


def test_per_key_windows_are_bucketed(spark, small_folder):
    plan = plan_of(stream_reports.key_order_audit(spark, small_folder))
    windows = re.findall(r"Window \[[^\n]*\], \[([^\]]*)\]", plan)
    assert windows, plan
    assert all("_b" in keys or "partition_key" not in keys for keys in windows)


def test_order_audit_reads_its_records_once(spark, small_folder):
    plan = plan_of(stream_reports.key_order_audit(spark, small_folder))
    assert len(re.findall(r"FileScan", plan)) == 1


def test_colocated_join_moves_nothing_and_follows_the_bucket_count(spark, small_folder):
    joined = warehouse_load.customers_orders_colocated(spark, small_folder, buckets=5)
    assert "Exchange" not in plan_of(joined)
    assert joined.rdd.getNumPartitions() == 5


def test_telemetry_scan_prunes_partitions_and_columns(spark, small_folder):
    plan = plan_of(telemetry_jobs.telemetry_scan(spark, small_folder))
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "ReadSchema: struct<vehicle_id:string,ts:timestamp,speed:double>" in plan
