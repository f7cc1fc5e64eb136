import os
import tempfile

import pytest

from compare import assert_matches_sql
from quayside.plans import warehouse_load as w

CASES = [
    (w.strict_orders_load, w.STRICT_ORDERS_LOAD_SQL),
    (w.tolerant_events_load, w.TOLERANT_EVENTS_LOAD_SQL),
    (w.customers_reload, w.CUSTOMERS_RELOAD_SQL),
    (w.typed_customers, w.TYPED_CUSTOMERS_SQL),
    (w.warehouse_csv_to_report, w.WAREHOUSE_REPORT_SQL),
    (w.promote_orders_zones, w.PROMOTED_ORDERS_SQL),
    (w.orders_bucketed, "SELECT * FROM purchases"),
    (w.events_sorted, "SELECT * FROM web_events"),
    (w.events_encoded, "SELECT * FROM web_events"),
    (w.customers_orders_colocated, w.COLOCATED_SQL),
    (w.orders_compression_advice, w.ORDERS_COMPRESSION_ADVICE_SQL),
    (w.designed_tables_layout, w.DESIGNED_TABLES_LAYOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, odd_folder, job, sql):
    assert_matches_sql(job(spark, odd_folder), odd_folder, sql)


def _lines(spark, rows, key="raw/orders/a.csv"):
    header = "order_id,customer_id,product,amount,order_date"
    data = [(key, 1, header)] + [(key, i + 2, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "object_key string, line_no int, line string")


def test_bucketed_join_has_no_exchange(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = w.customers_orders_colocated(spark, small_folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sorted_write_bounds_each_file(spark, small_folder):
    df = w.events_sorted(spark, small_folder)
    files = df.inputFiles()
    assert len(files) >= 1
    import pyarrow.parquet as pq
    ranges = []
    for f in files:
        meta = pq.ParquetFile(f.replace("file://", "")).metadata
        for g in range(meta.num_row_groups):
            col = [meta.row_group(g).column(i) for i in range(meta.num_columns)
                   if meta.row_group(g).column(i).path_in_schema == "event_timestamp"][0]
            if col.statistics is not None and col.statistics.has_min_max:
                ranges.append((col.statistics.min, col.statistics.max))
    assert ranges, "timestamp statistics must be present"
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_encoded_write_uses_dictionary_only_where_asked(spark, small_folder):
    df = w.events_encoded(spark, small_folder)
    import pyarrow.parquet as pq
    meta = pq.ParquetFile(df.inputFiles()[0].replace("file://", "")).metadata
    encodings = {meta.row_group(0).column(i).path_in_schema:
                 set(meta.row_group(0).column(i).encodings) for i in range(meta.num_columns)}
    assert any("DICTIONARY" in e for e in encodings["event_type"])
    assert not any("DICTIONARY" in e for e in encodings["event_id"])
    assert meta.row_group(0).column(0).compression == "ZSTD"
