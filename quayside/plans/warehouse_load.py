"""Warehouse loading and design jobs.

The CSV exports arrive as raw lines in ``csv_rows``; the loaded tables
``accounts``, ``purchases`` and ``web_events`` are the typed copies. Every job
writes into a fresh folder under the session's checkpoint folder and returns
what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import layout, reports
from quayside.session import scratch, table_name, use_utc
from quayside.sources.catalog_tables import reload_table, typed_table
from quayside.sources.csv_lines import (LoadFailed, field_errors, field_errors_sql, lines_sql,
                                         load_csv, load_csv_tolerant)
from quayside.sources.merge import merge_export
from quayside.sources.specs import CUSTOMERS, EVENTS, EXPORT_PREFIX, ORDERS, TableSpec
from quayside.sources.tables import read_table

ERROR_BUDGET = 100
#: Buckets of a designed table unless the job says otherwise. A bucket is read by one
#: task, so take as many as give each some hundred megabytes.
BUCKETS = 8


def typed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table conformed to its declared spec; over-long names or
    countries go to a rejects output."""
    root = scratch(spark, "typed_customers")
    return typed_table(read_table(spark, folder, "accounts"), CUSTOMERS,
                       f"{root}/table", f"{root}/rejects")


def strict_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of the orders export; any bad line fails the whole load."""
    use_utc(spark)
    root = scratch(spark, "orders_load")
    return load_csv(spark, read_table(spark, folder, "csv_rows"), ORDERS,
                    EXPORT_PREFIX["orders"], f"{root}/table", f"{root}/staging")


def tolerant_events_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load of the events export within a budget of 100 bad lines."""
    use_utc(spark)
    root = scratch(spark, "events_load")
    result = load_csv_tolerant(spark, read_table(spark, folder, "csv_rows"), EVENTS,
                               EXPORT_PREFIX["events"], f"{root}/table",
                               f"{root}/rejects", f"{root}/staging", ERROR_BUDGET)
    return result.good


def customers_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable full refresh of the customers table from its export."""
    use_utc(spark)
    root = scratch(spark, "customers_reload")
    name = table_name("customers")
    return reload_table(spark, name, read_table(spark, folder, "csv_rows"), CUSTOMERS,
                        EXPORT_PREFIX["customers"], root, ERROR_BUDGET)


def customers_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded customers updated from the customers export, new ones added."""
    use_utc(spark)
    return merge_export(spark, table_name("customers"), read_table(spark, folder, "accounts"),
                        read_table(spark, folder, "csv_rows"), CUSTOMERS, EXPORT_PREFIX["customers"],
                        "customer_id", scratch(spark, "customers_merge"), ERROR_BUDGET)


def event_field_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the events export that an external table over it reads as NULL, and why."""
    use_utc(spark)
    return field_errors(read_table(spark, folder, "csv_rows"), EVENTS, EXPORT_PREFIX["events"])


def orders_bucketed(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """The orders table stored bucketed on customer_id."""
    root = scratch(spark, "orders_bucketed")
    return layout.write_distributed(read_table(spark, folder, "purchases"),
                                    table_name("orders_bucketed"), "customer_id",
                                    buckets, f"{root}/table")


def events_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The web events rewritten in (event_timestamp, event_type) order."""
    root = scratch(spark, "events_sorted")
    return layout.write_sorted(read_table(spark, folder, "web_events"), f"{root}/table",
                               list(EVENTS.sort_keys))


def events_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """The web events rewritten with their declared per-column encodings; bytes
    before and after are written beside the table."""
    root = scratch(spark, "events_encoded")
    out = layout.write_encoded(read_table(spark, folder, "web_events"), f"{root}/table",
                               EVENTS.encodings)
    before = layout.bytes_on_disk(spark, f"{folder.rstrip('/')}/web_events.parquet")
    after = layout.bytes_on_disk(spark, f"{root}/table")
    spark.createDataFrame([(before, after)], "bytes_before long, bytes_after long") \
        .write.parquet(f"{root}/bytes")
    return out


def customers_orders_colocated(spark: SparkSession, folder: str,
                               buckets: int = BUCKETS) -> DataFrame:
    """Join of customers and orders both bucketed alike on customer_id."""
    root = scratch(spark, "colocated")
    customers = layout.write_distributed(read_table(spark, folder, "accounts"),
                                         table_name("customers_bucketed"), "customer_id",
                                         buckets, f"{root}/customers")
    orders = layout.write_distributed(read_table(spark, folder, "purchases"),
                                      table_name("orders_bucketed"), "customer_id",
                                      buckets, f"{root}/orders")
    return layout.colocated_join(customers, orders, "customer_id",
                                 ["customer_id", "customer_name", "order_id", "amount",
                                  "order_date"])


COLOCATED_SQL = """
SELECT a.customer_id, a.customer_name, p.order_id, p.amount, p.order_date
FROM accounts a JOIN purchases p ON a.customer_id = p.customer_id
"""


def customer_profile_table(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Customers with their orders and web activity, stored bucketed on customer_id."""
    profiles = reports.customer_profiles(*[read_table(spark, folder, t) for t in ("accounts", "purchases", "web_events")])
    return layout.write_distributed(profiles, table_name("customer_profiles"), "customer_id", buckets,
                                    f"{scratch(spark, 'customer_profiles')}/table")


CUSTOMER_PROFILES_SQL = """
WITH a AS (SELECT customer_id, min(customer_name) AS customer_name, min(country) AS country, min(signup_date) AS signup_date
           FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1),
o AS (SELECT customer_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent, min(order_date) AS first_order,
             max(order_date) AS last_order FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
w AS (SELECT user_id AS customer_id, count(*) AS n, count(DISTINCT session_id) AS s, max(event_timestamp) AS last_seen
      FROM (SELECT DISTINCT * FROM web_events) GROUP BY 1)
SELECT customer_id, customer_name, country, signup_date, coalesce(o.n, 0) AS orders, total_spent, first_order, last_order,
       coalesce(w.n, 0) AS web_events, coalesce(s, 0) AS web_sessions, last_seen
FROM a LEFT JOIN o USING (customer_id) LEFT JOIN w USING (customer_id)
"""


def orders_compression_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile and encoding advice for the orders table."""
    return layout.compression_advice(read_table(spark, folder, "purchases"),
                                     ["order_id", "customer_id"])


ORDERS_COMPRESSION_ADVICE_SQL = """
WITH p AS (SELECT * FROM purchases), n AS (SELECT count(*) AS r FROM p)
SELECT 'order_id' AS column_name, 'bigint' AS data_type, n.r AS row_count,
       n.r - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       CAST(NULL AS DOUBLE) AS avg_bytes, 'RAW' AS suggested_encoding FROM p, n GROUP BY n.r
UNION ALL
SELECT 'customer_id', 'bigint', n.r, n.r - count(customer_id), count(DISTINCT customer_id),
       NULL, 'RAW' FROM p, n GROUP BY n.r
UNION ALL
SELECT 'product', 'string', n.r, n.r - count(product), count(DISTINCT product),
       avg(octet_length(encode(product))),
       CASE WHEN count(DISTINCT product) <= 0.1 * n.r THEN 'LZO' ELSE 'ZSTD' END
FROM p, n GROUP BY n.r
UNION ALL
SELECT 'amount', 'decimal(10,2)', n.r, n.r - count(amount), count(DISTINCT amount),
       NULL, 'ZSTD' FROM p, n GROUP BY n.r
UNION ALL
SELECT 'order_date', 'date', n.r, n.r - count(order_date), count(DISTINCT order_date),
       NULL, 'DELTA' FROM p, n GROUP BY n.r
"""


def _empty(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema())


def design_tables(spark: SparkSession, loaded: dict[str, DataFrame], root: str,
                  buckets: int = BUCKETS) -> dict[str, str]:
    """Write each loaded table bucketed on its distribution key, sorted on its
    sort keys and encoded; return label -> catalog table."""
    names = {}
    for spec in (CUSTOMERS, ORDERS, EVENTS):
        name = table_name(f"designed_{spec.name}")
        layout.write_distributed(loaded[spec.name], name, spec.dist_key, buckets,
                                 f"{root}/designed/{spec.name}", spec.sort_keys,
                                 layout.encoding_options(spec.encodings))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ("
                  f"'quayside.encoded'='true', "
                  f"'quayside.sort_keys'='{','.join(spec.sort_keys)}')")
        names[spec.name] = name
    return names


def designed_tables_layout(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Design report of the three loaded tables after writing them with their
    distribution key, sort keys and encodings."""
    root = scratch(spark, "designed_layout")
    loaded = {"customers": read_table(spark, folder, "accounts"),
              "orders": read_table(spark, folder, "purchases"),
              "events": read_table(spark, folder, "web_events")}
    return layout.table_layout_report(spark, design_tables(spark, loaded, root, buckets))


DESIGNED_TABLES_LAYOUT_SQL = """
WITH k AS (
  SELECT 'customers' AS t, customer_id AS k, count(*) AS n FROM accounts GROUP BY 2
  UNION ALL SELECT 'orders', customer_id, count(*) FROM purchases GROUP BY 2
  UNION ALL SELECT 'events', user_id, count(*) FROM web_events GROUP BY 2)
SELECT t AS table_name, 'KEY' AS dist_style,
       CASE t WHEN 'events' THEN 'user_id' ELSE 'customer_id' END AS dist_key,
       CASE t WHEN 'customers' THEN 'signup_date' WHEN 'orders' THEN 'order_date'
              ELSE 'event_timestamp' END AS sort_key_1,
       CASE t WHEN 'events' THEN 'event_type' END AS sort_key_2,
       true AS encoded, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS key_groups,
       max(n) AS max_key_rows, max(n) / (sum(n) / count(*)) AS skew
FROM k GROUP BY t
"""


def load_all_exports(spark: SparkSession, lines: DataFrame, root: str,
                     budget: int = ERROR_BUDGET) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the three exports, each within its own budget. A dataset over budget
    loads nothing; the status table says which and how many lines were bad."""
    loaded, status = {}, []
    for spec in (CUSTOMERS, ORDERS, EVENTS):
        try:
            result = load_csv_tolerant(
                spark, lines, spec, EXPORT_PREFIX[spec.name],
                f"{root}/loaded/{spec.name}", f"{root}/rejects/{spec.name}",
                f"{root}/staging/{spec.name}", budget)
            loaded[spec.name] = result.good
            status.append((spec.name, result.bad_lines, True))
        except LoadFailed as failure:
            loaded[spec.name] = _empty(spark, spec)
            status.append((spec.name, failure.bad_lines, False))
    status_df = spark.createDataFrame(status, "dataset string, bad_lines long, loaded boolean")
    status_df.write.parquet(f"{root}/load_status")
    return loaded, spark.read.parquet(f"{root}/load_status")


def warehouse_csv_to_report(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Whole warehouse job: load the three exports within the error budget, write
    them designed (distributed, sorted, encoded), audit row counts and publish
    the customer spend report."""
    use_utc(spark)
    root = scratch(spark, "warehouse")
    loaded, _ = load_all_exports(spark, read_table(spark, folder, "csv_rows"), root)
    tables = design_tables(spark, loaded, root, buckets)
    reports.row_count_audit({label: spark.table(t) for label, t in tables.items()}) \
        .write.parquet(f"{root}/audit")
    report = reports.customer_spend(spark.table(tables["customers"]),
                                    spark.table(tables["orders"]))
    report.write.parquet(f"{root}/report")
    return report


def promote_orders_zones(spark: SparkSession, folder: str, since: str = "2024-01-15") -> DataFrame:
    """Move the orders export through the zones: raw lines kept unchanged, then
    the processed (validated) table with rejects, then the curated daily revenue
    report, which is returned."""
    use_utc(spark)
    root = scratch(spark, "zones")
    lines = read_table(spark, folder, "csv_rows").where(
        F.col("object_key").startswith(EXPORT_PREFIX["orders"]))
    lines.write.parquet(f"{root}/raw")
    raw = spark.read.parquet(f"{root}/raw")
    processed = load_csv_tolerant(spark, raw, ORDERS, EXPORT_PREFIX["orders"],
                                  f"{root}/processed", f"{root}/processed_rejects",
                                  f"{root}/staging", ERROR_BUDGET)
    reports.daily_revenue(processed.good, since).write.parquet(f"{root}/curated")
    return spark.read.parquet(f"{root}/curated")


def _good_rows_sql(spec: TableSpec, budget: int | None) -> str:
    """Good rows of one export; with a budget, none once bad lines reach it."""
    parsed = lines_sql(spec, EXPORT_PREFIX[spec.name])
    limit = 1 if budget is None else budget
    return (f"WITH parsed AS ({parsed}) SELECT {', '.join(spec.names)} FROM parsed "
            f"WHERE good AND (SELECT count(*) FROM parsed WHERE NOT good) < {limit}")


STRICT_ORDERS_LOAD_SQL = _good_rows_sql(ORDERS, None)
TOLERANT_EVENTS_LOAD_SQL = _good_rows_sql(EVENTS, ERROR_BUDGET)
CUSTOMERS_RELOAD_SQL = _good_rows_sql(CUSTOMERS, ERROR_BUDGET)

EVENT_FIELD_ERRORS_SQL = field_errors_sql(EVENTS, EXPORT_PREFIX["events"])

CUSTOMERS_MERGE_SQL = f"""
WITH p AS (SELECT *, good AND customer_id IS NOT NULL AS fine
           FROM ({lines_sql(CUSTOMERS, EXPORT_PREFIX["customers"])})),
e AS (SELECT * FROM p WHERE fine AND object_key NOT IN (
        SELECT object_key FROM p GROUP BY 1 HAVING count(*) FILTER (WHERE NOT fine) >= {ERROR_BUDGET})
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY object_key DESC, line_no DESC) = 1)
SELECT {', '.join(CUSTOMERS.names)} FROM e
UNION ALL SELECT {', '.join(CUSTOMERS.names)} FROM accounts
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM e)
"""

WAREHOUSE_REPORT_SQL = f"""
WITH c AS ({_good_rows_sql(CUSTOMERS, ERROR_BUDGET)}),
     o AS ({_good_rows_sql(ORDERS, ERROR_BUDGET)})
SELECT c.customer_name, count(o.order_id) AS orders_count,
       CAST(sum(o.amount) AS DECIMAL(20,2)) AS total_spent
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name
"""

PROMOTED_ORDERS_SQL = f"""
WITH o AS ({_good_rows_sql(ORDERS, ERROR_BUDGET)})
SELECT order_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS daily_revenue
FROM o WHERE order_date >= DATE '2024-01-15' GROUP BY order_date
"""

TYPED_CUSTOMERS_SQL = """
SELECT * FROM accounts
WHERE coalesce(strlen(customer_name), 0) <= 100 AND coalesce(strlen(country), 0) <= 50
"""
