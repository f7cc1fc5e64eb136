"""Warehouse report jobs over the loaded tables ``accounts``, ``purchases`` and
``web_events``.

Each job is a function of ``(spark, folder)`` that reads the tables it needs
from the folder, applies an operator with the report's parameters and returns
the result. The SQL constants state the same results in plain SQL over the
same tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import behaviour, integrity, reports
from quayside.session import scratch, use_utc
from quayside.sources.tables import read_table

#: Parameters of the standard reports.
LOOKUP_CUSTOMER_ID = 5
REPORT_SINCE_DATE = "2024-01-15"
EVENTS_SINCE = "2024-03-15"
COUNTRY_LIST = ("Ghana", "Kenya", "Japan")
FUNNEL = {"viewed": "page_view", "clicked": "click_button", "submitted": "form_submit", "purchased": "purchase"}
TABLE_LABELS = {"customers": "accounts", "orders": "purchases", "events": "web_events"}


def customer_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reports.customer_spend(read_table(spark, folder, "accounts"),
                                  read_table(spark, folder, "purchases"))


CUSTOMER_SPEND_SQL = """
SELECT a.customer_name, count(p.order_id) AS orders_count,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_spent
FROM accounts a LEFT JOIN purchases p ON a.customer_id = p.customer_id
GROUP BY a.customer_id, a.customer_name
ORDER BY total_spent DESC NULLS FIRST, a.customer_id NULLS LAST, a.customer_name NULLS LAST
"""


def active_customer_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reports.active_customer_spend(read_table(spark, folder, "accounts"),
                                         read_table(spark, folder, "purchases"))


ACTIVE_CUSTOMER_SPEND_SQL = """
SELECT a.customer_id, a.customer_name, count(p.order_id) AS orders_count,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_spent
FROM accounts a JOIN purchases p ON a.customer_id = p.customer_id
GROUP BY a.customer_id, a.customer_name
ORDER BY total_spent DESC NULLS FIRST, a.customer_id, a.customer_name NULLS LAST
"""


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.point_lookup(read_table(spark, folder, "accounts"),
                                "customer_id", LOOKUP_CUSTOMER_ID)


CUSTOMER_LOOKUP_SQL = "SELECT * FROM accounts WHERE customer_id = 5"


def orders_since(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_range_filter(read_table(spark, folder, "purchases"),
                                     "order_date", REPORT_SINCE_DATE)


ORDERS_SINCE_SQL = "SELECT * FROM purchases WHERE order_date >= DATE '2024-01-15'"


def events_since(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reports.timestamp_range_filter(read_table(spark, folder, "web_events"),
                                          "event_timestamp", EVENTS_SINCE)


EVENTS_SINCE_SQL = """
SELECT * FROM web_events WHERE event_timestamp >= TIMESTAMP '2024-03-15 00:00:00'
"""


def customers_in_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.in_list_projection(read_table(spark, folder, "accounts"),
                                      ["customer_id", "customer_name", "country"],
                                      "country", COUNTRY_LIST)


CUSTOMERS_IN_COUNTRIES_SQL = """
SELECT customer_id, customer_name, country FROM accounts
WHERE country IN ('Ghana', 'Kenya', 'Japan')
"""


def web_event_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_type_stats(read_table(spark, folder, "web_events"))


WEB_EVENT_TYPE_STATS_SQL = """
SELECT event_type, count(*) AS count,
       CASE WHEN count(duration_seconds) > 0
            THEN CAST(sum(duration_seconds) // count(duration_seconds) AS BIGINT) END
         AS avg_duration
FROM web_events GROUP BY event_type
ORDER BY count DESC, event_type NULLS LAST
"""


def web_event_type_stats_since(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reports.event_type_stats_since(read_table(spark, folder, "web_events"),
                                          EVENTS_SINCE)


WEB_EVENT_TYPE_STATS_SINCE_SQL = """
SELECT event_type, count(*) AS count,
       CASE WHEN count(duration_seconds) > 0
            THEN CAST(sum(duration_seconds) // count(duration_seconds) AS BIGINT) END
         AS avg_duration,
       max(duration_seconds) AS max_duration
FROM web_events WHERE event_timestamp >= TIMESTAMP '2024-03-15 00:00:00'
GROUP BY event_type
ORDER BY count DESC, event_type NULLS LAST
"""


def revenue_per_day_since(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(read_table(spark, folder, "purchases"), REPORT_SINCE_DATE)


REVENUE_PER_DAY_SINCE_SQL = """
SELECT order_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS daily_revenue
FROM purchases WHERE order_date >= DATE '2024-01-15'
GROUP BY order_date ORDER BY order_date
"""


def revenue_days_ranked(spark: SparkSession, folder: str) -> DataFrame:
    days = reports.daily_revenue(read_table(spark, folder, "purchases"))
    return reports.order_report(days, [("daily_revenue", "desc"), ("order_date", "asc")])


REVENUE_DAYS_RANKED_SQL = """
SELECT row_number() OVER (ORDER BY daily_revenue DESC NULLS FIRST,
                                   order_date ASC NULLS LAST) AS rank,
       order_date, order_count, daily_revenue
FROM (SELECT order_date, count(*) AS order_count,
             CAST(sum(amount) AS DECIMAL(20,2)) AS daily_revenue
      FROM purchases GROUP BY order_date)
ORDER BY rank
"""


def loaded_table_counts(spark: SparkSession, folder: str,
                        expected: dict[str, int] | None = None) -> DataFrame:
    tables = {label: read_table(spark, folder, name)
              for label, name in TABLE_LABELS.items()}
    return reports.row_count_audit(tables, expected)


LOADED_TABLE_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS expected,
       CAST(NULL AS BOOLEAN) AS ok FROM accounts
UNION ALL
SELECT 'orders', count(*), NULL, NULL FROM purchases
UNION ALL
SELECT 'events', count(*), NULL, NULL FROM web_events
"""


def sessions_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.web_sessions(read_table(spark, folder, "web_events"))


SESSIONS_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id, min(event_timestamp) AS started,
       max(event_timestamp) AS ended, count(*) AS events,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id
"""


def active_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_active_users(read_table(spark, folder, "web_events"))


ACTIVE_USERS_PER_DAY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(*) AS events
FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1
"""


def active_users_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_active_users(read_table(spark, folder, "web_events"),
                                      approx_lg_k=14)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month's newcomers order again later, and for how much."""
    use_utc(spark)
    return behaviour.customer_retention(read_table(spark, folder, "purchases"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, order_date) AS INTEGER) AS months_after,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY 1, 2
"""


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users who view a page on a day and go on to a purchase within a week."""
    use_utc(spark)
    return behaviour.funnel(read_table(spark, folder, "web_events"), list(FUNNEL.values()), list(FUNNEL))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, event_timestamp AS ts FROM web_events
           WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT v.user_id, v.ts, min(e.ts) AS clicked FROM e v LEFT JOIN e ON e.user_id = v.user_id
        AND e.event_type = 'click_button' AND e.ts BETWEEN v.ts AND v.ts + INTERVAL 168 HOUR
      WHERE v.event_type = 'page_view' GROUP BY 1, 2),
f AS (SELECT c.user_id, c.ts, clicked, min(e.ts) AS submitted FROM c LEFT JOIN e ON e.user_id = c.user_id
        AND e.event_type = 'form_submit' AND e.ts BETWEEN clicked AND c.ts + INTERVAL 168 HOUR GROUP BY 1, 2, 3),
p AS (SELECT f.user_id, f.ts, clicked, submitted, min(e.ts) AS purchased FROM f LEFT JOIN e ON e.user_id = f.user_id
        AND e.event_type = 'purchase' AND e.ts BETWEEN submitted AND f.ts + INTERVAL 168 HOUR GROUP BY 1, 2, 3, 4)
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS viewed,
       count(DISTINCT user_id) FILTER (WHERE clicked IS NOT NULL) AS clicked,
       count(DISTINCT user_id) FILTER (WHERE submitted IS NOT NULL) AS submitted,
       count(DISTINCT user_id) FILTER (WHERE purchased IS NOT NULL) AS purchased
FROM p GROUP BY 1
"""


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows of the loaded tables that break a key rule, and count them."""
    use_utc(spark)
    root = scratch(spark, "quarantine")
    customers = read_table(spark, folder, "accounts")
    checks = {"customers": ("customer_id", None), "orders": ("order_id", "customer_id"),
              "events": ("event_id", "user_id")}
    report = None
    for label, (key, customer) in checks.items():
        rows = read_table(spark, folder, TABLE_LABELS[label])
        integrity.failing_rows(rows, key, customer, customers).write.parquet(f"{root}/{label}")
        names = integrity.KEY_RULES + (integrity.CUSTOMER_RULES if customer else ())
        rules = spark.createDataFrame([(label, name) for name in names], "table_name string, rule string")
        counts = integrity.rule_counts(spark.read.parquet(f"{root}/{label}"), key)
        part = rules.join(counts, "rule", "left").select("table_name", "rule", "failing_rows", "failing_ids").fillna(0)
        report = part if report is None else report.unionByName(part)
    return report


INTEGRITY_AUDIT_SQL = """
WITH a AS (SELECT *, count(*) AS n FROM accounts GROUP BY ALL),
p AS (SELECT *, count(*) AS n FROM purchases GROUP BY ALL),
w AS (SELECT *, count(*) AS n FROM web_events GROUP BY ALL),
r AS (
  SELECT 'customers' AS table_name, customer_id AS id, false AS refers, NULL AS customer, n,
         count(*) OVER (PARTITION BY customer_id) AS versions FROM a
  UNION ALL SELECT 'orders', order_id, true, customer_id, n, count(*) OVER (PARTITION BY order_id) FROM p
  UNION ALL SELECT 'events', event_id, true, user_id, n, count(*) OVER (PARTITION BY event_id) FROM w),
f AS (
  SELECT table_name, 'null_id' AS rule, id, if(id IS NULL, n, 0) AS failing FROM r
  UNION ALL SELECT table_name, 'repeated_row', id, n - 1 FROM r
  UNION ALL SELECT table_name, 'conflicting_id', id, if(id IS NOT NULL AND versions > 1, n, 0) FROM r
  UNION ALL SELECT table_name, 'null_customer', id, if(customer IS NULL, n, 0) FROM r WHERE refers
  UNION ALL SELECT table_name, 'unknown_customer', id, if(customer IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM accounts k WHERE k.customer_id = customer), n, 0) FROM r WHERE refers)
SELECT table_name, rule, CAST(sum(failing) AS BIGINT) AS failing_rows,
       count(DISTINCT id) FILTER (WHERE failing > 0) AS failing_ids
FROM f GROUP BY 1, 2
"""
