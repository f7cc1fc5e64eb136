"""Warehouse reports on customers, orders and web events.

Semantics follow SQL: NULL keys never join, repeated rows multiply in joins,
``count(col)`` skips NULLs and a sum over no values is NULL. Money stays
decimal end to end.

Scale notes. Orders are skewed (one customer can place a large share of them),
so the spend reports aggregate orders per customer *before* the join: the join
then sees at most one row per customer on the orders side, and a hot customer
costs one partial-aggregation row per map task instead of a skewed join
partition. Repeated customer rows are folded into a multiplicity, which keeps
the SQL result exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordering import global_rank

MONEY_TOTAL = "decimal(20,2)"


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("order_id").alias("_orders"),
                 F.sum("amount").alias("_amount")))


def _customer_groups(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("customer_id", "customer_name")
            .agg(F.count(F.lit(1)).alias("_copies")))


def _spend(customers: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    per_customer = _orders_per_customer(orders)
    groups = _customer_groups(customers)
    joined = groups.join(per_customer, "customer_id", how)
    return joined.select(
        "customer_id", "customer_name",
        (F.coalesce(F.col("_orders"), F.lit(0)) * F.col("_copies")).cast("long")
        .alias("orders_count"),
        (F.col("_amount") * F.col("_copies")).cast(MONEY_TOTAL).alias("total_spent"))


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and total spend per customer, customers without orders kept.

    Left join on customer id, grouped by id and name, only the name output;
    largest total first with NULL totals first, ties by id.
    """
    out = _spend(customers, orders, "left")
    return (out.orderBy(F.col("total_spent").desc_nulls_first(),
                        F.col("customer_id").asc_nulls_last(),
                        F.col("customer_name").asc_nulls_last())
            .select("customer_name", "orders_count", "total_spent"))


def active_customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """As ``customer_spend`` but an inner join, with the customer id output."""
    out = _spend(customers, orders, "inner")
    return (out.orderBy(F.col("total_spent").desc_nulls_first(),
                        F.col("customer_id").asc_nulls_last(),
                        F.col("customer_name").asc_nulls_last())
            .select("customer_id", "customer_name", "orders_count", "total_spent"))


def point_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """All columns of the rows whose ``key`` equals ``value`` (NULL never matches)."""
    return df.where(F.col(key) == F.lit(value).cast(df.schema[key].dataType))


def date_range_filter(df: DataFrame, column: str, since: str) -> DataFrame:
    """Rows with ``column`` on or after the date ``since`` (inclusive)."""
    return df.where(F.col(column) >= F.lit(since).cast("date"))


def timestamp_range_filter(df: DataFrame, column: str, since: str) -> DataFrame:
    """Rows with ``column`` at or after ``since``; a bare date means midnight.

    The literal is cast to the column's own type, never the column to the
    literal's, so the comparison stays a pushed-down Parquet filter.
    """
    return df.where(F.col(column) >= F.lit(since).cast(df.schema[column].dataType))


def in_list_projection(df: DataFrame, columns: Sequence[str], column: str,
                       values: Sequence) -> DataFrame:
    """Chosen columns of the rows whose ``column`` is exactly one of ``values``."""
    return df.where(F.col(column).isin(list(values))).select(*columns)


def _mean_parts(values: Column, prefix: str) -> list[Column]:
    """Aggregates from which ``truncated_mean`` is finished after grouping."""
    return [F.sum(values).cast("long").alias(f"{prefix}_sum"),
            F.count(values).alias(f"{prefix}_n")]


def truncated_mean(prefix: str) -> Column:
    """Integer mean of the non-NULL values, truncated toward zero; NULL if none.

    Integral ``div`` truncates toward zero, as SQL's integer mean does.
    """
    return F.when(F.col(f"{prefix}_n") > 0,
                  F.expr(f"{prefix}_sum div {prefix}_n"))


def event_type_stats(events: DataFrame, type_col: str = "event_type",
                     value_col: str = "duration_seconds") -> DataFrame:
    """Rows and truncated mean duration per event type, most frequent first."""
    return (events.groupBy(type_col)
            .agg(F.count(F.lit(1)).alias("count"), *_mean_parts(F.col(value_col), "_d"))
            .select(type_col, "count", truncated_mean("_d").alias("avg_duration"))
            .orderBy(F.col("count").desc(), F.col(type_col).asc_nulls_last()))


def event_type_stats_since(events: DataFrame, since: str, type_col: str = "event_type",
                           value_col: str = "duration_seconds",
                           time_col: str = "event_timestamp") -> DataFrame:
    """``event_type_stats`` over events at or after ``since``, with the maximum."""
    kept = timestamp_range_filter(events, time_col, since)
    return (kept.groupBy(type_col)
            .agg(F.count(F.lit(1)).alias("count"), *_mean_parts(F.col(value_col), "_d"),
                 F.max(value_col).alias("max_duration"))
            .select(type_col, "count", truncated_mean("_d").alias("avg_duration"),
                    "max_duration")
            .orderBy(F.col("count").desc(), F.col(type_col).asc_nulls_last()))


def daily_revenue(orders: DataFrame, since: str | None = None) -> DataFrame:
    """Orders and revenue per order day, earliest first; refunds included.

    With ``since`` only days on or after it; without, every day including a
    NULL-date group.
    """
    kept = orders if since is None else date_range_filter(orders, "order_date", since)
    return (kept.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("amount").cast(MONEY_TOTAL).alias("daily_revenue"))
            .orderBy(F.col("order_date").asc_nulls_last()))


def order_report(df: DataFrame, keys: Sequence[tuple[str, str]],
                 rank_col: str = "rank") -> DataFrame:
    """Sort a report globally and number its rows.

    ``keys`` is a list of ``(column, direction)`` with direction ``"desc"``
    (descending, NULL first) or ``"asc"`` (ascending, NULL last), the two
    orders warehouse reports use.
    """
    order = []
    for name, direction in keys:
        c = F.col(name)
        order.append(c.desc_nulls_first() if direction == "desc" else c.asc_nulls_last())
    ranked = global_rank(df, order, rank_col)
    return ranked.select(rank_col, *[c for c in df.columns])


def row_count_audit(tables: Mapping[str, DataFrame],
                    expected: Mapping[str, int] | None = None) -> DataFrame:
    """One labelled row count per table, held against expected counts."""
    expected = dict(expected or {})
    parts = []
    for label, df in tables.items():
        exp = expected.get(label)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count",
            F.lit(exp).cast("long").alias("expected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("row_count") == F.col("expected"))


def web_sessions(events: DataFrame) -> DataFrame:
    """One summary row per session: user, first and last time, events, duration."""
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min("event_timestamp").alias("started"),
                 F.max("event_timestamp").alias("ended"),
                 F.count(F.lit(1)).alias("events"),
                 F.sum("duration_seconds").cast("long").alias("total_duration"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases")))


def daily_active_users(events: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Distinct users and events per calendar day of the event time.

    With ``approx_lg_k`` the distinct count comes from a DataSketches HLL sketch
    of 2^approx_lg_k buckets: constant memory per day, exact for small days and
    about 1.04/sqrt(2^approx_lg_k) relative error for large ones.
    """
    kept = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    users = (F.hll_sketch_estimate(F.hll_sketch_agg("user_id", approx_lg_k)) if approx_lg_k
             else F.count_distinct("user_id"))
    return (kept.groupBy(F.to_date("event_timestamp").alias("day"))
            .agg(users.cast("long").alias("active_users"),
                 F.count(F.lit(1)).alias("events")))


def event_count(events: DataFrame) -> DataFrame:
    """Global row count."""
    return events.agg(F.count(F.lit(1)).alias("event_count"))


def loaded_vs_external(loaded: DataFrame, external: DataFrame,
                       type_col: str = "event_type",
                       value_col: str = "duration_seconds") -> DataFrame:
    """Per-type statistics on a loaded table and on its external copy, side by
    side, with ``matches`` when counts and truncated means agree (NULL equal to
    NULL). A type present on one side only gets NULLs on the other."""
    def stats(df: DataFrame, side: str) -> DataFrame:
        s = event_type_stats(df, type_col, value_col)
        return s.select(F.col(type_col).alias(f"_{side}_type"),
                        F.col("count").alias(f"{side}_count"),
                        F.col("avg_duration").alias(f"{side}_avg_duration"))

    left, right = stats(loaded, "loaded"), stats(external, "external")
    joined = left.join(right, F.col("_loaded_type").eqNullSafe(F.col("_external_type")), "full")
    matches = (F.col("loaded_count").eqNullSafe(F.col("external_count"))
               & F.col("loaded_avg_duration").eqNullSafe(F.col("external_avg_duration")))
    return joined.select(
        F.when(F.col("loaded_count").isNotNull(), F.col("_loaded_type"))
        .otherwise(F.col("_external_type")).alias(type_col),
        "loaded_count", "loaded_avg_duration", "external_count", "external_avg_duration",
        matches.alias("matches"))


def customer_profiles(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer with their orders and web activity.

    Rows that repeat as a whole count once. Orders and events are each reduced to one row
    per customer before they are joined, so neither multiplies the other. Of differing
    customer rows with one id each column takes its least value.
    """
    people = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        *[F.min(c).alias(c) for c in ("customer_name", "country", "signup_date")])
    bought = orders.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("total_spent"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    seen = events.distinct().groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("web_events"), F.count_distinct("session_id").alias("web_sessions"),
        F.max("event_timestamp").alias("last_seen"))
    return people.join(bought, "customer_id", "left").join(seen, "customer_id", "left").fillna(
        0, ["orders", "web_events", "web_sessions"])
