"""Checks of loaded tables whose keys nothing enforces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_RULES = ("null_id", "repeated_row", "conflicting_id")
CUSTOMER_RULES = ("null_customer", "unknown_customer")


def failing_rows(rows: DataFrame, key: str, customer: str | None = None,
                 customers: DataFrame | None = None) -> DataFrame:
    """Rows that break a rule: their columns, the ``rule``, and how many copies break it.

    Each distinct row stands once per rule. ``null_id``: no key. ``repeated_row``: copies
    beyond the first. ``conflicting_id``: the key also stands on a row that differs; mere
    copies never conflict. With ``customer``, the column that refers to ``customers`` (a
    table with ``customer_id``): ``null_customer`` and ``unknown_customer``.
    """
    found = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    several = (found.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
               .agg(F.count(F.lit(1)).alias("_versions")).where("_versions > 1"))
    found = found.join(several, F.col(key) == F.col("_key"), "left")
    copies = F.col("_copies")

    def broken(rule: str, when: Column, failing: Column = copies) -> Column:
        return F.when(when, F.struct(F.lit(rule).alias("rule"), failing.alias("failing")))

    rules = [broken("null_id", F.col(key).isNull()), broken("repeated_row", copies > 1, copies - 1),
             broken("conflicting_id", F.col("_key").isNotNull())]
    if customer is not None:
        known = customers.where("customer_id IS NOT NULL").select(F.col("customer_id").alias("_known")).distinct()
        found = found.join(known, F.col(customer) == F.col("_known"), "left")
        rules += [broken("null_customer", F.col(customer).isNull()),
                  broken("unknown_customer", F.col(customer).isNotNull() & F.col("_known").isNull())]
    return found.select(*rows.columns, F.inline(F.array_compact(F.array(*rules))))


def rule_counts(failing: DataFrame, key: str) -> DataFrame:
    """Failing rows and distinct keys among them, per rule that any row breaks."""
    return failing.groupBy("rule").agg(F.sum("failing").alias("failing_rows"),
                                       F.count_distinct(key).alias("failing_ids"))
