import pytest

from compare import assert_matches_sql, duck, rows_of
from quayside.plans import warehouse_reports as w

CASES = [
    (w.customer_spend_report, w.CUSTOMER_SPEND_SQL),
    (w.active_customer_spend_report, w.ACTIVE_CUSTOMER_SPEND_SQL),
    (w.customer_lookup, w.CUSTOMER_LOOKUP_SQL),
    (w.orders_since, w.ORDERS_SINCE_SQL),
    (w.events_since, w.EVENTS_SINCE_SQL),
    (w.customers_in_countries, w.CUSTOMERS_IN_COUNTRIES_SQL),
    (w.web_event_type_stats, w.WEB_EVENT_TYPE_STATS_SQL),
    (w.web_event_type_stats_since, w.WEB_EVENT_TYPE_STATS_SINCE_SQL),
    (w.revenue_per_day_since, w.REVENUE_PER_DAY_SINCE_SQL),
    (w.loaded_table_counts, w.LOADED_TABLE_COUNTS_SQL),
    (w.sessions_summary, w.SESSIONS_SUMMARY_SQL),
    (w.active_users_per_day, w.ACTIVE_USERS_PER_DAY_SQL),
    (w.customer_retention, w.CUSTOMER_RETENTION_SQL),
    (w.purchase_funnel, w.PURCHASE_FUNNEL_SQL),
    (w.warehouse_integrity_audit, w.INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_ranked_days_are_in_total_order(spark, odd_folder):
    df = w.revenue_days_ranked(spark, odd_folder)
    assert_matches_sql(df, odd_folder, w.REVENUE_DAYS_RANKED_SQL, ordered=True)


def test_spend_order_puts_null_totals_first(spark, odd_folder):
    rows = rows_of(w.customer_spend_report(spark, odd_folder))
    totals = [r[2] for r in rows]
    nulls = [t is None for t in totals]
    assert nulls == sorted(nulls, reverse=True)
    values = [t for t in totals if t is not None]
    assert values == sorted(values, reverse=True)


def test_approx_active_users_within_five_percent(spark, mid_folder):
    approx = {r[0]: r for r in rows_of(w.active_users_per_day_approx(spark, mid_folder))}
    _, exact = duck(mid_folder, w.ACTIVE_USERS_PER_DAY_SQL)
    assert len(approx) == len(exact)
    for day, users, events in exact:
        got = approx[day]
        assert got[2] == events
        assert abs(got[1] - users) <= 0.05 * users


def test_expected_counts_flag_mismatch(spark, small_folder):
    df = w.loaded_table_counts(spark, small_folder, {"customers": 0})
    got = {r[0]: r for r in rows_of(df)}
    assert got["customers"][3] is False or got["customers"][1] == 0
    assert got["orders"][2] is None and got["orders"][3] is None
