from compare import assert_matches_sql
from quayside.plans import delivery_jobs
from quayside.session import scratch
from quayside.sources.tables import read_table
from quayside.streaming.erasure import erase_users


def test_report_matches_sql(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        assert_matches_sql(delivery_jobs.erased_users(spark, folder), folder, delivery_jobs.ERASED_USERS_SQL)


def test_second_erasure_finds_nothing(spark, small_folder):
    records, sent = (read_table(spark, small_folder, name) for name in ("stream_records", "deliveries"))
    users = delivery_jobs.USERS_TO_ERASE
    log, report = erase_users(spark, records, sent, users, scratch(spark, "erasure"))
    erased = report.selectExpr("sum(erased)").first()[0]
    assert erased > 0 and log.count() == sent.count() - erased
    again, nothing = erase_users(spark, records, log, users, scratch(spark, "erasure"))
    assert nothing.count() == 0 and again.count() == log.count()
