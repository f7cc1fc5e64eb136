import datetime as dt

import pytest

from compare import assert_matches_sql, rows_of
from quayside.operators import lake
from quayside.plans import lake_jobs as j

CASES = [
    (j.mirror_plan, j.SYNC_PLAN_SQL),
    (j.mirror_snapshot, j.SYNC_MIRROR_SQL),
    (j.mirror_verification, j.SYNC_VERIFY_SQL),
    (j.lake_nightly_sync, j.NIGHTLY_SYNC_SQL),
    (j.tiered_objects, j.TIERED_SQL),
    (j.expired_objects, j.EXPIRED_SQL),
    (j.storage_cost, j.STORAGE_COST_SQL),
    (j.lake_lifecycle_run, j.STORAGE_COST_SQL),
    (j.restored_objects, j.RESTORED_SQL),
    (j.version_report, j.VERSION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_lake_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_second_sync_plans_only_keep(spark, odd_folder):
    from quayside.session import scratch
    source, dest = j._listings(spark, odd_folder)
    root = scratch(spark, "sync_twice")
    table = j.register_snapshot(spark, dest, root)
    j.nightly_sync(spark, source, table, root)
    again = j.nightly_sync(spark, source, table, root)
    # A NULL checksum can never prove a copy, so such paths plan overwrite again.
    unproven = {r[0] for r in source.where("md5 IS NULL").select("relative_path").collect()}
    actions = {r[0]: r[1] for r in again.select("relative_path", "action").collect()}
    assert {a for p, a in actions.items() if p not in unproven} == {"keep"}
    assert {actions[p] for p in unproven} <= {"overwrite"}


def test_failed_verification_keeps_old_snapshot(spark):
    from quayside.session import scratch
    schema = "relative_path string, size_bytes long, mtime timestamp, md5 string"
    t = dt.datetime(2024, 1, 1)
    root = scratch(spark, "sync_fail")
    table = j.register_snapshot(spark, spark.createDataFrame([("a", 1, t, "x")], schema), root)
    source = spark.createDataFrame([("a", 1, t, "y"), ("b", 2, t, "z")], schema)
    plan = lake.sync_plan(source, spark.table(table))
    corrupted = spark.createDataFrame([("a", 1, t, "y"), ("b", 2, t, "broken")], schema)
    corrupted.write.parquet(f"{root}/corrupted")
    verification = lake.sync_verify(plan, source, spark.read.parquet(f"{root}/corrupted"))
    assert {r[0]: r[1] for r in verification.select("relative_path", "verified").collect()} \
        == {"a": True, "b": False}
    with pytest.raises(j.SyncVerificationFailed):
        j.switch_if_verified(spark, table, verification, f"{root}/corrupted")
    assert rows_of(spark.table(table).select("relative_path", "md5")) == [("a", "x")]


def _objects(spark, rows):
    return spark.createDataFrame(
        [(k, "v1", True, False, t, 1000, "STANDARD", "e") for k, t in rows],
        "object_key string, version_id string, is_latest boolean, is_delete_marker boolean, "
        "last_modified timestamp, size_bytes long, storage_class string, etag string")


@pytest.mark.parametrize("zone,age,cls,expired", [
    ("processed/", 89, "STANDARD", False), ("processed/", 90, "GLACIER", False),
    ("processed/", 179, "GLACIER", False), ("processed/", 180, "DEEP_ARCHIVE", False),
    ("archive/", 0, "STANDARD", False), ("archive/", 1, "GLACIER", False),
    ("archive/", 90, "GLACIER", False), ("archive/", 91, "DEEP_ARCHIVE", False),
    ("archive/", 2554, "DEEP_ARCHIVE", False), ("archive/", 2555, None, True),
    ("telemetry/", 29, "STANDARD", False), ("telemetry/", 30, "STANDARD_IA", False),
    ("telemetry/", 90, "GLACIER", False), ("temp/", 0, "STANDARD", False),
    ("temp/", 1, None, True), ("backup/", 29, "STANDARD", False), ("backup/", 30, None, True),
    ("Raw/", 5000, "STANDARD", False), ("/processed/", 500, "STANDARD", False),
])
def test_lifecycle_age_boundaries(spark, zone, age, cls, expired):
    as_of = dt.date(2025, 1, 1)
    modified = dt.datetime.combine(as_of - dt.timedelta(days=age), dt.time(23, 59))
    tiered = lake.lifecycle_tier(_objects(spark, [(zone + "x", modified)]), "2025-01-01")
    row = tiered.collect()[0]
    assert (row["age_days"], row["storage_class"], row["expired"]) == (age, cls, expired)


def test_unpriced_class_costs_null(spark):
    t = dt.datetime(2024, 11, 1)
    tiered = lake.lifecycle_tier(_objects(spark, [("telemetry/a", t), ("raw/b", t)]), "2025-01-01")
    cost = {r["storage_class"]: r for r in lake.storage_cost(tiered).collect()}
    assert cost["STANDARD_IA"]["monthly_cost"] is None
    assert abs(cost["STANDARD"]["monthly_cost"] - 1000 / 1e9 * 0.023) < 1e-15


def test_restore_prefers_current_on_tied_times_and_drops_deleted(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("a", "v1", False, False, t), ("a", "v2", True, False, t),
            ("b", "v1", False, False, t), ("b", "v2", True, True, t + dt.timedelta(1)),
            ("c", "v1", True, False, dt.datetime(2024, 7, 1))]
    df = spark.createDataFrame(
        [(k, v, latest, dm, ts, None if dm else 5, None, None) for k, v, latest, dm, ts in rows],
        "object_key string, version_id string, is_latest boolean, is_delete_marker boolean, "
        "last_modified timestamp, size_bytes long, storage_class string, etag string")
    got = {r["object_key"]: r["version_id"] for r in
           lake.restore_as_of(df, "2024-06-01T00:00:00Z").collect()}
    assert got == {"a": "v2"}
