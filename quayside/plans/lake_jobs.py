"""Lake jobs over the mirror listings (``source_files``, ``mirror_files``) and
the versioned inventory (``lake_objects``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import lake
from quayside.session import scratch, table_name, use_utc
from quayside.sources.tables import read_table

LIFECYCLE_AS_OF = "2025-01-01"
RESTORE_BEFORE = "2024-06-01T00:00:00Z"


class SyncVerificationFailed(RuntimeError):
    """Some transferred file did not verify; the old snapshot stays current."""


def _listings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, folder, "source_files"), read_table(spark, folder, "mirror_files")


def mirror_plan(spark: SparkSession, folder: str) -> DataFrame:
    source, dest = _listings(spark, folder)
    return lake.sync_plan(source, dest)


def mirror_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The next destination snapshot, written to a new folder and read back."""
    source, dest = _listings(spark, folder)
    path = f"{scratch(spark, 'mirror_snapshot')}/snapshot"
    lake.sync_mirror(lake.sync_plan(source, dest), source).write.parquet(path)
    return spark.read.parquet(path)


def mirror_verification(spark: SparkSession, folder: str) -> DataFrame:
    source, dest = _listings(spark, folder)
    plan = lake.sync_plan(source, dest)
    path = f"{scratch(spark, 'mirror_verify')}/snapshot"
    lake.sync_mirror(plan, source).write.parquet(path)
    return lake.sync_verify(plan, source, spark.read.parquet(path))


def nightly_sync(spark: SparkSession, source: DataFrame, destination_table: str,
                 root: str) -> DataFrame:
    """Plan, copy and verify ``source`` into the catalog table
    ``destination_table``, switching the table to the new snapshot only when
    every transferred file verifies. Writes the plan, the snapshot and the
    verification under ``root`` and returns the plan with ``verified``.
    """
    run = uuid.uuid4().hex[:12]
    dest = spark.table(destination_table)
    plan_path, snap_path, verify_path = (f"{root}/plan-{run}", f"{root}/snapshot-{run}",
                                         f"{root}/verify-{run}")
    lake.sync_plan(source, dest).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    lake.sync_mirror(plan, source).write.parquet(snap_path)
    snapshot = spark.read.parquet(snap_path)
    lake.sync_verify(plan, source, snapshot).write.parquet(verify_path)
    verification = spark.read.parquet(verify_path)
    switch_if_verified(spark, destination_table, verification, snap_path)
    return (plan.join(verification.select("relative_path", "verified"), "relative_path", "left")
            .select("relative_path", "action", "verified"))


def switch_if_verified(spark: SparkSession, destination_table: str, verification: DataFrame,
                       snapshot_path: str) -> None:
    """Point ``destination_table`` at the new snapshot, unless some transferred
    file failed verification; then raise and leave the table as it was."""
    failed = verification.where(~F.col("verified")).count()
    if failed:
        raise SyncVerificationFailed(f"{failed} transferred files did not verify")
    spark.sql(f"ALTER TABLE {destination_table} SET LOCATION '{snapshot_path}'")
    spark.catalog.refreshTable(destination_table)


def register_snapshot(spark: SparkSession, listing: DataFrame, root: str) -> str:
    """Write a listing as the first snapshot of a new destination table."""
    name = table_name("mirror_destination")
    path = f"{root}/snapshot-initial"
    listing.write.parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def lake_nightly_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Whole nightly mirror job from the source listing into the destination."""
    source, dest = _listings(spark, folder)
    root = scratch(spark, "nightly_sync")
    return nightly_sync(spark, source, register_snapshot(spark, dest, root), root)


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "lake_objects")


def tiered_objects(spark: SparkSession, folder: str) -> DataFrame:
    return lake.lifecycle_tier(_objects(spark, folder), LIFECYCLE_AS_OF)


def expired_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Expired current objects; the kept side is written beside them."""
    tiered = lake.lifecycle_tier(_objects(spark, folder), LIFECYCLE_AS_OF)
    root = scratch(spark, "lifecycle_expire")
    expired, kept = lake.lifecycle_expire(tiered)
    kept.write.parquet(f"{root}/kept")
    expired.write.parquet(f"{root}/expired")
    return spark.read.parquet(f"{root}/expired")


def storage_cost(spark: SparkSession, folder: str) -> DataFrame:
    return lake.storage_cost(lake.lifecycle_tier(_objects(spark, folder), LIFECYCLE_AS_OF))


def lake_lifecycle_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tier and expire the current objects, writing the tiered inventory, the
    expired list and the cost report; returns the cost report."""
    root = scratch(spark, "lifecycle_run")
    lake.lifecycle_tier(_objects(spark, folder), LIFECYCLE_AS_OF).write.parquet(f"{root}/tiered")
    tiered = spark.read.parquet(f"{root}/tiered")
    expired, _ = lake.lifecycle_expire(tiered)
    expired.write.parquet(f"{root}/expired")
    lake.storage_cost(tiered).write.parquet(f"{root}/cost")
    return spark.read.parquet(f"{root}/cost")


def restored_objects(spark: SparkSession, folder: str) -> DataFrame:
    return lake.restore_as_of(_objects(spark, folder), RESTORE_BEFORE)


def recover_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery after an incident. Writes the plan, the recovered inventory and the
    isolated objects side by side, leaves the version history alone, and returns the plan."""
    root = scratch(spark, "lake_recovery")
    lake.recovery_plan(_objects(spark, folder), RESTORE_BEFORE).write.parquet(f"{root}/plan")
    plan = spark.read.parquet(f"{root}/plan")
    held = plan.select("object_key", "version_id", "size_bytes", "etag", "action")
    held.where("action != 'isolate'").drop("action").write.parquet(f"{root}/inventory")
    held.where("action = 'isolate'").drop("action").write.parquet(f"{root}/isolated")
    return plan


RECOVERY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, is_latest DESC,
                                                                        version_id DESC) AS rn FROM lake_objects),
n AS (SELECT * FROM r WHERE rn = 1 AND NOT is_delete_marker),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY rn) AS k FROM r
                     WHERE last_modified < TIMESTAMPTZ '2024-06-01 00:00:00+00') WHERE k = 1 AND NOT is_delete_marker)
SELECT coalesce(b.object_key, n.object_key) AS object_key,
       CASE WHEN b.object_key IS NULL THEN 'isolate' WHEN n.version_id = b.version_id THEN 'keep' ELSE 'restore' END AS action,
       CASE WHEN b.object_key IS NULL THEN n.version_id ELSE b.version_id END AS version_id,
       CASE WHEN b.object_key IS NULL THEN n.size_bytes ELSE b.size_bytes END AS size_bytes,
       CASE WHEN b.object_key IS NULL THEN n.etag ELSE b.etag END AS etag,
       CASE WHEN b.object_key IS NOT NULL AND n.version_id IS DISTINCT FROM b.version_id THEN n.version_id END
         AS replaced_version_id
FROM b FULL JOIN n ON b.object_key = n.object_key
"""


def version_report(spark: SparkSession, folder: str) -> DataFrame:
    return lake.noncurrent_versions(_objects(spark, folder))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.

SYNC_PLAN_SQL = """
SELECT coalesce(s.relative_path, d.relative_path) AS relative_path,
       CASE WHEN d.relative_path IS NULL THEN 'add'
            WHEN s.relative_path IS NULL THEN 'delete'
            WHEN s.md5 = d.md5 THEN 'keep' ELSE 'overwrite' END AS action
FROM source_files s FULL JOIN mirror_files d ON s.relative_path = d.relative_path
"""

SYNC_MIRROR_SQL = "SELECT relative_path, size_bytes, mtime, md5 FROM source_files"

SYNC_VERIFY_SQL = f"""
SELECT p.relative_path, p.action, s.md5 AS source_md5, s.md5 AS copied_md5, true AS verified
FROM ({SYNC_PLAN_SQL}) p JOIN source_files s USING (relative_path)
WHERE p.action IN ('add', 'overwrite')
"""

NIGHTLY_SYNC_SQL = f"""
SELECT relative_path, action, CASE WHEN action IN ('add', 'overwrite') THEN true END AS verified
FROM ({SYNC_PLAN_SQL})
"""

_ZONE = """CASE WHEN starts_with(object_key, 'processed/') THEN 'processed/'
     WHEN starts_with(object_key, 'temp/') THEN 'temp/'
     WHEN starts_with(object_key, 'archive/') THEN 'archive/'
     WHEN starts_with(object_key, 'telemetry/') THEN 'telemetry/'
     WHEN starts_with(object_key, 'backup/') THEN 'backup/'
     WHEN starts_with(object_key, 'raw/') THEN 'raw/'
     WHEN starts_with(object_key, 'curated/') THEN 'curated/' END"""

TIERED_SQL = f"""
WITH c AS (SELECT object_key, version_id, {_ZONE} AS zone,
                  CAST(DATE '2025-01-01' - CAST(last_modified AS DATE) AS INTEGER) AS age_days,
                  size_bytes
           FROM lake_objects WHERE is_latest AND NOT is_delete_marker),
e AS (SELECT *, coalesce((zone = 'temp/' AND age_days >= 1)
                         OR (zone = 'backup/' AND age_days >= 30)
                         OR (zone = 'archive/' AND age_days >= 2555), false) AS expired FROM c)
SELECT object_key, version_id, zone, age_days, size_bytes,
       CASE WHEN expired THEN NULL
            WHEN zone = 'processed/' AND age_days >= 180 THEN 'DEEP_ARCHIVE'
            WHEN zone = 'processed/' AND age_days >= 90 THEN 'GLACIER'
            WHEN zone = 'archive/' AND age_days >= 91 THEN 'DEEP_ARCHIVE'
            WHEN zone = 'archive/' AND age_days >= 1 THEN 'GLACIER'
            WHEN zone = 'telemetry/' AND age_days >= 90 THEN 'GLACIER'
            WHEN zone = 'telemetry/' AND age_days >= 30 THEN 'STANDARD_IA'
            ELSE 'STANDARD' END AS storage_class,
       expired
FROM e
"""

EXPIRED_SQL = f"""
SELECT object_key, version_id, zone, age_days, size_bytes FROM ({TIERED_SQL}) WHERE expired
"""

STORAGE_COST_SQL = f"""
SELECT zone, storage_class, count(*) AS objects,
       CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS bytes,
       sum(coalesce(size_bytes, 0)) / 1e9 AS gb,
       sum(coalesce(size_bytes, 0)) / 1e9 * CASE storage_class WHEN 'STANDARD' THEN 0.023
           WHEN 'GLACIER' THEN 0.004 WHEN 'DEEP_ARCHIVE' THEN 0.00099 END AS monthly_cost
FROM ({TIERED_SQL}) WHERE NOT expired GROUP BY zone, storage_class
"""

RESTORED_SQL = """
SELECT object_key, version_id, last_modified, size_bytes, storage_class, etag
FROM (SELECT *, row_number() OVER (PARTITION BY object_key
                                   ORDER BY last_modified DESC, is_latest DESC,
                                            version_id DESC) AS rn
      FROM lake_objects WHERE last_modified < TIMESTAMPTZ '2024-06-01 00:00:00+00')
WHERE rn = 1 AND NOT is_delete_marker
"""

VERSION_REPORT_SQL = f"""
SELECT {_ZONE} AS zone, count(DISTINCT object_key) AS keys,
       count(*) FILTER (WHERE is_latest AND NOT is_delete_marker) AS current_objects,
       count(*) FILTER (WHERE NOT is_latest AND NOT is_delete_marker) AS noncurrent_versions,
       CAST(coalesce(sum(coalesce(size_bytes, 0))
                     FILTER (WHERE NOT is_latest AND NOT is_delete_marker), 0) AS BIGINT)
         AS noncurrent_bytes,
       count(*) FILTER (WHERE is_delete_marker) AS delete_markers
FROM lake_objects GROUP BY 1
"""
