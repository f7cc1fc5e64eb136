"""Lake upkeep as jobs on listings and inventories: mirror sync planning,
lifecycle tiering and expiry, storage cost, point-in-time restore and version
reports.

The lifecycle rules are a handful of constants, so they compile into one
``CASE`` expression evaluated per row; no join is needed to apply them.
Choosing one version per key uses ``max`` over a struct ordered by the
choice's keys, a partial aggregation that stays cheap for keys with many
versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.timeparts import utc_day

#: Zone prefixes, matched case-sensitively at the start of the object key.
ZONES = ("processed/", "temp/", "archive/", "telemetry/", "backup/", "raw/", "curated/")

#: Storage-class transitions per zone: (age in days, class), the highest age
#: reached wins; an object below every threshold stays STANDARD.
TRANSITIONS = {
    "processed/": ((90, "GLACIER"), (180, "DEEP_ARCHIVE")),
    "archive/": ((1, "GLACIER"), (91, "DEEP_ARCHIVE")),
    "telemetry/": ((30, "STANDARD_IA"), (90, "GLACIER")),
}

#: Retention per zone in days: objects at or past it expire.
EXPIRY_DAYS = {"temp/": 1, "backup/": 30, "archive/": 2555}

#: Price per GB-month (decimal GB) by storage class; STANDARD_IA has none.
PRICES = {"STANDARD": 0.023, "GLACIER": 0.004, "DEEP_ARCHIVE": 0.00099}

GB = 1e9


# -- mirror sync ----------------------------------------------------------------

def sync_plan(source: DataFrame, dest: DataFrame, key: str = "relative_path") -> DataFrame:
    """Label each path ``add`` (source only), ``delete`` (destination only),
    ``keep`` (both, equal non-NULL checksums) or ``overwrite`` (both, otherwise).
    Paths compare exactly, byte for byte."""
    s = source.select(F.col(key).alias("_k"), F.col("md5").alias("_s"), F.lit(True).alias("_in_s"))
    d = dest.select(F.col(key).alias("_k"), F.col("md5").alias("_d"), F.lit(True).alias("_in_d"))
    both = s.join(d, "_k", "full")
    action = (F.when(F.col("_in_d").isNull(), "add")
              .when(F.col("_in_s").isNull(), "delete")
              .when(F.col("_s") == F.col("_d"), "keep")
              .otherwise("overwrite"))
    return both.select(F.col("_k").alias(key), action.alias("action"))


def sync_mirror(plan: DataFrame, source: DataFrame, key: str = "relative_path") -> DataFrame:
    """Next destination snapshot with overwrite-always and remove-deleted: every
    path planned add, overwrite or keep, with the source's size, mtime and md5."""
    kept = plan.where(F.col("action").isin("add", "overwrite", "keep")).select(key)
    return source.join(kept, key, "left_semi").select(key, "size_bytes", "mtime", "md5")


def sync_verify(plan: DataFrame, source: DataFrame, snapshot: DataFrame,
                key: str = "relative_path") -> DataFrame:
    """Checksums of the transferred paths (add, overwrite) only: the source's md5
    against the new snapshot's (NULL when the path is missing there)."""
    moved = plan.where(F.col("action").isin("add", "overwrite"))
    src = source.select(key, F.col("md5").alias("source_md5"))
    got = snapshot.select(key, F.col("md5").alias("copied_md5"))
    out = moved.join(src, key, "left").join(got, key, "left")
    return out.select(key, "action", "source_md5", "copied_md5",
                      F.col("source_md5").eqNullSafe(F.col("copied_md5")).alias("verified"))


# -- lifecycle --------------------------------------------------------------------

def zone_of(key: Column) -> Column:
    """The rule zone a key starts with, or NULL."""
    out = None
    for prefix in ZONES:
        out = (F.when(key.startswith(prefix), F.lit(prefix)) if out is None
               else out.when(key.startswith(prefix), F.lit(prefix)))
    return out


def _tier(zone: Column, age: Column) -> Column:
    out = None
    for prefix, steps in TRANSITIONS.items():
        for days, cls in sorted(steps, reverse=True):
            cond = (zone == prefix) & (age >= days)
            out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    return out.otherwise(F.lit("STANDARD"))


def _expired(zone: Column, age: Column) -> Column:
    cond = F.lit(False)
    for prefix, days in EXPIRY_DAYS.items():
        cond = cond | ((zone == prefix) & (age >= days))
    return F.coalesce(cond, F.lit(False))


def lifecycle_tier(objects: DataFrame, as_of: str) -> DataFrame:
    """Zone, age in days, storage class and expiry of each current object as of
    ``as_of``. Thresholds are inclusive; an expired object has no class."""
    current = objects.where(F.col("is_latest") & ~F.col("is_delete_marker"))
    zone = zone_of(F.col("object_key"))
    age = F.datediff(F.lit(as_of).cast("date"), utc_day(F.col("last_modified")))
    staged = current.select("object_key", "version_id", zone.alias("zone"),
                            age.cast("int").alias("age_days"), "size_bytes")
    expired = _expired(F.col("zone"), F.col("age_days"))
    return staged.select("object_key", "version_id", "zone", "age_days", "size_bytes",
                         F.when(~expired, _tier(F.col("zone"), F.col("age_days")))
                         .alias("storage_class"),
                         expired.alias("expired"))


def lifecycle_expire(tiered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(expired, kept) sides of a tiered inventory. Nothing is deleted."""
    cols = ["object_key", "version_id", "zone", "age_days", "size_bytes"]
    return (tiered.where(F.col("expired")).select(*cols),
            tiered.where(~F.col("expired")).select(*cols, "storage_class"))


def _price(cls: Column) -> Column:
    out = None
    for name, price in PRICES.items():
        out = (F.when(cls == name, F.lit(price)) if out is None
               else out.when(cls == name, F.lit(price)))
    return out


def storage_cost(tiered: DataFrame) -> DataFrame:
    """Monthly cost per zone and class of the objects that stay: each object is
    priced once in its own class; an unpriced class costs NULL, not 0."""
    kept = tiered.where(~F.col("expired"))
    out = kept.groupBy("zone", "storage_class").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).cast("long").alias("bytes"))
    gb = F.col("bytes") / F.lit(GB)
    return out.select("zone", "storage_class", "objects", "bytes", gb.alias("gb"),
                      (gb * _price(F.col("storage_class"))).alias("monthly_cost"))


# -- versions --------------------------------------------------------------------

def restore_as_of(versions: DataFrame, before: str | None = None) -> DataFrame:
    """Each key's last version strictly before ``before`` (greatest time, then
    current over noncurrent, then greatest version id); keys whose pick is a
    delete marker, or that have no such version, are left out. Without
    ``before`` the pick is the current version."""
    rows = versions
    if before is not None:
        rows = rows.where(F.col("last_modified") < F.lit(before).cast("timestamp"))
    pick = F.max(F.struct("last_modified", "is_latest", "version_id", "is_delete_marker",
                          "size_bytes", "storage_class", "etag"))
    chosen = rows.groupBy("object_key").agg(pick.alias("_v"))
    return (chosen.where(~F.col("_v.is_delete_marker"))
            .select("object_key", "_v.version_id", "_v.last_modified", "_v.size_bytes",
                    "_v.storage_class", "_v.etag"))


def recovery_plan(versions: DataFrame, incident: str) -> DataFrame:
    """What to do with each object after an incident: ``keep`` it if its version is still
    the one from before, ``restore`` the version from before, or ``isolate`` an object that
    appeared since. Both states of a key come from one aggregation.

    Columns: ``object_key``, ``action``, the ``version_id``, ``size_bytes`` and ``etag`` to
    hold afterwards, and the ``replaced_version_id`` that a restored version takes the
    place of. Keys that were deleted at both times are left out.
    """
    version = F.struct("last_modified", "is_latest", "version_id", "is_delete_marker", "size_bytes", "etag")
    earlier = F.when(F.col("last_modified") < F.lit(incident).cast("timestamp"), version)
    states = versions.groupBy("object_key").agg(F.max(version).alias("now"), F.max(earlier).alias("before"))
    states = states.select("object_key", *[F.when(~F.col(f"{s}.is_delete_marker"), F.col(s)).alias(s) for s in ("now", "before")])
    now, before = F.col("now"), F.col("before")
    action = (F.when(before.isNull(), "isolate").when(now["version_id"].eqNullSafe(before["version_id"]), "keep")
              .otherwise("restore"))
    planned = states.where(now.isNotNull() | before.isNotNull()).select(
        "object_key", action.alias("action"), F.coalesce("before", "now").alias("v"), "now")
    return planned.select("object_key", "action", "v.version_id", "v.size_bytes", "v.etag",
                          F.when(F.col("action") == "restore", F.col("now.version_id")).alias("replaced_version_id"))


def noncurrent_versions(versions: DataFrame) -> DataFrame:
    """Per zone: keys, current objects, noncurrent versions and their bytes, and
    delete markers."""
    dm = F.col("is_delete_marker")
    latest = F.col("is_latest")
    return (versions.groupBy(zone_of(F.col("object_key")).alias("zone"))
            .agg(F.count_distinct("object_key").alias("keys"),
                 F.count_if(latest & ~dm).alias("current_objects"),
                 F.count_if(~latest & ~dm).alias("noncurrent_versions"),
                 F.coalesce(F.sum(F.when(~latest & ~dm, F.coalesce(F.col("size_bytes"),
                                                                   F.lit(0)))),
                            F.lit(0)).cast("long").alias("noncurrent_bytes"),
                 F.count_if(dm).alias("delete_markers")))
