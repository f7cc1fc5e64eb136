"""Session settings and scratch locations shared by the jobs.

Jobs that write (tables, logs, archives, checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage on a real cluster. Only when it is unset and Spark runs in local mode do
we create a private temporary folder and register it as the checkpoint folder.
Every call gets a fresh sub-folder so repeated runs never overwrite the files a
previous run is still reading.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_PROBED_ROOT: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; pin the session zone accordingly."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Also makes sure ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        key = id(spark)
        if key not in _PROBED_ROOT:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            _PROBED_ROOT[key] = tempfile.mkdtemp(prefix="quayside-")
        root = _PROBED_ROOT[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    return f"{checkpoint_root(spark)}/quayside/{safe}-{uuid.uuid4().hex[:12]}"


def table_name(purpose: str) -> str:
    """A catalog table name that no other run uses."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    return f"{safe}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
