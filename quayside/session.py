"""Session settings the jobs rely on, and the shared work folder.

The jobs compute day keys and window labels from epoch milliseconds with
arithmetic, so they do not depend on the session time zone.  What they do
need from the session is adaptive execution (runtime join selection and skew
splitting) and last-wins handling of duplicate JSON keys.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; applied by build_session and by ensure_settings.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM never compiles longer methods, so wide rows of parsed fields would be computed by its interpreter.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "quayside", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


def ensure_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session.

    Only settings that change query semantics (duplicate JSON keys) are
    forced; tuning settings are left to the session owner when already set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.codegen.hugeMethodLimit"):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, JOB_SETTINGS[key])


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stage tables and sinks.

    It is the session's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder; a cluster session must
    name a shared folder, because executors may be lost at any time and
    recovery reads from there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
        root = tempfile.mkdtemp(prefix="quayside-")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by pandas stateful functions).

    Zips the package once per Spark application and adds it with
    ``addPyFile``; clusters that install the package on every node need
    nothing from this.
    """
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="quayside-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "quayside"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
