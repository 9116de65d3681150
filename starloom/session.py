"""Session helpers: building a session and locating the shared folders a job writes to.

Jobs never invent a machine-local scratch folder.  Written tables go under the
workspace, which is read from the session:

* ``starloom.workspace.dir`` when the caller sets it,
* else ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder),
* else, in local mode only, Spark's own ``spark.sql.warehouse.dir``.

Lineage is cut with ``DataFrame.checkpoint()`` into the checkpoint folder named by
``spark.checkpoint.dir``; only when that is unset does the library fall back to a
folder under the workspace.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WORKSPACE_CONF = "starloom.workspace.dir"


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library relies on: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value if value else None


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (shared storage on a cluster)."""
    explicit = _conf(spark, WORKSPACE_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/starloom"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starloom"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder and return it."""
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = _conf(spark, "spark.checkpoint.dir") or workspace_dir(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def source_tag(source_dir: str) -> str:
    """Short stable name for a source folder, used to keep workspaces apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder for one job's written tables over one source folder."""
    return f"{workspace_dir(spark)}/{source_tag(source_dir)}/{job}"
