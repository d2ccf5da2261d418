"""Session helpers: a local session for tests and benchmarks, and the shared work folder.

Library jobs never change the settings of a session they are given.  Tables that
jobs write for their own use (Silver, Gold, stream sinks and checkpoints) go
under ``spark.checkpoint.dir``, the folder a cluster shares between its driver
and executors.  Only when that setting is unset, as in local tests, does
``work_dir`` choose a fresh temporary folder, and only on a local master.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "orderlake") -> SparkSession:
    """A local session with the settings the library's tests and benchmarks use."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables the library writes, read from ``spark.checkpoint.dir``.

    When the setting is unset and the master is local, a new temporary folder is
    created and registered as the checkpoint directory.  On a cluster an unset
    setting is an error: a machine-local folder would not be visible to executors.
    """
    base = _checkpoint_dir(spark)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(base)
    # getCheckpointDir returns a subfolder that Spark made; use it so later calls agree.
    return (spark.sparkContext.getCheckpointDir() or base).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
