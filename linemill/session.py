"""Session helpers: a sensible local session and scratch locations for job output.

Jobs that write files need a folder every executor can reach. On a cluster that is the
shared folder named by ``spark.checkpoint.dir``; it is read from the session and only
filled in here when it is unset and the master is local (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "linemill") -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint folder.
    When neither is set and the master is local, a fresh temporary folder becomes
    the context's checkpoint folder; on a cluster that is an error instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Spark Connect) session: only the setting is visible
    if context is None:
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return base.rstrip("/")
    if not base:
        base = context.getCheckpointDir()
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="linemill-"))
        base = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/linemill/{label}-{uuid.uuid4().hex[:12]}"
