"""Session settings and working folders shared by the jobs.

Jobs never create a SparkSession; they receive one.  Files a job writes
(staging folders, loaded tables, result tables, stream checkpoints) go under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so every
executor can reach them.  Only a local-mode session without that setting
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Render and parse zone-less timestamps as UTC in this session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a new temporary
    folder is created and registered as the checkpoint folder.  On a cluster
    an unset value is an error: a machine-local folder would not be visible
    to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if context is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return root.rstrip("/")
    registered = context.getCheckpointDir()
    if root and not registered:
        context.setCheckpointDir(root)
    root = root or registered
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="rewardlens-")
    context.setCheckpointDir(root)
    return root


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (a remote Spark Connect session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession, fallback: int = 10) -> int:
    """The cluster's default parallelism, or ``fallback`` when the session cannot tell."""
    context = _context(spark)
    return context.defaultParallelism if context is not None else fallback


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/rewardlens/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database whose tables live under a new work folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = new_work_dir(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
