"""Session helpers: building a session for local runs and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "slotplan",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Adaptive execution re-plans joins and partition counts at run time, timestamps are
    read in UTC, and the Spark UI stays off. Cluster deployments usually pass their own
    master and partition counts through spark-submit instead.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if master and master.startswith("local"):
        # Every block is local in local mode; waiting for a "better" slot only adds delay.
        conf["spark.locality.wait"] = "0s"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is visible to every executor, so job
    outputs and lineage cuts written there survive the loss of any one machine. When
    the setting is absent and the session runs in local mode (tests, laptops) a fresh
    temporary folder is registered; on a cluster a missing setting is an error.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="slotplan-")
        spark.conf.set(_CHECKPOINT_KEY, base)
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return "/".join([base, *parts]) if parts else base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder for one run of the job ``name`` under the shared folder."""
    return shared_dir(spark, "slotplan-runs", name, f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns that folder."""
    folder = shared_dir(spark, "slotplan-checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def local_path(path: str) -> str | None:
    """The plain file system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
