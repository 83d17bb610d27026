"""Session settings and the shared work folder that written tables live under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A session with the settings the loader relies on: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes: the cluster's checkpoint folder.

    On a cluster `spark.checkpoint.dir` names a folder every executor can
    reach. Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the shared work root."""
    return f"{work_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
