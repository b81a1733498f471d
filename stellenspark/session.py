"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "stellenspark", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution and UTC timestamps, for trying the jobs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a local master without one, a fresh folder is made and registered as the checkpoint
    folder; on a cluster the setting is required, since a machine-local folder would not be
    visible to other executors or survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for the jobs' tables")
    root = tempfile.mkdtemp(prefix="stellenspark-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the checkpoint root; never reused."""
    return f"{checkpoint_root(spark)}/stellenspark/{job}-{uuid.uuid4().hex}"
