"""Session helpers: shared work folders and sensible local settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or write intermediate tables put them here, so
    every executor can read them after a loss. The folder comes from the
    session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    it is never invented here.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No checkpoint folder is set: start the session with spark.checkpoint.dir "
            "pointing at a folder every executor can reach."
        )
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/deskrecon-runs/{job}-{uuid.uuid4().hex}"


def local_session(app: str = "deskrecon", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with AQE on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
