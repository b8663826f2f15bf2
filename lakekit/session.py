"""Session helpers: a configured session for jobs and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "lakekit") -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints under it.  When the
    session names none, a local run gets a fresh local folder registered as
    its checkpoint folder; a cluster run must name shared storage, because a
    folder on one machine is invisible to the executors on the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="lakekit-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like a checkpoint but computes the input only once,
    and the planner sees the stored size (so small results can be broadcast).
    A lost executor costs a re-read of the files, not a recomputation.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
