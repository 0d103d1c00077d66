"""Session settings and the shared output folder.

Jobs never pick a machine-local folder: snapshots, checkpoints and published
tables all live under the cluster's shared ``spark.checkpoint.dir`` (or an
explicit ``carelake.output.dir``), which every executor can read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; adaptive execution re-plans joins and
# coalesces or splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelake",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``carelake.output.dir`` or ``spark.checkpoint.dir``."""
    root = spark.conf.get("carelake.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or carelake.output.dir) to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job``."""
    return f"{shared_root(spark)}/carelake/{job}/{uuid.uuid4().hex}"


def resumable_dir(spark: SparkSession, job: str) -> str:
    """Where a job that can be stopped and continued keeps its work.

    With ``carelake.resume.dir`` set, a rerun finds what an earlier run of the
    same job finished there; without it, each run starts afresh.
    """
    root = spark.conf.get("carelake.resume.dir", None)
    return f"{root.rstrip('/')}/{job}" if root else new_run_dir(spark, job)
