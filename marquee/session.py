"""Session helpers: where jobs may write, and the settings they rely on."""

from __future__ import annotations

import gc
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Jobs write their persistent outputs and lineage cuts below it, so every
    executor can reach them and a lost executor loses nothing. Only a session
    whose master is this one process may leave it unset; it gets a new folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def folder_key(folder: str) -> str:
    """A short stable key for an input folder, so reruns on it find their own outputs."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's outputs below the shared folder.

    With ``key`` the folder is stable, so a restarted job finds its own
    completed steps; without it every call gets a fresh folder.
    """
    return f"{shared_dir(spark)}/marquee/{job}/{key or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` and MLlib checkpointing use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/marquee/_lineage")


def delete_unused(spark: SparkSession) -> None:
    """Free the disk of shuffles and cached rows that nothing refers to any more.

    Spark deletes them once the driver has collected its garbage, which a driver with memory to spare puts off.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
