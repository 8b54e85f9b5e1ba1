"""Path checks and the shared working folder for checkpoints and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingLogRoot(FileNotFoundError):
    """The log root (or a table of the lake) does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def require_path(spark: SparkSession, path: str) -> None:
    """Raise :class:`MissingLogRoot` when ``path`` does not exist."""
    if not path_exists(spark, path):
        raise MissingLogRoot(f"log root or table not found: {path}")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or stage intermediate tables write below it, so the
    data survives the loss of an executor.  Raises when no folder is set: a
    machine-local default would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Set with SparkContext.setCheckpointDir when not configured at start-up.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tokenlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """Write ``df`` as Parquet to a new folder below the checkpoint root and read it back.

    Used where one intermediate result feeds several branches of a plan: the
    branches then read the stored table instead of recomputing (and
    re-shuffling) it, and the lineage is cut at a copy every executor can read.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
