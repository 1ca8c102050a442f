"""Work folders and path checks.

Jobs that write intermediate or round-trip data put it under the session's
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at shared
storage that every executor can reach. Each call takes a fresh sub-folder, so
runs never overwrite each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a local master with no folder configured, a new temporary folder is
    made and set, so that local runs work out of the box; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    root = tempfile.mkdtemp(prefix="weekpulse-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose write has finished, on any file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getParent().getName() for status in fs.globStatus(hadoop_path) or []]


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new work folder and read it back.

    What follows neither repeats the work nor loses it with an executor, and
    Spark plans joins by the size that the table really has.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
