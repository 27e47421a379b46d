"""Paths and file-system helpers.

Work folders live under the shared folder the session names in
``spark.checkpoint.dir``, so every executor can reach them. File-system
calls go through Hadoop's ``FileSystem`` API on the JVM, which works the same
for local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceError(RuntimeError):
    """The session names no shared folder for work files."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder named by the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) comes first;
    without one, work goes under the session's warehouse folder, where Spark
    keeps managed tables and which a cluster shares by design.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise WorkspaceError("set spark.checkpoint.dir to a folder every executor can reach")
        root = warehouse.rstrip("/") + "/_feedkeeper_work"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run, unique to this call."""
    return f"{checkpoint_root(spark)}/feedkeeper/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists and holds at least one Parquet file."""
    if not exists(spark, path):
        return False
    fs, hpath = _fs(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output). Never call on inputs."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def staged(frame: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``frame`` as written to a new work folder, and that folder, for ``remove_own`` once it has served."""
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), path


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Name ``folder`` as the session's shared work folder when none is set."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)

