"""Folder checks through Hadoop's file system API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (hidden ``_`` and ``.`` names skipped)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)
