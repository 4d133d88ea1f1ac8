"""Folder listing through the Hadoop file system of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a committed data file, with or without marker files beside it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return any(name[0] not in "._" for name in files)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a Hadoop path pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs.globStatus(hpath) or []]
