"""File-system helpers over Hadoop's FileSystem API (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible (not _ or . prefixed) entry."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority added)."""
    p, fs = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def entry_names(spark: SparkSession, path: str) -> set[str]:
    """Names of all entries of a folder; none if it does not exist."""
    p, fs = _path(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(p)} if fs.exists(p) else set()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    p, fs = _path(spark, path)
    fs.create(p, True).close()
