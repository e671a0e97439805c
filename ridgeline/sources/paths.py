"""Questions about paths, answered by the file system that Spark reads them from."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.exists(target) and files.getFileStatus(target).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if the folder does not exist."""
    files, target = _open(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []


def size_of(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files under ``path`` and their bytes."""
    files, target = _open(spark, path)
    summary = files.getContentSummary(target)
    return summary.getFileCount(), summary.getLength()


def full_name(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files under it."""
    files, target = _open(spark, path)
    return files.makeQualified(target).toString()


def changed_at(spark: SparkSession, path: str) -> int:
    """When the file or folder itself last changed, in milliseconds."""
    files, target = _open(spark, path)
    return files.getFileStatus(target).getModificationTime()


def content_key(spark: SparkSession, path: str) -> str:
    """A name for what lies under ``path`` now; it changes with the number, size or age of the files."""
    return hashlib.md5(repr((full_name(spark, path), size_of(spark, path), changed_at(spark, path))).encode()).hexdigest()
