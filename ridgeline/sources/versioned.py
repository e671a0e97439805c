"""Tables replaced atomically, one complete folder per version.

A job writes its full result to ``<table>/vNNNNNN``; Spark adds the marker
``_SUCCESS`` when that write is complete.  Readers take the newest marked
folder, so a crash at any point leaves them the old version or the new one,
and a rerun writes the next.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from ridgeline.sources.paths import list_names, path_exists


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return sorted(n for n in list_names(spark, table_dir) if re.fullmatch(r"v\d{6}", n))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    for version in reversed(_versions(spark, table_dir)):
        if path_exists(spark, os.path.join(table_dir, version, "_SUCCESS")):
            return version
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = current_version(spark, table_dir)
    return None if version is None else spark.read.parquet(os.path.join(table_dir, version))


def publish_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table; readers see it once it is complete."""
    versions = _versions(df.sparkSession, table_dir)
    path = os.path.join(table_dir, f"v{int(versions[-1][1:]) + 1 if versions else 1:06d}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
