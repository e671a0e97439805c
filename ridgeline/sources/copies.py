"""Check that a copied folder holds the same files as its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.paths import full_name


def _files(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Name within ``folder``, size and SHA-256 of every file; tasks read the contents."""
    root = full_name(spark, folder).rstrip("/")
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        F.substr("path", F.lit(len(root) + 2)).alias("name"), F.col("length").alias(f"{side}_bytes"), F.sha2("content", 256).alias(f"_{side}"))


def compare_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """One row per file ``name`` in either folder with ``status`` and both sizes.

    ``status`` is ``missing_in_target``, ``missing_in_source``, ``mismatched``
    (size or content) or ``match``.  Every file is read in full by one task,
    so none may exceed 2 GB.  Names that begin with ``_`` or ``.`` are no data
    and left out; an empty file counts as missing.
    """
    both = _files(spark, source, "source").join(_files(spark, target, "target"), "name", "full")
    status = (F.when(F.col("target_bytes").isNull(), "missing_in_target").when(F.col("source_bytes").isNull(), "missing_in_source")
              .when((F.col("source_bytes") != F.col("target_bytes")) | (F.col("_source") != F.col("_target")), "mismatched").otherwise("match"))
    return both.select("name", status.alias("status"), "source_bytes", "target_bytes")


def copy_result(files: DataFrame) -> str:
    """``PASS`` if every file of the comparison matches, else ``FAIL``."""
    return "PASS" if files.filter("status != 'match'").isEmpty() else "FAIL"
