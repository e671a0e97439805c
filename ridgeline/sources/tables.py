"""Table readers.

Raw tables live as one Parquet dataset per name under a base folder.  Readers
stay lazy so Catalyst can push filters and prune columns into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridgeline.sources.paths import is_file


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The raw table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, files_per_trigger: int) -> DataFrame:
    """The raw table ``name`` as a stream of its files, a folder of them or a single one."""
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):  # streams watch folders; admit only this name
        path, only = os.path.split(path)
        reader = reader.option("pathGlobFilter", only)
    return reader.parquet(path)


def scan_parquet(spark: SparkSession, path: str, partition: dict | None = None,
                 merge_schema: bool = False) -> DataFrame:
    """Parquet dataset, optionally one Hive partition (``{"dt": "2026-03-31"}``).

    The partition filter is applied on the partition columns so only the
    matching directories are listed and read.
    """
    df = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    for col, value in (partition or {}).items():
        df = df.filter(df[col] == value)
    return df


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             sep: str = ",", null_value: str = "") -> DataFrame:
    """Headered delimited text; declare ``schema`` at scale (inference reads the data twice)."""
    reader = spark.read.option("header", "true").option("sep", sep).option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines; without a schema the raw lines come back as ``value`` text."""
    if schema is None:
        return spark.read.text(path)
    return spark.read.schema(schema).json(path)
