"""Tables whose current files a manifest names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_manifest(spark: SparkSession, folder: str, manifest: str, schema: StructType | None = None) -> DataFrame:
    """The Parquet table in ``folder``, made of exactly the files that ``manifest`` names.

    The manifest is text with one file name per line, relative to ``folder``;
    a name that stands there twice counts once.  Other files in the folder are
    never read.  A named file that is missing, or that Spark would skip because
    its name marks it as hidden, is an error.  Without any name the table
    is empty, which takes a ``schema``.
    """
    # as many names as Spark lists to plan any scan of the table
    names = list(dict.fromkeys(r.value for r in spark.read.text(manifest).collect() if r.value.strip()))
    if not names:
        if schema is None:
            raise ValueError(f"{manifest} names no file and no schema is given")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", folder)
    table = (reader.schema(schema) if schema else reader).parquet(*[os.path.join(folder, name) for name in names])
    if len(set(table.inputFiles())) != len(names):
        raise FileNotFoundError(f"of {len(names)} files that {manifest} names, only {len(table.inputFiles())} can be read")
    return table
