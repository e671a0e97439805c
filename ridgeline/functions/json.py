"""Rows from JSON arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_json_array(df: DataFrame, column: str, path: str, fields: dict[str, str], position: str) -> DataFrame:
    """One row per element of the array at ``path`` in the JSON text ``column``.

    Adds ``position``, counted from 0, and each of ``fields`` (name -> type) of
    the element; a field that is missing or doesn't fit its type is NULL.  The
    text is parsed once.  A row with broken JSON, without that array or with an
    empty one stays as a single row with NULLs.
    """
    elements = df.withColumn("_elements", F.try_variant_get(F.try_parse_json(column), path, "array<variant>"))
    exploded = elements.select(*df.columns, F.posexplode_outer("_elements").alias(position, "_element"))
    return exploded.select(*df.columns, position, *[F.try_variant_get("_element", f"$.{name}", kind).alias(name) for name, kind in fields.items()])
