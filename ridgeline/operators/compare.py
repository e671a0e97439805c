"""Comparison of two tables row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of either table that have no equal in the other, with ``version`` naming theirs.

    Rows are equal when all ``columns`` are; NULL equals NULL.  A row that
    one table repeats is returned as often as it stands there.  Equal rows
    are counted before the shuffle, so frequent ones stay cheap.
    """
    def counted(table: DataFrame, version: str) -> DataFrame:
        return table.select(*columns, *[F.lit(int(version == v)).alias(f"_{v}") for v in ("before", "after")])

    both = counted(before, "before").unionByName(counted(after, "after"))
    counts = both.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    alone = counts.filter((F.col("_before") == 0) | (F.col("_after") == 0))
    copies = F.sequence(F.lit(1), F.col("_before") + F.col("_after"))
    return alone.select(F.when(F.col("_before") > 0, "before").otherwise("after").alias("version"), *columns,
                        F.explode(copies).alias("_copy")).drop("_copy")
