"""Increments of counters that only report their running total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def counter_increase(readings: DataFrame, keys: list[str], order: str, reading: str, name: str) -> DataFrame:
    """Add ``name``: how much the counter of ``keys`` grew since its reading before.

    The first reading counts in full, and so does one that is lower than the
    last: the counter began again at zero.  A NULL reading has no increase and
    the next one is compared with the last known.  Reduce readings to one per
    period first, so that a counter has few rows.
    """
    before = F.last(reading, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return readings.withColumn("_before", before).withColumn(
        name, F.when(F.col(reading) >= F.col("_before"), F.col(reading) - F.col("_before")).otherwise(F.col(reading))).drop("_before")
