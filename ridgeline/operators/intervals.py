"""How much is open at a time, from intervals with weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.ordered import CHUNK, running_sums


def interval_load(intervals: DataFrame, keys: list[str], start: str, end: str, values: dict[str, Column], chunk_seconds: int = 86400) -> DataFrame:
    """Totals of the intervals that are open, at every instant at which a total may change.

    An interval counts from ``start`` until just before ``end``, for ever if
    that is NULL, and never if it ends where it starts or before; one without a start is ignored.
    Returns ``keys``, the instant ``at``, and for each of ``values`` (whole
    numbers, NULL as 0) the total from then on as ``name`` and what it was just
    before as ``name_before``.  Each interval gives two rows, however
    long it is; changes at the same instant are added before they are ordered.
    """
    lasting = intervals.filter(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    sides = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("sign")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("sign"))))
    changes = (lasting.select(*keys, *[F.coalesce(v, F.lit(0)).cast("bigint").alias(n) for n, v in values.items()], sides.alias("_side"))
               .filter("_side.at is not null").groupBy(*keys, F.col("_side.at").alias("at"))
               .agg(*[F.sum(F.col(n) * F.col("_side.sign")).alias(f"_change_{n}") for n in values]))
    totals = running_sums(changes, keys, [F.col("at")], "at", {n: F.col(f"_change_{n}") for n in values}, chunk_seconds)
    return (totals.withColumns({f"{n}_before": F.col(n) - F.col(f"_change_{n}") for n in values})
            .drop(CHUNK, *[f"_change_{n}" for n in values]))
