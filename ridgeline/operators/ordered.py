"""Ordered scans over a key whose rows may be very skewed.

A window ``partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; one hot key (a crawler cookie, a busy warehouse) then holds a large
share of the data in a single task.  The helpers here split each key's rows
into fixed time chunks, run the window inside each (key, chunk), and carry
what crosses a chunk boundary - running totals and the previous timestamp -
through a small per-(key, chunk) table.  That table has at most one row per
key and chunk, so the hot key contributes a few thousand rows to it, not
millions.

The ordering must start with the timestamp column (ascending) so that chunk
order agrees with row order.  Key columns must not be NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHUNK = "_chunk"


def with_chunk(df: DataFrame, ts: str, chunk_seconds: int) -> DataFrame:
    return df.withColumn(CHUNK, F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast("bigint"))


def previous_ts(df: DataFrame, keys: list[str], order: list[Column], ts: str, name: str,
                chunk_seconds: int = 3600, start: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the ``ts`` of the previous row of the same key in ``order``.

    ``start`` optionally gives, per key, a ``_prev0`` timestamp that precedes
    every row (the last row of an earlier run); otherwise the first row of a
    key gets NULL.
    """
    d = df if CHUNK in df.columns else with_chunk(df, ts, chunk_seconds)
    per_chunk = d.groupBy(*keys, CHUNK).agg(F.max(ts).alias("_cmax"))
    wb = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = per_chunk.select(*keys, CHUNK, F.lag("_cmax").over(wb).alias("_carry"))
    if start is not None:
        carry = (carry.join(start.select(*keys, "_prev0"), keys, "left")
                 .select(*keys, CHUNK, F.coalesce("_carry", "_prev0").alias("_carry")))
    wl = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = d.withColumn(name, F.lag(ts).over(wl))
    return (local.join(carry, keys + [CHUNK], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_carry"))


def running_sums(df: DataFrame, keys: list[str], order: list[Column], ts: str, values: dict[str, Column],
                 chunk_seconds: int = 3600, start: DataFrame | None = None, per_key: DataFrame | None = None) -> DataFrame:
    """Add each ``name`` in ``values``: the inclusive running sum of its value
    over the key's rows in ``order`` (a running count for ``F.lit(1)``).

    ``start`` optionally gives, per key, ``_base_<name>`` totals carried in
    from an earlier run.  The other columns of ``per_key`` (one row per key)
    are added to every row on the same way, without moving the rows again.
    """
    d = df if CHUNK in df.columns else with_chunk(df, ts, chunk_seconds)
    d = d.withColumns({f"_v_{n}": v.cast("bigint") for n, v in values.items()})
    per_chunk = d.groupBy(*keys, CHUNK).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    wb = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*keys, CHUNK, *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"_o_{n}")
                                               for n in values])
    if start is not None:
        offsets = (offsets.join(start.select(*keys, *[f"_base_{n}" for n in values]), keys, "left")
                   .select(*keys, CHUNK, *[(F.col(f"_o_{n}") + F.coalesce(f"_base_{n}", F.lit(0))).alias(f"_o_{n}")
                                           for n in values]))
    if per_key is not None:
        offsets = offsets.join(per_key, keys, "left")
    wl = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = d.withColumns({n: F.sum(f"_v_{n}").over(wl) for n in values})
    out = local.join(offsets, keys + [CHUNK], "left")
    return (out.withColumns({n: (F.col(n) + F.col(f"_o_{n}")).cast("bigint") for n in values})
            .drop(*[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values]))


def next_value(df: DataFrame, keys: list[str], ts: str, value: str, name: str, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``name``: the nearest non-NULL ``value`` of the same key at a strictly later ``ts``; NULL if none follows.

    Of several values at that time it is the greatest.  Values are carried back over any number of chunks.
    """
    d = (df if CHUNK in df.columns else with_chunk(df, ts, chunk_seconds)).withColumn("_at", F.unix_micros(ts))
    found = F.when(F.col(value).isNotNull(), F.struct(-F.col("_at"), F.col(value).alias("v")))
    # the greatest struct has the least time, so a running maximum from the end keeps the nearest value
    later = Window.partitionBy(*keys, CHUNK).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = d.groupBy(*keys, CHUNK).agg(F.max(found).alias("_first"))
    carry = per_chunk.select(*keys, CHUNK, F.max("_first").over(after).alias("_carry"))
    local = d.withColumn(name, F.max(found).over(later))
    return local.join(carry, keys + [CHUNK], "left").withColumn(name, F.coalesce(name, "_carry")["v"]).drop("_carry", "_at", CHUNK)


def dense_sequence(df: DataFrame, keys: list[str], order: list[Column], ts: str, name: str,
                   chunk_seconds: int = 3600) -> DataFrame:
    """Number each key's rows 1..n in ``order`` (row_number without a hot task)."""
    return running_sums(df, keys, order, ts, {name: F.lit(1)}, chunk_seconds).drop(CHUNK)


def neighbours(df: DataFrame, keys: list[str], seq: str, cols: dict[int, dict[str, str]], block_rows: int = 50_000) -> DataFrame:
    """Attach columns of the rows so many positions away in a dense sequence.

    ``cols`` has, per offset, a map of source column -> new name.

    Each key's positions are cut into blocks, and the few rows that the next
    block asks for are copied to it.  All rows move once, whatever the number
    of offsets, and no task orders more than a block of a hot key at a time.
    """
    home = F.floor(F.col(seq) / block_rows)
    asked_by = [F.floor((F.col(seq) - offset) / block_rows) for offset in cols]
    placed = df.withColumn("_home", home).withColumn("_block", F.explode(F.array_distinct(F.array(home, *asked_by))))
    w = Window.partitionBy(*keys, "_block").orderBy(seq)
    found = {name: F.lead(c, offset).over(w) for offset, names in cols.items() for c, name in names.items()}
    return placed.withColumns(found).filter(F.col("_block") == F.col("_home")).drop("_home", "_block")
