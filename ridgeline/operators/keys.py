"""Dense surrogate keys without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.session import checkpoint_root


def sequence_key(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` (a global dense surrogate key).

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned and sorted by ``order`` (``orderBy``), each row
    takes its position inside its partition from
    ``monotonically_increasing_id`` (partition index in the high bits, row
    position in the low 33 bits), and per-partition row counts - one small row
    per partition - give each partition's offset.  The sorted, numbered rows
    are checkpointed to the shared folder so retries after an executor loss
    see the same numbering.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order) if partitions is None else df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    numbered = (sorted_df
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a tiny table, so the running sum window is cheap
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
