"""Nightly pricing and intraday inventory jobs.

``price_catalog`` applies capped promotions to base prices, attaches pricing
zones and replaces only the run date's partition of the catalog, so a rerun
of the same night is safe.  ``inventory_sync`` applies windows of stock
deltas to an inventory state one window at a time: each applied window's
state is written to its own location and recorded in a control table, a
window already recorded is skipped, and a window that would make any stock
negative is refused as a whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.session import materialize
from ridgeline.sources.paths import path_exists
from ridgeline.sources.sinks import overwrite_partition

MAX_DISCOUNT_PERCENT = 40
PAIR = ["warehouse_id", "sku"]


# ---------------------------------------------------------------- price catalog

def price_catalog(prices: DataFrame, promotions: DataFrame, zones: DataFrame, run_date: str) -> DataFrame:
    """One row per sku: capped discount, final price to the cent (half up), pricing zone, run date.

    The final price is computed in decimal arithmetic so half-cent cases round
    up exactly rather than by the binary value of a double.
    """
    discount = F.least(F.coalesce(F.col("promo_discount_percent").cast("double"), F.lit(0.0)),
                       F.lit(float(MAX_DISCOUNT_PERCENT)))
    exact = (F.col("base_price").cast("decimal(20,6)")
             * (F.lit(1).cast("decimal(20,6)") - F.col("discount_percent").cast("decimal(20,6)") / 100))
    return (prices.join(promotions.select("sku", "promo_discount_percent"), "sku", "left")
            .join(zones.select("region", "pricing_zone"), "region", "left")
            .withColumn("discount_percent", discount)
            .select("sku", F.col("base_price").cast("double").alias("base_price"), "discount_percent",
                    F.round(exact, 2).cast("double").alias("final_price"), "region", "pricing_zone",
                    F.to_date(F.lit(run_date)).alias("dt")))


def publish_price_catalog(catalog: DataFrame, path: str) -> str:
    """Replace the catalog's ``dt`` partitions present in ``catalog``; other days stay."""
    return overwrite_partition(catalog, path, "dt")


def price_summary(catalog: DataFrame) -> DataFrame:
    value = F.col("base_price") * (1 - F.col("discount_percent") / 100)
    return catalog.groupBy("dt", "region").agg(F.sum(value).alias("total_revenue_equivalent"),
                                               F.count(F.lit(1)).alias("sku_count"))


# ---------------------------------------------------------------- inventory sync

def _control(spark: SparkSession, control_path: str) -> list:
    """Recorded windows in the order they were applied (read once per run; the run is the only writer)."""
    if not path_exists(spark, control_path):
        return []
    return spark.read.parquet(control_path).orderBy("seq").collect()


class InventorySync:
    """Applies runs of stock-delta windows to an inventory state.

    The state is the initial stock overlaid with one layer per applied
    window: the pairs the window touched, with their stock after it.  Each
    window's layer is written to its own folder and then recorded in the
    control table; unrecorded folders (from a crash or a refused window) are
    ignored, so no window is applied twice.

    Runs are evaluated optimistically: for a batch of pending windows the
    stock after every window is a running sum per pair over the batch, so
    the first window that would take some stock below zero is found in one
    pass.  The windows before it are applied together, it is refused, and
    evaluation continues after it - a handful of jobs per refusal instead
    of several per window.

    The state enters that running sum as the row before a pair's first
    window, and every row knows at which window its stock ends.  So one
    shuffle by pair gives the stock after each window, and the state after
    any number of them is a filter on the result.
    """

    def __init__(self, spark: SparkSession, initial: DataFrame, state_root: str, control_path: str):
        self.spark, self.initial = spark, initial.select(*PAIR, F.col("on_hand_quantity").cast("bigint"))
        self.state_root, self.control_path = state_root, control_path
        self.records = _control(spark, control_path)
        self.state = self._recorded_state()

    @property
    def applied(self) -> set[str]:
        return {r.window_id for r in self.records}

    def _recorded_state(self) -> DataFrame:
        """Initial stock overlaid with the latest recorded layer of each pair."""
        if not self.records:
            return self.initial
        merged = self.initial.withColumn("_seq", F.lit(-1).cast("bigint"))
        schema = "warehouse_id string, sku string, on_hand_quantity bigint, window_id string"
        for attempt in sorted({os.path.dirname(r.state_path) for r in self.records}):
            # one scan per attempt folder; only the windows recorded from it count
            seqs = self.spark.createDataFrame([(r.window_id, r.seq) for r in self.records
                                               if os.path.dirname(r.state_path) == attempt],
                                              "window_id string, _seq bigint")
            layer = self.spark.read.schema(schema).parquet(attempt).join(F.broadcast(seqs), "window_id")
            merged = merged.unionByName(layer.select(*PAIR, "on_hand_quantity", "_seq"))
        latest = merged.groupBy(*PAIR).agg(F.max(F.struct("_seq", "on_hand_quantity")).alias("_l"))
        return latest.select(*PAIR, F.col("_l.on_hand_quantity").alias("on_hand_quantity"))

    def _record(self, windows: list[str], attempt: str) -> None:
        start = len(self.records)
        rows = [(start + i, w, os.path.join(attempt, f"window_id={w}")) for i, w in enumerate(windows)]
        record = self.spark.createDataFrame(rows, "seq bigint, window_id string, state_path string")
        record.withColumn("applied_at", F.current_timestamp()).write.mode("append").parquet(self.control_path)
        self.records = _control(self.spark, self.control_path)

    def run_batch(self, deltas: DataFrame, batch: list[str]) -> int | None:
        """Apply the longest acceptable prefix of ``batch`` (distinct, unrecorded windows).

        Returns the position of the last window that was refused, or None when all applied.
        """
        order = self.spark.createDataFrame(list(enumerate(batch)), "_pos int, window_id string")
        net = (deltas.join(F.broadcast(order), "window_id")  # one row per pending window
               .groupBy(*PAIR, "_pos").agg(F.sum("quantity_delta").alias("_delta")))
        opening = self.state.select(*PAIR, F.lit(-1).alias("_pos"), F.col("on_hand_quantity").alias("_opening"))
        w = Window.partitionBy(*PAIR).orderBy("_pos")
        so_far = w.rowsBetween(Window.unboundedPreceding, 0)
        is_opening = F.col("_pos") < 0

        def stock(opening):
            return F.when(is_opening, opening).otherwise(F.coalesce(opening, F.lit(0)) + F.sum("_delta").over(so_far))

        # a pair listed twice in the initial stock keeps its greatest stock, but its least one must suffice
        least = F.min(F.when(is_opening, F.coalesce("_opening", F.lit(0)))).over(so_far)
        after = net.unionByName(opening, allowMissingColumns=True).select(
            *PAIR, "_pos", F.lead("_pos").over(w).alias("_until"),
            stock(F.max("_opening").over(so_far)).cast("bigint").alias("on_hand_quantity"),
            (stock(least) < 0).alias("_short"))
        after = materialize(after, "inventory-after")
        bad = after.filter("_short").agg(F.min("_pos").alias("b")).first().b
        if bad == -1:
            return len(batch) - 1  # nothing can be applied to a state that is already negative
        accepted = batch if bad is None else batch[:bad]
        if accepted:
            attempt = os.path.join(self.state_root, f"attempt-{uuid.uuid4().hex[:12]}")
            # a crash after this write but before the control record leaves an unrecorded
            # attempt; the rerun evaluates the same windows again from the recorded state
            reached = after.filter(F.col("_pos") < len(accepted))
            (reached.join(F.broadcast(order), "_pos").select(*PAIR, "on_hand_quantity", "window_id")
             .write.partitionBy("window_id").parquet(attempt))
            self._record(accepted, attempt)
            self.state = (reached.filter(F.col("_until").isNull() | (F.col("_until") >= len(accepted)))
                          .select(*PAIR, "on_hand_quantity"))
        return bad


def inventory_sync(spark: SparkSession, deltas: DataFrame, initial: DataFrame, windows: list[str],
                   state_root: str, control_path: str) -> DataFrame:
    """Run ``windows`` in order and return the final state with the number of recorded windows.

    A window already recorded is skipped; a refused window changes nothing
    and is tried again if it comes up later in ``windows``.
    """
    sync = InventorySync(spark, initial, state_root, control_path)
    todo = list(windows)
    while todo:
        applied = sync.applied
        batch, rest = [], []
        for i, w in enumerate(todo):
            if w in applied and not batch:
                continue
            if w in applied or w in batch:
                rest = todo[i:]
                break
            batch.append(w)
        if not batch:
            break
        bad = sync.run_batch(deltas, batch)
        todo = rest if bad is None else batch[bad + 1:] + rest
    return sync.state.select(*PAIR, "on_hand_quantity", F.lit(len(sync.records)).cast("bigint").alias("processed"))
