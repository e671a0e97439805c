"""Supply-chain events: validation, bronze/silver tables, relay routing and
the operations marts (order SLA, inventory, shipments, returns, suppliers).

Messages arrive as (message_id, publish_time, data) with one JSON event in
``data``.  Validation is a per-row helper (see
:mod:`ridgeline.functions.supply`); everything after it is plain DataFrame
work.  Every "one row per key" step is a ``groupBy`` with partial aggregates
(``min_by``/``max_by``/conditional ``min``/``max``/``count``), so a hot key -
one busy order or warehouse - is combined map-side before the shuffle and
never needs all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.supply import check_messages, topic_of
from ridgeline.functions.time import utc_date, whole_units_between
from ridgeline.session import materialize, pin_utc, scratch_path
from ridgeline.sources.tables import read_table
from ridgeline.sources.versioned import publish_version, read_current

DEDUP_WINDOW = "60 seconds"
BRONZE_COLUMNS = ["event_id", "event_type", "domain", "partition_key", "event_timestamp", "source_system",
                  "raw_payload", "_pubsub_message_id", "_pubsub_publish_time"]
SLA_HOURS = 48
LOW_STOCK_UNITS = 10


# ---------------------------------------------------------------- validation

def checked(messages: DataFrame) -> DataFrame:
    """Messages with the validator's verdict and, for valid ones, the parsed event."""
    c = messages.withColumn("_c", check_messages(F.col("data")))
    return c.select(
        "message_id", "publish_time", "data",
        F.col("_c.reason").alias("reason"), F.col("_c.detail").alias("detail"),
        F.col("_c.event_id").alias("event_id"), F.col("_c.event_type").alias("event_type"),
        F.col("_c.domain").alias("domain"), F.col("_c.partition_key").alias("partition_key"),
        F.timestamp_micros(F.col("_c.event_time_us")).alias("event_timestamp"),
        F.col("_c.source_system").alias("source_system"), F.col("_c.fields").alias("fields"))


def valid_events(chk: DataFrame) -> DataFrame:
    """Valid messages as bronze rows (plus the parsed ``fields`` map)."""
    return chk.filter(F.col("reason").isNull()).select(
        "event_id", "event_type", "domain", "partition_key", "event_timestamp", "source_system",
        F.col("data").alias("raw_payload"), F.col("message_id").alias("_pubsub_message_id"),
        F.col("publish_time").alias("_pubsub_publish_time"), "fields")


def dead_letters(chk: DataFrame) -> DataFrame:
    """Every invalid message, with the reason, the error list and the failure time."""
    return chk.filter(F.col("reason").isNotNull()).select(
        F.col("message_id").alias("pubsub_message_id"), "reason", "detail",
        F.col("data").alias("raw_value"), F.current_timestamp().alias("failed_at"))


def _first_arrival(valid: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the earliest published (message id breaks ties).

    ``min_by`` over a struct is a partial aggregate: repeats of one event are
    reduced map-side.
    """
    cols = [c for c in valid.columns if c not in keys]
    first = F.min_by(F.struct(*cols), F.struct("_pubsub_publish_time", "_pubsub_message_id"))
    return (valid.groupBy(*keys).agg(first.alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c in cols else F.col(c) for c in valid.columns]))


def window_dedup(valid: DataFrame) -> DataFrame:
    """One row per event id and 60-second event-time window, first arrival wins."""
    w = valid.withColumn("_win", F.window("event_timestamp", DEDUP_WINDOW).start)
    return _first_arrival(w, ["event_id", "_win"]).drop("_win")


def unique_events(valid: DataFrame) -> DataFrame:
    """Silver input: one row per event id, first published wins, lateness ignored."""
    return _first_arrival(valid, ["event_id"])


def route_events(chk: DataFrame) -> DataFrame:
    """Destination topic and partition key of every valid message (repeats kept)."""
    return chk.filter(F.col("reason").isNull()).select(
        "message_id", "event_type", topic_of("domain").alias("topic"), F.col("partition_key").alias("key"),
        F.col("data").alias("value"))


# ---------------------------------------------------------------- silver merge

def silver_merge(silver: DataFrame, bronze: DataFrame, as_of: str, lookback_hours: int = 26) -> DataFrame:
    """Insert-only merge: bronze events within the lookback whose id silver lacks.

    Only the event id column of silver is read for the anti-join, and silver
    rows pass through untouched.
    """
    start = F.lit(as_of).cast("timestamp") - F.expr(f"interval {lookback_hours} hours")
    fresh = bronze.filter(F.col("event_timestamp") >= start)
    new = fresh.join(silver.select("event_id"), "event_id", "left_anti")
    return silver.unionByName(new.select(*silver.columns))


def publish_silver_merge(spark: SparkSession, bronze: DataFrame, silver_dir: str, as_of: str,
                         lookback_hours: int = 26) -> str:
    """Merge into the silver table under ``silver_dir`` and switch to the new version atomically."""
    current = read_current(spark, silver_dir)
    if current is None:
        current = bronze.limit(0)
    return publish_version(silver_merge(current, bronze, as_of, lookback_hours), silver_dir)


# ---------------------------------------------------------------- marts

def _f(name: str, cast: str = "string"):
    v = F.col("fields").getItem(name)
    return v if cast == "string" else v.cast(cast)


def _latest(value, *order):
    return F.max_by(value, F.struct(*order))


def order_fulfillment_sla(events: DataFrame) -> DataFrame:
    o = events.filter(F.col("domain") == "orders").select(
        _f("order_id").alias("order_id"), _f("warehouse_id").alias("warehouse_id"),
        _f("customer_id").alias("customer_id"), _f("order_status").alias("order_status"),
        "event_type", "event_timestamp", "event_id")
    ts, et = F.col("event_timestamp"), F.col("event_type")
    g = o.groupBy("order_id").agg(
        F.first("warehouse_id", ignorenulls=True).alias("warehouse_id"),
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.min(F.when(et == "ORDER_CREATED", ts)).alias("created_at"),
        F.min(F.when(et == "ORDER_FULFILLED", ts)).alias("fulfilled_at"),
        F.max(F.when(et == "ORDER_CANCELLED", ts)).alias("cancelled_at"),
        _latest(F.col("order_status"), "event_timestamp", "event_id").alias("current_status"))
    hours = whole_units_between("HOUR", "created_at", "fulfilled_at")
    return g.select("order_id", "warehouse_id", "customer_id", "created_at", "fulfilled_at", "cancelled_at",
                    "current_status", hours.alias("fulfillment_hours"),
                    (hours <= SLA_HOURS).alias("within_48h_sla"))


def inventory_snapshot(events: DataFrame) -> DataFrame:
    s = events.filter(F.col("domain") == "inventory").select(
        _f("warehouse_id").alias("warehouse_id"), _f("sku").alias("sku"),
        _f("quantity_on_hand", "bigint").alias("qty"), "event_timestamp", "event_id")
    g = s.groupBy("warehouse_id", "sku").agg(
        _latest(F.struct("qty", "event_timestamp"), "event_timestamp", "event_id").alias("_l"))
    return g.select("warehouse_id", "sku", F.col("_l.qty").alias("current_quantity_on_hand"),
                    F.col("_l.event_timestamp").alias("as_of"),
                    (F.col("_l.qty") <= LOW_STOCK_UNITS).alias("low_stock_flag"))


def shipment_performance(events: DataFrame) -> DataFrame:
    s = events.filter(F.col("domain") == "shipments").select(
        _f("shipment_id").alias("shipment_id"), _f("order_id").alias("order_id"), _f("carrier").alias("carrier"),
        _f("origin_warehouse_id").alias("origin_warehouse_id"),
        utc_date(_f("estimated_delivery").cast("timestamp")).alias("est"), "event_type", "event_timestamp")
    ts, et = F.col("event_timestamp"), F.col("event_type")
    g = s.groupBy("shipment_id").agg(
        F.first("order_id", ignorenulls=True).alias("order_id"),
        F.first("carrier", ignorenulls=True).alias("carrier"),
        F.first("origin_warehouse_id", ignorenulls=True).alias("origin_warehouse_id"),
        F.min(F.when(et == "SHIPMENT_DISPATCHED", ts)).alias("dispatched_at"),
        F.min(F.when(et == "SHIPMENT_DELIVERED", ts)).alias("delivered_at"),
        F.max("est").alias("estimated_delivery"),
        F.bool_or(et == "SHIPMENT_DELAYED").alias("was_flagged_delayed"))
    return g.select("shipment_id", "order_id", "carrier", "origin_warehouse_id", "dispatched_at", "delivered_at",
                    "estimated_delivery", "was_flagged_delayed",
                    whole_units_between("HOUR", "dispatched_at", "delivered_at").alias("transit_hours"),
                    (utc_date("delivered_at") > F.col("estimated_delivery")).alias("delivered_after_estimate"))


def returns_by_reason(events: DataFrame) -> DataFrame:
    r = events.filter(F.col("event_type") == "RETURN_INITIATED").select(
        _f("warehouse_id").alias("warehouse_id"), _f("reason_code").alias("reason_code"),
        utc_date("event_timestamp").alias("return_date"), _f("quantity", "bigint").alias("quantity"))
    return r.groupBy("warehouse_id", "reason_code", "return_date").agg(
        F.count(F.lit(1)).alias("return_count"), F.sum("quantity").cast("bigint").alias("units_returned"))


def supplier_scorecard(events: DataFrame) -> DataFrame:
    s = events.filter(F.col("domain") == "suppliers").select(
        _f("supplier_id").alias("supplier_id"), _f("rating", "double").alias("rating"), "event_type",
        "event_timestamp", "event_id")
    et = F.col("event_type")
    g = s.groupBy("supplier_id").agg(
        F.count_if(et == "SUPPLIER_PO_ISSUED").alias("pos_issued"),
        F.count_if(et == "SUPPLIER_PO_ACKNOWLEDGED").alias("pos_acknowledged"),
        F.count_if(et == "SUPPLIER_PO_DELAYED").alias("pos_delayed"),
        F.max_by("rating", F.when(F.col("rating").isNotNull(), F.struct("event_timestamp", "event_id")))
        .alias("latest_rating"))
    return g.select("supplier_id", "pos_issued", "pos_acknowledged", "pos_delayed",
                    F.when(F.col("pos_issued") != 0, F.col("pos_delayed") / F.col("pos_issued")).alias("delay_rate"),
                    "latest_rating")


def lower_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact lower median of an integer column per ``keys``.

    Counts per (keys, value) first - a partial aggregate whose size is the
    number of distinct values, not rows - then walks the small histogram.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.select(*keys, value, F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                      F.sum("_n").over(Window.partitionBy(*keys)).alias("_tot"))
    return (cum.filter(F.col("_cum") >= F.floor((F.col("_tot") + 1) / 2))
            .groupBy(*keys).agg(F.min(value).alias(name)))


def sla_trend_daily(sla: DataFrame) -> DataFrame:
    d = sla.filter(F.col("created_at").isNotNull()).withColumn("created_date", utc_date("created_at"))
    st = F.col("current_status")
    g = d.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(st == "PENDING").alias("pending"), F.count_if(st == "CONFIRMED").alias("confirmed"),
        F.count_if(st == "FULFILLED").alias("fulfilled"), F.count_if(st == "CANCELLED").alias("cancelled"),
        F.avg(F.col("within_48h_sla").cast("double")).alias("sla_rate"))
    med = lower_median(d, ["created_date"], "fulfillment_hours", "median_fulfillment_hours")
    return g.join(med, "created_date", "left")


def carrier_delivery_kpis(perf: DataFrame) -> DataFrame:
    th = F.col("transit_hours")
    return perf.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("delivered_at").alias("delivered"),
        F.avg((~F.col("delivered_after_estimate")).cast("double")).alias("on_time_rate"),
        F.avg(th.cast("double")).alias("avg_transit_hours"),
        F.min(th).alias("min_transit_hours"), F.max(th).alias("max_transit_hours"),
        F.count_if(F.col("was_flagged_delayed")).alias("delayed"))


# ---------------------------------------------------------------- entry points

def _checked(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return checked(read_table(spark, base, "supply_messages"))


def _events(spark: SparkSession, base: str) -> DataFrame:
    return unique_events(valid_events(_checked(spark, base)))


def run_route_supply_events(spark, base):
    return route_events(_checked(spark, base))


SILVER_CUTOFF = "2026-02-15 00:00:00"
MERGE_AS_OF = "2026-02-16 00:00:00"


def run_supply_silver_merge(spark, base):
    """The silver events as they stood at the cut-off, after one merge of later bronze events."""
    bronze = materialize(_events(spark, base).drop("fields", "_pubsub_publish_time"), "bronze-events")
    silver_dir = scratch_path(spark, "silver-events")
    publish_version(bronze.filter(F.col("event_timestamp") < F.lit(SILVER_CUTOFF).cast("timestamp")), silver_dir)
    publish_silver_merge(spark, bronze, silver_dir, MERGE_AS_OF)
    return read_current(spark, silver_dir)


def run_order_fulfillment_sla(spark, base):
    return order_fulfillment_sla(_events(spark, base))


def run_inventory_snapshot(spark, base):
    return inventory_snapshot(_events(spark, base))


def run_shipment_performance(spark, base):
    return shipment_performance(_events(spark, base))


def run_returns_by_reason(spark, base):
    return returns_by_reason(_events(spark, base))


def run_supplier_scorecard(spark, base):
    return supplier_scorecard(_events(spark, base))


def run_sla_trend_daily(spark, base):
    return sla_trend_daily(order_fulfillment_sla(_events(spark, base)))


def run_carrier_delivery_kpis(spark, base):
    return carrier_delivery_kpis(shipment_performance(_events(spark, base)))
