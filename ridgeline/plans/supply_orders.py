"""Order lines of the supply chain: stock against demand, backlog, returns and late deliveries.

All jobs start from one event per event id.  Lines come out of an event's JSON
only for the events that a job needs, and everything per SKU, warehouse or day
is added up before it is ordered or joined, so a hot product or warehouse
never meets in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.json import explode_json_array
from ridgeline.functions.time import utc_date
from ridgeline.operators.intervals import interval_load
from ridgeline.plans.supply import checked, unique_events, valid_events
from ridgeline.session import materialize, pin_utc, scratch_path
from ridgeline.sources.tables import read_table

PROJECTION_START, PROJECTION_DAYS = "2026-02-15", 30
LOW_STOCK, SHORT_STOCK = 10, 20
RISK_AS_OF = "2026-03-15"


def order_lines(events: DataFrame) -> DataFrame:
    """One row per order event and line position."""
    orders = events.filter("domain = 'orders'").select(
        "event_id", "event_type", "event_timestamp", F.col("fields.order_id").alias("order_id"), F.col("fields.warehouse_id").alias("warehouse_id"),
        F.concat(F.lit('{"lines":'), "fields.line_items", F.lit("}")).alias("_json"))
    return explode_json_array(orders, "_json", "$.lines", {"sku": "string", "quantity": "bigint", "unit_price": "double"}, "line_no").drop("_json")


def stock_projection(events: DataFrame, start: str = PROJECTION_START, days: int = PROJECTION_DAYS) -> DataFrame:
    """Dates on which a warehouse runs short of a SKU: stock received so far against demand since ``start``.

    Both sides are added up per day first and then walk through the days
    together, at most one row per day and SKU.
    """
    first = F.lit(start).cast("date")
    demand = order_lines(events.filter("event_type = 'ORDER_CREATED'")).select(
        utc_date("event_timestamp").alias("day"), "warehouse_id", "sku", F.col("quantity").alias("required"), F.lit(0).cast("bigint").alias("received"))
    stock = events.filter("event_type = 'STOCK_RECEIVED'").select(
        F.greatest(utc_date("event_timestamp"), first).alias("day"), F.col("fields.warehouse_id").alias("warehouse_id"), F.col("fields.sku").alias("sku"),
        F.lit(None).cast("bigint").alias("required"), F.col("fields.quantity_delta").cast("bigint").alias("received"))
    window = (F.col("day") >= first) & (F.col("day") < F.date_add(first, days))
    daily = (demand.unionByName(stock).filter(window).groupBy("day", "warehouse_id", "sku")
             .agg(F.sum("required").alias("required"), F.sum("received").alias("received")))
    so_far = Window.partitionBy("warehouse_id", "sku").orderBy("day")
    left = F.col("quantity_available") - F.col("quantity_required")
    return (daily.select(F.col("day").alias("delivery_date"), "warehouse_id", "sku", "required", F.sum("required").over(so_far).alias("quantity_required"),
                         F.sum("received").over(so_far).alias("quantity_available"))
            .filter("required is not null").drop("required").withColumn("in_stock_qty", left).filter(F.col("in_stock_qty") <= SHORT_STOCK)
            .withColumn("stock_status", F.when(F.col("in_stock_qty") <= 0, "Out of Stock").when(F.col("in_stock_qty") <= LOW_STOCK, "Low").otherwise("Medium")))


def warehouse_backlog(events: DataFrame) -> DataFrame:
    """Open orders and units per warehouse at the end of each day with a change, and the day's peak of units."""
    created = F.col("event_type") == "ORDER_CREATED"
    opened = order_lines(events.filter(created)).groupBy("order_id", "event_id").agg(
        F.first("event_timestamp").alias("opened_at"), F.first("warehouse_id").alias("warehouse_id"), F.sum("quantity").alias("units"))
    opened = opened.groupBy("order_id").agg(F.min(F.struct("opened_at", "event_id", "warehouse_id", "units")).alias("o")).select("order_id", "o.*")
    ended = events.filter(F.col("event_type").isin("ORDER_FULFILLED", "ORDER_CANCELLED")).select(
        F.col("fields.order_id").alias("order_id"), F.col("event_timestamp").alias("ended_at"))
    orders = (opened.join(ended, "order_id", "left").groupBy("order_id", "opened_at", "warehouse_id", "units")
              .agg(F.min(F.when(F.col("ended_at") >= F.col("opened_at"), F.col("ended_at"))).alias("closed_at")))
    load = interval_load(orders, ["warehouse_id"], "opened_at", "closed_at", {"orders": F.lit(1), "units": F.col("units")})
    # what was open before the day's first change counts for the day, unless that change comes with midnight
    carried = F.when(F.col("at") > F.date_trunc("day", "at"), F.col("units_before"))
    days = load.groupBy("warehouse_id", utc_date("at").alias("backlog_date")).agg(
        F.max_by(F.struct("orders", "units"), "at").alias("last"), F.max(F.greatest("units", carried)).alias("peak_units"))
    closed_at_once = orders.filter("opened_at = closed_at").select("warehouse_id", utc_date("opened_at").alias("backlog_date")).distinct()
    return _with_quiet_days(days.select("warehouse_id", "backlog_date", "last.*", "peak_units"), closed_at_once)


def _with_quiet_days(days: DataFrame, more: DataFrame) -> DataFrame:
    """``days`` and those of ``more`` on which nothing changed, which carry the last totals on."""
    keys = ["warehouse_id", "backlog_date"]
    both = days.join(more, keys, "full")
    before = Window.partitionBy("warehouse_id").orderBy("backlog_date")
    last = {c: F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0)) for c in ("orders", "units")}
    return both.select(*keys, last["orders"].alias("open_orders"), last["units"].alias("open_units"), F.coalesce("peak_units", last["units"]).alias("peak_units"))


def latest_order_lines(events: DataFrame) -> DataFrame:
    """The lines of each order's latest event, and whether the order was ever fulfilled."""
    orders = events.filter("domain = 'orders'").groupBy(F.col("fields.order_id").alias("_order")).agg(
        F.max_by("event_id", F.struct("event_timestamp", "event_id")).alias("_event"), F.max(F.col("event_type") == "ORDER_FULFILLED").alias("fulfilled"))
    return (order_lines(events).join(orders, (F.col("order_id") == F.col("_order")) & (F.col("event_id") == F.col("_event")))
            .select("order_id", "line_no", "sku", "quantity", "unit_price", "fulfilled"))


def sku_return_rates(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Units returned against units fulfilled, for every SKU that an order line or a return names."""
    done = F.col("fulfilled")
    ordered = lines.groupBy("sku").agg(
        F.sum("quantity").alias("units_ordered"), F.sum(F.when(done, F.col("quantity"))).alias("units_fulfilled"),
        F.sum(F.when(done, F.col("quantity") * F.col("unit_price"))).alias("fulfilled_value"))
    returned = events.filter("event_type = 'RETURN_INITIATED'").groupBy(F.col("fields.sku").alias("sku")).agg(
        F.sum(F.col("fields.quantity").cast("bigint")).alias("units_returned"))
    numbers = ordered.join(returned, "sku", "full").fillna(0)
    return numbers.withColumn("return_rate", F.when(F.col("units_fulfilled") != 0, F.col("units_returned") / F.col("units_fulfilled")))


def orders_at_risk(events: DataFrame, as_of: str = RISK_AS_OF) -> DataFrame:
    """Open orders that share a SKU with a purchase order whose delivery is late."""
    events = events.filter(F.col("event_timestamp") < F.lit(f"{as_of}T00:00:00Z").cast("timestamp"))
    purchases = events.filter("domain = 'suppliers' and fields.po_number is not null").select(
        F.col("fields.po_number").alias("po_number"), F.col("fields.supplier_id").alias("supplier_id"), "event_type",
        F.from_json("fields.sku_list", "array<string>").alias("skus"), F.col("fields.expected_delivery_date").alias("due"))
    due = F.when(F.col("due").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("due", "yyyy-MM-dd"))
    late = purchases.groupBy("po_number").agg(F.max(F.col("event_type") == "SUPPLIER_PO_DELAYED").alias("delayed"), F.max(due).alias("due")).filter(
        F.col("delayed") & (F.col("due") >= F.lit(as_of).cast("date"))).select("po_number")
    named = purchases.join(late, "po_number", "left_semi")
    late_skus = (named.select("po_number", F.explode("skus").alias("sku")).distinct()
                 .join(named.select("po_number", "supplier_id").distinct(), "po_number").select("sku", "supplier_id").distinct())
    closed = events.filter(F.col("event_type").isin("ORDER_FULFILLED", "ORDER_CANCELLED")).select(F.col("fields.order_id").alias("order_id"))
    wanted = order_lines(events).select("order_id", "sku").filter("sku is not null").distinct().join(closed, "order_id", "left_anti")
    return wanted.join(late_skus, "sku").groupBy("order_id").agg(
        F.array_sort(F.collect_set("sku")).alias("late_skus"), F.array_sort(F.collect_set("supplier_id")).alias("supplier_ids"))


def _events(spark: SparkSession, base: str) -> DataFrame:
    """Events, checked and reduced to one per id once for all uses."""
    return materialize(unique_events(valid_events(checked(read_table(pin_utc(spark), base, "supply_messages")))).drop("raw_payload"), "supply-events")


def run_stock_projection(spark: SparkSession, base: str) -> DataFrame:
    return stock_projection(_events(spark, base))


def run_warehouse_backlog(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_backlog(_events(spark, base))


def run_sku_return_rates(spark: SparkSession, base: str) -> DataFrame:
    """Return rates over the order lines, which get a table of their own."""
    events = _events(spark, base)
    path = os.path.join(scratch_path(spark, "order-lines"), "order_lines")
    latest_order_lines(events).write.parquet(path)
    return sku_return_rates(spark.read.parquet(path), events)


def run_orders_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return orders_at_risk(_events(spark, base))
