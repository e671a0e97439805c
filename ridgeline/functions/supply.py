"""Supply-chain event contracts and the message validator.

Every broker message carries one JSON event.  An event is valid when it is a
JSON object of one of the known event types, carries every field its domain
requires with the right JSON type, has no unknown field, declares schema
version "1.0", respects the value bounds and has an ISO-8601 event time.

Validation is per message and needs a real JSON type check (a quoted "5" is
not the integer 5), which Spark's JSON functions cannot tell apart, so it runs
as an Arrow-batched pandas UDF: one small helper per row, no shuffle, fully
parallel over the input partitions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

# Event types per domain.
DOMAIN_EVENT_TYPES = {
    "orders": ["ORDER_CREATED", "ORDER_UPDATED", "ORDER_CANCELLED", "ORDER_FULFILLED"],
    "inventory": ["STOCK_RECEIVED", "STOCK_ADJUSTED", "STOCK_RESERVED", "STOCK_RELEASED"],
    "shipments": ["SHIPMENT_CREATED", "SHIPMENT_DISPATCHED", "SHIPMENT_IN_TRANSIT", "SHIPMENT_DELIVERED",
                  "SHIPMENT_DELAYED"],
    "returns": ["RETURN_INITIATED", "RETURN_RECEIVED", "RETURN_INSPECTED", "RETURN_REFUNDED"],
    "suppliers": ["SUPPLIER_ONBOARDED", "SUPPLIER_PO_ISSUED", "SUPPLIER_PO_ACKNOWLEDGED", "SUPPLIER_PO_DELAYED",
                  "SUPPLIER_RATING_UPDATED"],
}

# Business key fields per domain, joined with ':' into the partition key.
DOMAIN_KEY_FIELDS = {
    "orders": ["order_id"],
    "inventory": ["warehouse_id", "sku"],
    "shipments": ["shipment_id"],
    "returns": ["return_id"],
    "suppliers": ["supplier_id"],
}

# Fields every event carries.
COMMON_REQUIRED = ["event_id", "event_type", "event_timestamp", "schema_version", "source_system"]

# Per domain: required fields, optional fields, and the JSON type of each field.
DOMAIN_FIELDS = {
    "orders": {
        "required": ["warehouse_id", "order_id", "customer_id", "order_status", "line_items"],
        "optional": [],
        "types": {"warehouse_id": "string", "order_id": "string", "customer_id": "string",
                  "order_status": "string", "line_items": "array"},
    },
    "inventory": {
        "required": ["warehouse_id", "sku", "quantity_delta", "quantity_on_hand"],
        "optional": ["reference_order_id"],
        "types": {"warehouse_id": "string", "sku": "string", "quantity_delta": "integer",
                  "quantity_on_hand": "integer", "reference_order_id": "string"},
    },
    "shipments": {
        "required": ["shipment_id", "order_id", "carrier", "origin_warehouse_id"],
        "optional": ["tracking_number", "destination_postal_code", "estimated_delivery"],
        "types": {"shipment_id": "string", "order_id": "string", "carrier": "string",
                  "origin_warehouse_id": "string", "tracking_number": "string",
                  "destination_postal_code": "string", "estimated_delivery": "string"},
    },
    "returns": {
        "required": ["warehouse_id", "return_id", "order_id", "sku", "quantity", "reason_code"],
        "optional": ["inspection_result"],
        "types": {"warehouse_id": "string", "return_id": "string", "order_id": "string", "sku": "string",
                  "quantity": "integer", "reason_code": "string", "inspection_result": "string"},
    },
    "suppliers": {
        "required": ["supplier_id"],
        "optional": ["po_number", "sku_list", "expected_delivery_date", "rating"],
        "types": {"supplier_id": "string", "po_number": "string", "sku_list": "array",
                  "expected_delivery_date": "string", "rating": "number"},
    },
}

# Allowed values of the enumerated text fields.
ENUMS = {
    "order_status": ["PENDING", "CONFIRMED", "CANCELLED", "FULFILLED"],
    "reason_code": ["DAMAGED", "WRONG_ITEM", "NOT_NEEDED", "QUALITY_ISSUE", "OTHER"],
    "inspection_result": ["RESTOCKABLE", "DAMAGED_WRITE_OFF"],
}

SCHEMA_VERSION = "1.0"
ROWS_AT_ONCE = 500

EVENT_DOMAIN = {t: d for d, types in DOMAIN_EVENT_TYPES.items() for t in types}


def _is_type(v, kind: str) -> bool:
    if kind == "string":
        return isinstance(v, str)
    if kind == "integer":
        return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "array":
        return isinstance(v, list)
    if kind == "object":
        return isinstance(v, dict)
    return False


def parse_event_time(text) -> datetime | None:
    """ISO-8601 text to a naive UTC datetime; text without an offset is UTC."""
    if not isinstance(text, str):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    if ts.tzinfo is None:
        return ts
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def check_event(data) -> tuple[str | None, list[str], dict | None]:
    """(reason, errors, event): reason NULL for a valid event."""
    if data is None:
        return "invalid_json", ["$: no data"], None
    try:
        ev = json.loads(data, parse_constant=_reject_constant)
    except (ValueError, TypeError) as exc:
        return "invalid_json", [f"$: {exc}"], None
    if not isinstance(ev, dict):
        return "schema_validation_failed", ["$: not a JSON object"], None
    errors = []
    etype = ev.get("event_type")
    domain = EVENT_DOMAIN.get(etype) if isinstance(etype, str) else None
    if domain is None:
        return "schema_validation_failed", [f"event_type: unknown event type {etype!r}"], None
    spec = DOMAIN_FIELDS[domain]
    types = {"event_id": "string", "event_type": "string", "event_timestamp": "string",
             "schema_version": "string", "source_system": "string", **spec["types"]}
    for f in COMMON_REQUIRED + spec["required"]:
        if f not in ev:
            errors.append(f"{f}: required field missing")
    optional = set(spec["optional"])
    for f, v in ev.items():
        if f not in types:
            errors.append(f"{f}: unknown field")
        elif v is None and f in optional:
            continue  # an optional field may be sent as null
        elif not _is_type(v, types[f]):
            errors.append(f"{f}: expected {types[f]}")
    if ev.get("schema_version", SCHEMA_VERSION) != SCHEMA_VERSION:
        errors.append("schema_version: must be 1.0")
    for f, allowed in ENUMS.items():
        if f in ev and isinstance(ev[f], str) and f in types and ev[f] not in allowed:
            errors.append(f"{f}: not one of {allowed}")
    errors += _bounds(ev)
    if isinstance(ev.get("event_timestamp"), str) and parse_event_time(ev["event_timestamp"]) is None:
        errors.append("event_timestamp: not an ISO-8601 date-time")
    if errors:
        return "schema_validation_failed", errors, None
    return None, [], ev


def _bounds(ev: dict) -> list[str]:
    out = []
    items = ev.get("line_items")
    if isinstance(items, list):
        if not items:
            out.append("line_items: must not be empty")
        item_types = {"sku": "string", "quantity": "integer", "unit_price": "number"}
        for i, it in enumerate(items):
            if not isinstance(it, dict):
                out.append(f"line_items[{i}]: expected object")
                continue
            for f in item_types:
                if f not in it:
                    out.append(f"line_items[{i}].{f}: required field missing")
            for f, v in it.items():
                if f not in item_types:
                    out.append(f"line_items[{i}].{f}: unknown field")
                elif not _is_type(v, item_types[f]):
                    out.append(f"line_items[{i}].{f}: expected {item_types[f]}")
                elif f == "quantity" and v < 1:
                    out.append(f"line_items[{i}].quantity: must be >= 1")
                elif f == "unit_price" and not v >= 0:
                    out.append(f"line_items[{i}].unit_price: must be >= 0")
    for f, low in (("quantity", 1), ("quantity_on_hand", 0)):
        v = ev.get(f)
        if _is_type(v, "integer") and v < low:
            out.append(f"{f}: must be >= {low}")
    r = ev.get("rating")
    if _is_type(r, "number") and not (0 <= r <= 5):
        out.append("rating: must be between 0 and 5")
    skus = ev.get("sku_list")
    if isinstance(skus, list):
        for i, s in enumerate(skus):
            if not isinstance(s, str):
                out.append(f"sku_list[{i}]: expected string")
    return out


_EPOCH = datetime(1970, 1, 1)
_MICRO = timedelta(microseconds=1)


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, float) and math.isfinite(v) and v.is_integer():
        return str(int(v))
    return json.dumps(v)


CHECK_SCHEMA = StructType([
    StructField("reason", StringType()), StructField("detail", StringType()),
    StructField("event_id", StringType()), StructField("event_type", StringType()),
    StructField("domain", StringType()), StructField("partition_key", StringType()),
    StructField("event_time_us", LongType()), StructField("source_system", StringType()),
    StructField("fields", MapType(StringType(), StringType())),
])


@pandas_udf(CHECK_SCHEMA)
def check_messages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Validate message payloads; valid rows also get their parsed fields.

    Parsed events take many times the room of their text, so only a few
    hundred are held at a time, however large Spark's batches are.
    """
    for data in batches:
        for at in range(0, max(len(data), 1), ROWS_AT_ONCE):
            yield _verdicts(data.iloc[at:at + ROWS_AT_ONCE])


# else a filter on the verdict makes Spark check every message twice, in a second Python process per task
check_messages = check_messages.asNondeterministic()


def _verdicts(data: pd.Series) -> pd.DataFrame:
    rows = []
    for d in data:
        reason, errors, ev = check_event(d)
        if ev is None:
            rows.append((reason, "; ".join(errors), None, None, None, None, None, None, None))
            continue
        domain = EVENT_DOMAIN[ev["event_type"]]
        key = ":".join(ev[f] for f in DOMAIN_KEY_FIELDS[domain])
        fields = {k: _text(v) for k, v in ev.items()}
        ts = parse_event_time(ev["event_timestamp"])
        micros = (ts - _EPOCH) // _MICRO
        rows.append((None, None, ev["event_id"], ev["event_type"], domain, key, micros, ev["source_system"], fields))
    return pd.DataFrame(rows, columns=["reason", "detail", "event_id", "event_type", "domain", "partition_key",
                                       "event_time_us", "source_system", "fields"])


def topic_of(domain: str | Column) -> Column:
    """Destination topic of a domain's events."""
    d = F.col(domain) if isinstance(domain, str) else domain
    return F.concat(F.lit("supplychain."), d, F.lit(".v1"))
