import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
import pandas as pd

from ridgeline.functions.supply import check_event, check_messages, parse_event_time
from ridgeline.plans import supply

# Made-up events for the validator checks.
GOOD_ORDER = {"event_id": "e1", "event_type": "ORDER_CREATED", "event_timestamp": "2026-01-01T00:00:00Z",
              "schema_version": "1.0", "source_system": "oms", "warehouse_id": "W", "order_id": "O",
              "customer_id": "C", "order_status": "PENDING",
              "line_items": [{"sku": "S", "quantity": 1, "unit_price": 2.5}]}


def _reason(ev):
    return check_event(ev if isinstance(ev, str) else json.dumps(ev))[0]


def test_validator_cases():
    assert _reason(GOOD_ORDER) is None
    assert _reason("") == "invalid_json"
    assert _reason("{not json") == "invalid_json"
    assert _reason("[1, 2]") == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "event_type": "order_created"}) == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "schema_version": "2.0"}) == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "notes": "x"}) == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "order_id": 5}) == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "line_items": []}) == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "line_items": [{"sku": "S", "quantity": 0, "unit_price": 1}]}) \
        == "schema_validation_failed"
    assert _reason({**GOOD_ORDER, "event_timestamp": "yesterday"}) == "schema_validation_failed"
    no_customer = {k: v for k, v in GOOD_ORDER.items() if k != "customer_id"}
    assert _reason(no_customer) == "schema_validation_failed"
    # no offset means UTC
    assert _reason({**GOOD_ORDER, "event_timestamp": "2026-01-01T00:00:00"}) is None


def _brute_events(base):
    rows = duckdb.sql(f"select message_id, publish_time, data from '{base}/supply_messages.parquet'").fetchall()
    best = {}
    for mid, pt, data in rows:
        reason, _, ev = check_event(data)
        if reason is None:
            key = (pt, mid)
            if ev["event_id"] not in best or key < best[ev["event_id"]][0]:
                best[ev["event_id"]] = (key, ev)
    return [ev for _, ev in best.values()]


def test_inventory_snapshot_brute_force(spark, sf001):
    latest = {}
    for ev in _brute_events(sf001):
        if ev["event_type"].startswith("STOCK_"):
            k = (ev["warehouse_id"], ev["sku"])
            o = (parse_event_time(ev["event_timestamp"]), ev["event_id"])
            if k not in latest or o > latest[k][0]:
                latest[k] = (o, int(ev["quantity_on_hand"]))
    got = {(r.warehouse_id, r.sku): (r.current_quantity_on_hand, r.low_stock_flag)
           for r in supply.run_inventory_snapshot(spark, sf001).collect()}
    want = {k: (q, q <= 10) for k, (_, q) in latest.items()}
    assert got == want


def test_supplier_scorecard_brute_force(spark, sf001):
    agg = defaultdict(lambda: [0, 0, 0, None])
    for ev in _brute_events(sf001):
        if not ev["event_type"].startswith("SUPPLIER_"):
            continue
        a = agg[ev["supplier_id"]]
        a[0] += ev["event_type"] == "SUPPLIER_PO_ISSUED"
        a[1] += ev["event_type"] == "SUPPLIER_PO_ACKNOWLEDGED"
        a[2] += ev["event_type"] == "SUPPLIER_PO_DELAYED"
        if ev.get("rating") is not None:
            o = (parse_event_time(ev["event_timestamp"]), ev["event_id"])
            if a[3] is None or o > a[3][0]:
                a[3] = (o, float(ev["rating"]))
    got = {r.supplier_id: (r.pos_issued, r.pos_acknowledged, r.pos_delayed, r.latest_rating)
           for r in supply.run_supplier_scorecard(spark, sf001).collect()}
    want = {k: (a[0], a[1], a[2], a[3][1] if a[3] else None) for k, a in agg.items()}
    assert got == want


def _first_arrivals(base):
    """(event id, message id) of each valid message whose event had not passed in its minute, in order of publishing."""
    rows = duckdb.sql(f"select publish_time, message_id, data from '{base}/supply_messages.parquet'").fetchall()
    seen, kept, dead = set(), [], []
    for _, message, data in sorted(rows):
        reason, _, ev = check_event(data)
        if reason:
            dead.append((message, reason))
            continue
        key = ev["event_id"], parse_event_time(ev["event_timestamp"]).replace(second=0, microsecond=0)
        if key not in seen:
            seen.add(key)
            kept.append((ev["event_id"], message))
    return sorted(kept), sorted(dead)


def test_silver_merge_is_published_once(spark, sf001):
    """Events before the cut-off, and later ones from 26 hours before the merge on."""
    cut, start = dt.datetime(2026, 2, 15), dt.datetime(2026, 2, 14, 22)
    want = sorted(ev["event_id"] for ev in _brute_events(sf001) if (t := parse_event_time(ev["event_timestamp"])) < cut or t >= start)
    got = supply.run_supply_silver_merge(spark, sf001)
    assert sorted(r.event_id for r in got.select("event_id").collect()) == want
    assert supply.silver_merge(got, got, supply.MERGE_AS_OF).count() == len(want)


def test_few_parsed_messages_are_held_at_once():
    parts = list(check_messages.func(iter([pd.Series(["{"] * 1200), pd.Series([], dtype=object)])))
    assert sum(map(len, parts)) == 1200 and max(map(len, parts)) <= 500


def test_messages_are_checked_once(spark):
    messages = spark.createDataFrame([("m1", None, "{}")], "message_id string, publish_time timestamp, data string")  # made up for the test
    for events in (supply.route_events(supply.checked(messages)), supply.unique_events(supply.valid_events(supply.checked(messages)))):
        plan = events._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
