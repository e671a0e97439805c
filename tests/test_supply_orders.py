import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from ridgeline.functions.json import explode_json_array
from ridgeline.functions.supply import EVENT_DOMAIN
from ridgeline.plans import supply_orders
from tests.oracle import rows_of

EVENT = "event_id string, event_type string, domain string, event_timestamp timestamp, fields map<string,string>"


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events with few ids, SKUs and instants, so that ties and repeats abound."""
    rng = random.Random(11)
    rows = []
    for i in range(700):
        kind = rng.choice(["ORDER_CREATED"] * 3 + ["ORDER_UPDATED", "ORDER_CANCELLED", "ORDER_FULFILLED", "STOCK_RECEIVED", "RETURN_INITIATED",
                                                   "SUPPLIER_PO_ISSUED", "SUPPLIER_PO_DELAYED"])
        at = dt.datetime(2026, 2, 10) + dt.timedelta(days=rng.randrange(40), hours=rng.choice([0, 0, 5, 23]))
        sku = lambda: f"S{rng.randrange(30)}"
        fields = {"order_id": f"o{rng.randrange(150)}", "warehouse_id": rng.choice(["W1", "W1", "w1"]), "sku": sku(), "quantity": str(rng.randrange(1, 9)),
                  "quantity_delta": str(rng.randrange(-2, 40))}
        if kind.startswith("ORDER"):
            fields["line_items"] = json.dumps([{"sku": sku(), "quantity": rng.choice([1, 2.0, 7]), "unit_price": 2.5} for _ in range(rng.randrange(1, 4))])
        if kind.startswith("SUPPLIER"):
            fields = {"supplier_id": f"p{rng.randrange(4)}", "po_number": rng.choice([None, *map(str, range(30))]),
                      "sku_list": rng.choice([None, json.dumps([sku()]), "[]"]), "expected_delivery_date": rng.choice([None, "2026-03-15", "2026-03-14", "soon", "2026-3-20"])}
        rows.append((f"e{i:04d}", kind, EVENT_DOMAIN[kind], at, fields))
    return rows, spark.createDataFrame(rows, EVENT)


@pytest.fixture(scope="module")
def real_events(spark, sf001):
    df = supply_orders._events(spark, sf001)
    rows = [(r.event_id, r.event_type, r.domain, r.event_timestamp, r.fields) for r in df.collect()]
    return rows, df


@pytest.fixture(params=["events", "real_events"])
def both(request):
    return request.getfixturevalue(request.param)


def lines(fields):
    return [(i["sku"], int(i["quantity"]), i["unit_price"]) for i in json.loads(fields["line_items"])]


def got(df):
    return sorted(rows_of(df)[1], key=str)


def test_stock_projection(both):
    rows, df = both
    demand, stock = defaultdict(int), defaultdict(int)
    for _, kind, _, at, f in rows:
        if kind == "ORDER_CREATED" and dt.date(2026, 2, 15) <= at.date() <= dt.date(2026, 3, 16):
            for sku, n, _ in lines(f):
                demand[at.date(), f["warehouse_id"], sku] += n
        if kind == "STOCK_RECEIVED":
            stock[at.date(), f["warehouse_id"], f["sku"]] += int(f["quantity_delta"])
    want = []
    for day, *pair in demand:
        need, have = (sum(n for (d, *p), n in side.items() if p == pair and d <= day) for side in (demand, stock))
        if have - need <= 20:
            want.append((day, *pair, need, have, have - need, "Out of Stock" if have <= need else "Low" if have - need <= 10 else "Medium"))
    assert got(supply_orders.stock_projection(df)) == sorted(want, key=str) and want


def test_warehouse_backlog(both):
    rows, df = both
    opened, ended = {}, defaultdict(list)
    for event, kind, _, at, f in rows:
        if kind == "ORDER_CREATED":
            opened[f["order_id"]] = min(opened.get(f["order_id"], (at, event, f)), (at, event, f), key=lambda o: o[:2])
        if kind in ("ORDER_FULFILLED", "ORDER_CANCELLED"):
            ended[f["order_id"]].append(at)
    orders = defaultdict(list)
    for order, (at, _, f) in opened.items():
        orders[f["warehouse_id"]].append((at, min((t for t in ended[order] if t >= at), default=dt.datetime.max), sum(n for _, n, _ in lines(f))))
    want = []
    for warehouse, its in orders.items():
        for day in {t.date() for a, b, _ in its for t in (a, b) if t < dt.datetime.max}:
            midnight = dt.datetime.combine(day, dt.time())
            instants = {midnight} | {t for a, b, _ in its for t in (a, b) if t.date() == day}
            units = {t: sum(n for a, b, n in its if a <= t < b) for t in instants}
            want.append((warehouse, day, sum(a <= max(instants) < b for a, b, _ in its), units[max(instants)], max(units.values())))
    assert got(supply_orders.warehouse_backlog(df)) == sorted(want, key=str) and want


def test_sku_return_rates(both):
    rows, df = both
    latest, fulfilled, total = {}, set(), defaultdict(lambda: [0, 0, 0.0, 0])
    for event, kind, domain, at, f in rows:
        if domain == "orders":
            latest[f["order_id"]] = max(latest.get(f["order_id"], (at, event, f)), (at, event, f), key=lambda o: o[:2])
            fulfilled |= {f["order_id"]} if kind == "ORDER_FULFILLED" else set()
        if kind == "RETURN_INITIATED":
            total[f["sku"]][3] += int(f["quantity"])
    for order, (_, _, f) in latest.items():
        for sku, n, price in lines(f):
            total[sku][0] += n
            if order in fulfilled:
                total[sku][1] += n
                total[sku][2] += n * price
    want = [(sku, a, b, round(c, 6), d, round(d / b, 6) if b else None) for sku, (a, b, c, d) in total.items()]
    assert got(supply_orders.sku_return_rates(supply_orders.latest_order_lines(df), df)) == sorted(want, key=str)


def test_orders_at_risk(both):
    rows, df = both
    rows = [r for r in rows if r[3] < dt.datetime(2026, 3, 15)]
    purchases, orders, closed = defaultdict(list), defaultdict(set), set()
    for _, kind, domain, _, f in rows:
        if domain == "suppliers" and f.get("po_number"):
            purchases[f["po_number"]].append((kind, f))
        if domain == "orders":
            orders[f["order_id"]] |= {sku for sku, _, _ in lines(f)}
            closed |= {f["order_id"]} if kind in ("ORDER_FULFILLED", "ORDER_CANCELLED") else set()
    late = defaultdict(set)
    for its in purchases.values():
        due = [f.get("expected_delivery_date") or "" for _, f in its]
        if any(k == "SUPPLIER_PO_DELAYED" for k, _ in its) and any(len(d) == 10 and d >= "2026-03-15" for d in due):
            for sku in {s for _, f in its for s in json.loads(f.get("sku_list") or "[]")}:
                late[sku] |= {f["supplier_id"] for _, f in its}
    want = [(o, tuple(sorted(skus & set(late))), tuple(sorted({p for s in skus & set(late) for p in late[s]})))
            for o, skus in orders.items() if o not in closed and skus & set(late)]
    assert got(supply_orders.orders_at_risk(df)) == sorted(want, key=str)


def test_json_arrays(spark):
    texts = ['{"a": [{"n": 1}, {"n": "x"}, 5]}', '{"a": []}', '{"a": [{"n": 1}', '{"b": 1}', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = explode_json_array(df, "text", "$.a", {"n": "bigint"}, "at").select("id", "at", "n").collect()
    assert sorted(map(tuple, rows), key=str) == [(0, 0, 1), (0, 1, None), (0, 2, None), (1, None, None), (2, None, None), (3, None, None), (4, None, None)]
