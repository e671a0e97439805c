import datetime as dt

from ridgeline.plans import enrichment as E


def _events(spark):
    rows = [(f"e{i}", t, dt.datetime(2026, 3, 1, i), {"shipment_id": f"S{i}", "carrier": "C"})
            for i, t in enumerate(["SHIPMENT_DISPATCHED", "SHIPMENT_IN_TRANSIT", "SHIPMENT_CREATED",
                                   "SHIPMENT_IN_TRANSIT"])]
    return spark.createDataFrame(rows, "event_id string, event_type string, event_timestamp timestamp, "
                                       "fields map<string,string>")


def test_enrich_adds_fields(spark):
    out = {r.event_id: r for r in E.enrich_shipments(_events(spark), E.tracking_stand_in).collect()}
    assert set(out) == {"e0", "e1", "e2", "e3"}
    assert out["e2"][-4:] == (None, None, 0, None)  # not on its way yet: no lookup
    assert out["e0"].carrier_status == "IN_TRANSIT" and out["e0"].lookup_attempts == 1
    assert out["e1"].estimated_arrival == dt.datetime(2026, 4, 3)


def test_failed_lookups_keep_rows(spark):
    def down(requests):
        raise ConnectionError("carrier service down")

    out = E.enrich_shipments(_events(spark), down, backoff=0.0).collect()
    assert len(out) == 4
    out = [r for r in out if r.event_type != "SHIPMENT_CREATED"]
    assert all(r.carrier_status is None and r.estimated_arrival is None and r.lookup_attempts == 3
               and r.lookup_error.startswith("ConnectionError") for r in out)


def test_a_parcel_that_breaks_the_lookup_leaves_its_neighbours_enriched(spark):
    def picky(requests):
        if any(r["shipment_id"] == "S13" for r in requests):
            raise ValueError("unknown parcel")
        return [{"carrier_status": r["shipment_id"], "estimated_arrival": None} for r in requests]

    rows = [(f"e{i}", "SHIPMENT_IN_TRANSIT", dt.datetime(2026, 3, 1), {"shipment_id": f"S{i}"}) for i in range(40)]
    events = spark.createDataFrame(rows, "event_id string, event_type string, event_timestamp timestamp, fields map<string,string>").coalesce(1)
    out = {r.shipment_id: r for r in E.enrich_shipments(events, picky, backoff=0.0).collect()}
    assert len(out) == 40 and {s for s, r in out.items() if r.carrier_status != s} == {"S13"}
    assert out["S13"].lookup_attempts == 3 and out["S13"].lookup_error == "ValueError: unknown parcel"
