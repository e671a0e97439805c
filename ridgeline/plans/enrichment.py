"""Enrich shipment events with carrier tracking data from a lookup service.

The service is the caller's: a callable taking a list of
``{"shipment_id", "carrier"}`` requests and returning one
``{"carrier_status", "estimated_arrival"}`` per request.  Tasks call it for a
batch of parcels at a time.  When a batch fails, its halves are asked for on
their own, so a parcel that the service can't answer is found and its
neighbours are still enriched.  That parcel is tried three times in all and
then keeps NULL fields and the error; no event is ever dropped, and events
that need no lookup pass through.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.plans import supply

ENRICHED_TYPES = ["SHIPMENT_DISPATCHED", "SHIPMENT_IN_TRANSIT"]
ATTEMPTS = 3
ANSWER_COLUMNS = ["carrier_status", "estimated_arrival", "lookup_attempts", "lookup_error"]
OUT_SCHEMA = ("event_id string, shipment_id string, carrier string, event_type string, event_timestamp timestamp, "
              "carrier_status string, estimated_arrival timestamp, lookup_attempts int, lookup_error string")


def _ask(lookup: Callable, requests: list[dict], attempts: int, backoff: float) -> list[tuple]:
    """(status, arrival, attempts, error) for each request; only single requests are tried again as they are."""
    error = None
    for attempt in range(1, attempts + 1 if len(requests) == 1 else 2):
        try:
            answers = list(lookup(requests))
            if len(answers) != len(requests):
                raise ValueError(f"{len(answers)} answers for {len(requests)} requests")
            return [(a.get("carrier_status"), a.get("estimated_arrival"), attempt, None) for a in answers]
        except Exception as exc:  # whatever the service raises, the events stay
            error = f"{type(exc).__name__}: {exc}"
            time.sleep(backoff * 2 ** (attempt - 1) if attempt < attempts else 0)
    if len(requests) == 1:
        return [(None, None, attempts, error)]
    half = len(requests) // 2
    return _ask(lookup, requests[:half], attempts, backoff) + _ask(lookup, requests[half:], attempts, backoff)


def _enrich(lookup: Callable, attempts: int, batch_size: int, backoff: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            wanted = frame.index[frame["event_type"].isin(ENRICHED_TYPES)]
            found = []
            for start in range(0, len(wanted), batch_size):
                some = frame.loc[wanted[start:start + batch_size]]
                requests = [{"shipment_id": s, "carrier": c} for s, c in zip(some["shipment_id"], some["carrier"])]
                found += _ask(lookup, requests, attempts, backoff)
            answers = pd.DataFrame(found, index=wanted, columns=ANSWER_COLUMNS).reindex(frame.index)
            answers["estimated_arrival"] = pd.to_datetime(answers["estimated_arrival"])
            answers["lookup_attempts"] = answers["lookup_attempts"].fillna(0).astype("int32")
            yield pd.concat([frame, answers.astype({"carrier_status": object, "lookup_error": object})], axis=1)
    return run


def enrich_shipments(events: DataFrame, lookup: Callable, attempts: int = ATTEMPTS, batch_size: int = 100,
                     backoff: float = 0.2) -> DataFrame:
    """All shipment events; those on their way carry what the carrier says about them."""
    rows = events.filter(F.col("event_type").startswith("SHIPMENT_")).select(
        "event_id", F.col("fields").getItem("shipment_id").alias("shipment_id"),
        F.col("fields").getItem("carrier").alias("carrier"), "event_type", "event_timestamp")
    return rows.mapInPandas(_enrich(lookup, attempts, batch_size, backoff), OUT_SCHEMA)


def tracking_stand_in(requests: list[dict]) -> list[dict]:
    """A carrier tracking service for runs without a real one: every parcel is in transit, due in three days."""
    now = dt.datetime(2026, 3, 31)
    return [{"carrier_status": "IN_TRANSIT" if r["carrier"] else None,
             "estimated_arrival": now + dt.timedelta(days=3)} for r in requests]


def run_enrich_shipments(spark, base):
    return enrich_shipments(supply._events(spark, base), tracking_stand_in)
