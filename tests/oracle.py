"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, dict):  # a struct; Spark gives its values as a tuple
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, places=6):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], places) for c in cols))
    return cols, out


def assert_same(df, base, sql, places=6):
    cols, got = rows_of(df, places)
    dcols, want = duck(base, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    want = [tuple(_norm(v, places) for v in r) for r in want]
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; extra={extra} missing={missing}")
