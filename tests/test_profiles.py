import datetime as dt
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import profiles as P
from ridgeline.session import checkpoint_root
from tests.oracle import assert_same


def test_upsert_matches_sql(spark, sf001):
    assert_same(P.run_user_profile_upsert(spark, sf001), sf001, P.USER_PROFILE_UPSERT_SQL)


def test_snapshot_matches_sql(spark, sf001):
    assert_same(P.run_profile_snapshot_as_of(spark, sf001), sf001, P.PROFILE_SNAPSHOT_AS_OF_SQL)


def test_mask_matches_sql(spark, sf001):
    assert_same(P.run_mask_profiles(spark, sf001), sf001, P.MASK_PROFILES_SQL)


def _messages(spark, rows):
    return spark.createDataFrame(rows, P.MESSAGE_SCHEMA)


def _msg(i, value, part=0, ts=None):
    return (None, value, "users", part, i, ts or dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i))


# Made-up profile messages for the test, including malformed ones.
MESSAGES = [
    _msg(0, '{"id": "a", "first_name": "Ann", "email": "ann@x.example", "phone": "1"}'),
    _msg(1, '{"id": "a", "first_name": "Ann\\u00e9", "extra": 5}'),
    _msg(2, 'not json'),
    _msg(3, '[1, 2]'),
    _msg(4, '{"first_name": "no id"}'),
    _msg(5, '{"id": "", "first_name": "empty id"}'),
    _msg(6, '{"id": "b", "first_name": "Bö"}', part=1),
]


def test_stream_restart_and_replay(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _messages(spark, MESSAGES[:3]).write.parquet(str(src / "batch1"))
    table, chk = str(tmp_path / "table"), str(tmp_path / "chk")
    first = P.run_profile_stream(spark, str(src / "*"), table, chk)
    assert {r.id for r in first.collect()} == {"a"}
    # a second landing after a stop: the restarted query only reads the new file
    _messages(spark, MESSAGES[3:]).write.parquet(str(src / "batch2"))
    final = P.profile_table(P.run_profile_stream(spark, str(src / "*"), table, chk))
    got = {r.id: r for r in final.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].first_name == "Anné" and got["a"].email is None and got["a"].phone is None
    assert got["b"].first_name == "Bö"
    # replaying the whole log as one more batch leaves the table unchanged
    current = P.read_current(spark, table)
    replay = P.merge_profiles(current, P.parse_profiles(_messages(spark, MESSAGES)))
    assert sorted(map(tuple, P.profile_table(replay).collect())) == sorted(map(tuple, final.collect()))


def _luhn(digits):
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def _brute(value):
    out = {}
    out["EMAIL_ADDRESS"] = len(re.findall(P.EMAIL_PATTERN, value))
    out["IP_ADDRESS"] = len(re.findall(P.IP_PATTERN, value))
    out["CREDIT_CARD_NUMBER"] = sum(1 for m in re.findall(P.CARD_CANDIDATE, value)
                                    if _luhn(re.sub("[ -]", "", m)))
    dates = 0
    for m in re.findall(P.DATE_PATTERN, value):
        try:
            dt.date.fromisoformat(m)
            dates += 1
        except ValueError:
            pass
    out["DATE"] = dates
    return out


def test_pii_scan_matches_brute_force(spark):
    # made-up values: fake card numbers, addresses and dates
    values = ["4111 1111 1111 1111", "4111-1111-1111-1112", "call 10.0.0.1 or 256.1.1.1", "1.2.3.4.5",
              "born 2024-02-29, not 2026-02-30", "a@b.co and c.d@e.example", None, "", "79927398713 x",
              "12345678901234567890", "x 4539 1488 0343 6467 y 2026-01-01T00:00"]
    df = spark.createDataFrame([(v,) for v in values], "note string")
    got = {(r.column_name, r.info_type): (r.rows_with_findings, r.findings) for r in P.scan_pii(df).collect()}
    want = {}
    for v in values:
        if v is None:
            continue
        for t, n in _brute(v).items():
            if n:
                rows, total = want.get(("note", t), (0, 0))
                want[("note", t)] = (rows + 1, total + n)
    assert got == want


def test_crypto_shred_roundtrip(spark, tmp_path):
    table = spark.createDataFrame([("u1", "Ann", "Lee", "f", "1 Road", "111", "a@x.example", "ann", "2026", "5",
                                    "pic"), ("u2", "Bo", None, "m", None, None, None, "bo", None, None, None)],
                                  ", ".join(f"{c} string" for c in P.PROFILE_FIELDS))
    keys = P.create_user_keys(table, str(tmp_path / "keys"))
    enc = P.encrypt_profiles(table, keys)
    assert enc.filter(F.col("first_name") == "Ann").count() == 0
    plain = {r.id: r for r in P.decrypt_profiles(enc, keys).collect()}
    assert plain["u1"].first_name == "Ann" and plain["u2"].last_name is None
    # another user's key (or the wrong associated data) does not open the value
    swapped = keys.select(F.when(F.col("id") == "u1", "u2").otherwise("u1").alias("id"), "key", "state")
    assert {r.first_name for r in P.decrypt_profiles(enc, swapped).collect()} == {None}
    enc = spark.createDataFrame(enc.collect(), enc.schema)
    key = {r.id: bytes(r.key) for r in keys.collect()}

    def on_disk(value):
        copies = Path(checkpoint_root(spark)).glob("corrected-*/*.parquet")
        return any(value in p.read_bytes() for p in [*tmp_path.rglob("*.parquet"), *copies])

    assert on_disk(key["u1"]) and on_disk(key["u2"])
    P.set_key_state(str(tmp_path / "keys"), table, P.KEY_DISABLED)
    assert {r.first_name for r in P.decrypt_profiles(enc, P.read_user_keys(spark, str(tmp_path / "keys"))).collect()} == {None}
    P.set_key_state(str(tmp_path / "keys"), table, P.KEY_ENABLED)
    shredded = P.set_key_state(str(tmp_path / "keys"), table.filter("id = 'u1'"), P.KEY_DESTROYED)
    assert not on_disk(key["u1"]) and on_disk(key["u2"])
    out = {r.id: r for r in P.decrypt_profiles(enc, shredded).collect()}
    assert out["u1"].key_state == "DESTROYED" and out["u1"].first_name is None
    assert out["u2"].first_name == "Bo"
