import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import session_attribution as S
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def cycles_and_channels(spark, sf001):
    return S._cycles_and_channels(spark, sf001)


def test_cycles_match_sql(cycles_and_channels, sf001):
    assert_same(cycles_and_channels[0], sf001, S.CONVERSION_CYCLES_SQL)


def test_time_decay_matches_sql(cycles_and_channels, sf001):
    assert_same(S.time_decay_attribution(cycles_and_channels[0]), sf001, S.TIME_DECAY_ATTRIBUTION_SQL)


def test_click_shares_sum_to_one_or_zero(cycles_and_channels):
    cycles, channels = cycles_and_channels
    clicks = S.click_attribution(cycles, channels)
    cols = [c for c in clicks.columns if c.endswith("_pct")]
    sums = clicks.groupBy(*S.CYCLE).agg(*[F.sum(c).alias(c) for c in cols]).collect()
    assert sums
    for r in sums:
        for c in cols:
            assert abs(r[c] - 1.0) < 1e-9 or r[c] == 0.0, (r, c)
        assert r.first_click_attrib_pct == 1.0 and r.last_click_attrib_pct == 1.0


def test_totals_balance(cycles_and_channels):
    cycles, channels = cycles_and_channels
    out = S.attributed_outcomes(cycles, S.click_attribution(cycles, channels), S.time_decay_attribution(cycles))
    checks = S.check_attribution_totals(out, cycles)
    assert checks.count() == 40
    S.attribution_totals_gate(checks)


def test_gate_returns_the_rows_it_judged(spark):
    rows = spark.createDataFrame([("first_click", "orders", 0.0), ("first_paid_click", "orders", -3.0)],
                                 "model string, outcome string, difference double")
    checks = (rows.groupBy("model", "outcome").agg(F.sum("difference").alias("difference"))
              .withColumn("passed", F.abs("difference") <= 0.01))
    out = S.attribution_totals_gate(checks)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()  # stored, not computed again
    assert {(r.model, r.difference, r.passed) for r in out.collect()} == {
        ("first_click", 0.0, True), ("first_paid_click", -3.0, False)}
    with pytest.raises(S.AttributionTotalsError, match="first_paid_click/orders"):
        S.attribution_totals_gate(checks, ["first_paid_click"])


def _ev(spark, rows):
    return spark.createDataFrame(rows, "blended_user_id string, session_id string, event_id string, "
                                       "event_ts timestamp, event_type string, total_revenue decimal(18,2)")


def test_cycles_read_the_log_once(spark):
    t = dt.datetime(2026, 1, 1, 10)
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for r in rows:
            reads.add(1)
            yield r

    # u has two orders at the same time and one event that comes twice; v has no revenue
    rows = [("u", "s1", "e1", t, "order_checkout", Decimal(10)), ("u", "s1", "e2", t, "order_checkout", Decimal(5)),
            ("u", "s1", "e2", t, "order_checkout", Decimal(5)), ("v", "s2", "e3", t, "order_checkout", None),
            ("v", "s2", "e4", t, "contact_us_pressed", None), ("v", "s2", "e5", t, None, None)]
    plain = _ev(spark, rows)
    events = spark.createDataFrame(plain.rdd.mapPartitions(counted), plain.schema)
    sessions = spark.createDataFrame([("s1", "u", t), ("s2", "v", t), ("s3", "w", t)],
                                     "session_id string, blended_user_id string, session_start_ts timestamp")
    got = {r.session_id: (r.count_registration_conversions, r.count_first_order_conversions,
                          r.count_repeat_order_conversions, int(r.first_order_total_revenue),
                          int(r.repeat_order_total_revenue)) for r in S.conversion_cycles(sessions, events).collect()}
    assert got == {"s1": (0, 1, 2, 10, 10), "s2": (1, 1, 0, 0, 0)}
    assert reads.value == len(rows)


def test_cycles_small(spark):
    t = dt.datetime
    sessions = spark.createDataFrame([
        ("s1", "u", t(2026, 1, 1, 10)), ("s2", "u", t(2026, 1, 3, 10)), ("s3", "u", t(2026, 1, 5, 10)),
        ("s4", "u", t(2026, 1, 6, 10)), ("s5", "u", t(2026, 1, 9, 10)),
    ], "session_id string, blended_user_id string, session_start_ts timestamp")
    events = _ev(spark, [
        ("u", "s2", "e1", t(2026, 1, 3, 10, 5), "order_checkout", Decimal(10)),
        ("u", "s4", "e2", t(2026, 1, 6, 10, 5), "order_checkout", None),
        ("u", "s4", "e3", t(2026, 1, 6, 10, 6), "contact_us_pressed", None),
        ("u", "s4", "e4", t(2026, 1, 6, 10, 7), "contact_us_pressed", None),
    ])
    got = {r.session_id: r for r in S.conversion_cycles(sessions, events).collect()}
    assert set(got) == {"s1", "s2", "s3", "s4"}
    assert (got["s1"].user_conversion_cycle, got["s2"].user_conversion_cycle, got["s3"].user_conversion_cycle) == (
        1, 1, 2)
    assert got["s1"].days_before_conversion == 2 and got["s3"].days_before_conversion == 1
    assert got["s2"].count_first_order_conversions == 1 and str(got["s2"].first_order_total_revenue) == "10.00"
    s4 = got["s4"]
    assert (s4.count_repeat_order_conversions, s4.count_registration_conversions) == (1, 1)
    assert str(s4.repeat_order_total_revenue) == "0.00"
