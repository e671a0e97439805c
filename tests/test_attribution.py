import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import attribution as A
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["classify_channels", "touchpoints", "conversions_by_customer",
                                  "paths_to_conversion", "paths_to_non_conversion", "path_summary",
                                  "channel_counts", "heuristic_attribution"])
def test_matches_sql(spark, sf001, name):
    df = getattr(A, "run_" + name)(spark, sf001)
    assert_same(df, sf001, getattr(A, name.upper() + "_SQL"))


def test_path_transforms_example(spark):
    paths = spark.createDataFrame([("a > a > a > Direct > a > Direct > Direct",), ("Direct > Direct",), ("x",)],
                                  "path string")
    got = {r.path: r for r in A.path_transform_variants(paths, paths.limit(0)).collect()}
    r = got["a > a > a > Direct > a > Direct > Direct"]
    assert (r.trimmed_2, r.exposure, r.first, r.frequency, r.remove_direct, r.remove_last_direct) == (
        "Direct > Direct", "a > Direct > a > Direct", "a > Direct", "a(4) > Direct(3)", "a > a > a > a",
        "a > a > a > Direct > a")
    d = got["Direct > Direct"]
    assert d.remove_direct == "Direct > Direct" and d.remove_last_direct == "Direct > Direct"
    assert got["x"].trimmed_2 == "x" and got["x"].frequency == "x(1)"


def _brute_loo(summary_rows):
    rate = {}
    for r in summary_rows:
        tot = r.conversions + r.non_conversions
        rate[r.transformed_path] = r.conversions / tot if tot else 0.0
    out = {}
    for r in summary_rows:
        chs = r.transformed_path.split(" > ")
        p = rate[r.transformed_path]
        if len(chs) == 1:
            m = [p]
        else:
            m = [max(p - rate.get(" > ".join(chs[:i] + chs[i + 1:]), 0.0), 0.0) for i in range(len(chs))]
        s = sum(m)
        w = [x / s for x in m] if s > 0 else [0.0] * (len(chs) - 1) + [1.0]
        acc = defaultdict(float)
        for c, x in zip(chs, w):
            acc[c] += x
        for c, x in acc.items():
            out[(r.transformed_path, c)] = x
    return out


def test_leave_one_out_matches_brute_force(spark, sf001):
    run = A._Run(spark, sf001)
    summary = run.summary().cache()
    credits = A.attribute_leave_one_out(summary)
    got = {(r.transformed_path, r.channel): r.credit for r in credits.collect()}
    want = _brute_loo(summary.collect())
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    per_path = credits.groupBy("transformed_path").agg(F.sum("credit").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in per_path)


def test_leave_one_out_small(spark):
    summary = spark.createDataFrame(
        [("A > B", 1, 1, None), ("A", 1, 3, None), ("B", 0, 2, None), ("C > D", 0, 5, None), ("A > B > A", 2, 0, None)],
        "transformed_path string, conversions bigint, non_conversions bigint, revenue decimal(28,2)")
    got = {(r.transformed_path, r.channel): r.credit for r in A.attribute_leave_one_out(summary).collect()}
    # p(A > B) = 0.5, p(B) = 0, p(A) = 0.25 -> marginals A: 0.5, B: 0.25
    assert got[("A > B", "A")] == pytest.approx(2 / 3) and got[("A > B", "B")] == pytest.approx(1 / 3)
    # zero total marginal: the last position takes everything
    assert got[("C > D", "D")] == 1.0 and got[("C > D", "C")] == 0.0
    # removing position 1 gives 'A > A', which is not collapsed and not in the summary
    assert got[("A > B > A", "A")] + got[("A > B > A", "B")] == pytest.approx(1.0)


def test_heuristic_weights(spark):
    summary = spark.createDataFrame([("A > B > C > A", 1, 0, None)],
                                    "transformed_path string, conversions bigint, non_conversions bigint, "
                                    "revenue decimal(28,2)")
    got = {(r.model, r.channel): r.credit for r in A.heuristic_attribution(summary).collect()}
    assert got[("position_based", "A")] == pytest.approx(0.8)
    assert got[("position_based", "B")] == pytest.approx(0.1)
    assert got[("linear", "A")] == pytest.approx(0.5)
    assert ("first_touch", "B") not in got


def test_window_rules(spark):
    views = spark.createDataFrame([(dt.datetime(2026, 1, 1, 5),), (dt.datetime(2026, 3, 31, 23),)],
                                  "derived_tstamp timestamp")
    win = A.attribution_window(views)
    assert win["conversion_window_start_date"] == dt.date(2026, 3, 1)
    assert win["conversion_window_end_date"] == dt.date(2026, 3, 30)
    assert win["sessions_start_date"] == dt.date(2026, 1, 30) and win["covered"]
    with pytest.raises(ValueError):
        A.attribution_window(views, start=dt.date(2026, 3, 1))
    with pytest.raises(A.WindowNotCoveredError):
        A.attribution_window(views, dt.date(2026, 1, 15), dt.date(2026, 1, 20))


def test_channel_report_columns(spark, sf0001):
    rep = A.run_channel_attribution_report(spark, sf0001)
    assert rep.columns == ["channel", "conversions", "revenue", "spend", "roas"]
    rows = rep.collect()
    assert all(r.spend == 10000.0 and "(" not in r.channel for r in rows)


def test_every_channel_with_credit_has_its_column(spark):
    credits = spark.createDataFrame([("a > b", 2, 5.0, "Direct", 0.25), ("a > b", 2, 5.0, "Carrier pigeon", 0.75), ("c", 1, 0.0, "Direct", 1.0)],
                                    "transformed_path string, conversions bigint, revenue double, channel string, credit double")
    rows = {r.transformed_path: r.asDict() for r in A.path_channel_matrix(credits, ["Direct", "Email"]).collect()}
    assert [rows["a > b"][c] for c in ("Direct", "Email", "Carrier pigeon")] == [0.25, 0.0, 0.75]
    assert [rows["c"][c] for c in ("Direct", "Email", "Carrier pigeon")] == [1.0, 0.0, 0.0]
