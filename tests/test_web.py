from pyspark.sql import functions as F

from ridgeline.plans import web
from tests.oracle import assert_same


def test_normalize_matches_sql(spark, sf001):
    df = web.run_normalize_web_events(spark, sf001)
    sql = "with " + web.NORMALIZED_CTE + f" select {', '.join(df.columns)} from normd"
    assert_same(df, sf001, sql)


def test_sessionize_matches_sql(spark, sf001):
    assert_same(web.run_sessionize_web_events(spark, sf001), sf001, web.SESSIONIZE_WEB_EVENTS_SQL)


def test_stitch_matches_sql(spark, sf001):
    assert_same(web.run_stitch_identity(spark, sf001), sf001, web.STITCH_IDENTITY_SQL)


def test_sequence_matches_sql(spark, sf001):
    assert_same(web.run_sequence_web_events(spark, sf001), sf001, web.SEQUENCE_WEB_EVENTS_SQL)


def test_summarize_matches_sql(spark, sf001):
    assert_same(web.run_summarize_sessions(spark, sf001), sf001, web.SUMMARIZE_SESSIONS_SQL)


def test_session_facts_matches_sql(spark, sf001):
    assert_same(web.run_session_facts(spark, sf001), sf001, web.SESSION_FACTS_SQL)


def test_incremental_numbering_equals_full(spark, sf001):
    full = web.run_sessionize_web_events(spark, sf001).drop("new_session")
    inc = web.run_number_sessions_incremental(spark, sf001)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, inc.collect()))


def test_session_state_takes_late_events_and_keeps_old_days(spark, tmp_path):
    import datetime as dt

    start, at = dt.datetime(2024, 5, 1, 22, 0), []
    for visitor in range(30):
        minutes = visitor
        for i in range(60):
            minutes += (7 * visitor + 11 * i) % 45  # gaps on both sides of half an hour
            at.append((f"e{visitor}-{i:02d}", f"v{visitor}", start + dt.timedelta(minutes=minutes)))
    events = spark.createDataFrame(at, "event_id string, visitor_id string, event_ts timestamp")
    newest = max(t for *_, t in at)
    first = newest - dt.timedelta(hours=4)
    late = F.col("event_id").endswith("5") & (F.col("event_ts") >= F.lit(first - dt.timedelta(hours=1)))
    before = events.filter((F.col("event_ts") < F.lit(first)) & ~late)

    def files():
        return {p.name for p in (tmp_path / "events" / "event_day=2024-05-01").glob("*.parquet")}

    web.update_session_state(before, str(tmp_path))
    old = files()
    for _ in range(2):
        got = web.update_session_state(events, str(tmp_path))
        full = web.sessionize_web_events(events).drop("new_session")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
        assert files() == old
    empty = web.update_session_state(events.limit(0), str(tmp_path / "none"))
    assert empty.count() == 0


def test_incremental_load_equals_full(spark, sf001):
    full = web.run_normalize_web_events(spark, sf001).select(
        "event_id", "event_type", "event_ts", "visitor_id", "user_id", "page_url", "total_revenue")
    inc = web.run_load_incremental_web_events(spark, sf001)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, inc.collect()))


def test_session_funnel_matches_sql(spark, sf001):
    assert_same(web.run_session_funnel(spark, sf001), sf001, web.SESSION_FUNNEL_SQL)


def test_session_funnel_counts_steps_in_order(spark):
    import datetime as dt

    t = dt.datetime(2024, 5, 1, 10, 0)

    def at(minutes):
        return t + dt.timedelta(minutes=minutes)

    rows = [
        ("s1", 1, "product_viewed", at(0)), ("s1", 2, "add_to_cart", at(1)), ("s1", 3, "order_checkout", at(2)),
        # cart before any view, then a view, then checkout: the cart does not count
        ("s2", 1, "add_to_cart", at(0)), ("s2", 2, "product_viewed", at(1)), ("s2", 3, "order_checkout", at(2)),
        # repeated views and carts; the checkout comes after the first cart that followed a view
        ("s3", 1, "product_viewed", at(0)), ("s3", 2, "product_viewed", at(1)), ("s3", 3, "add_to_cart", at(2)),
        ("s3", 4, "add_to_cart", at(3)), ("s3", 5, "order_checkout", at(4)),
        ("s4", 1, "Page View", at(0)),
        ("s5", 1, "product_viewed", at(60 * 24)),
    ]
    ev = spark.createDataFrame(rows, "session_id string, event_number bigint, event_type string, event_ts timestamp")
    got = {r.session_date: tuple(r)[1:] for r in web.session_funnel(ev).collect()}
    assert got == {dt.date(2024, 5, 1): (4, 3, 2, 2, 2 / 3, 1.0, 0.5),
                   dt.date(2024, 5, 2): (1, 1, 0, 0, 0.0, None, 0.0)}


def test_daily_summary_matches_one_built_at_once(spark, sf001):
    summary = web.run_web_daily_summary(spark, sf001)
    assert_same(summary, sf001, web.WEB_DAILY_SUMMARY_SQL)
    totals = web.summary_totals(summary, "2026-02-01", "2026-02-28").first()
    days = [r for r in summary.collect() if str(r.event_date).startswith("2026-02")]
    assert (totals.events, totals.revenue) == (sum(r.events for r in days), sum(r.revenue for r in days))


def test_incremental_load_publishes_what_a_full_load_gives(spark, sf001):
    columns = ["event_id", "event_type", "event_ts", "visitor_id", "user_id", "page_url", "total_revenue"]
    full = web.run_normalize_web_events(spark, sf001).select(*columns)
    loaded = web.run_load_incremental_web_events(spark, sf001)
    assert loaded.exceptAll(full).isEmpty() and full.exceptAll(loaded).isEmpty()


def test_pages_leading_to_orders_matches_sql(spark, sf001):
    assert_same(web.run_pages_leading_to_orders(spark, sf001), sf001, web.PAGES_LEADING_TO_ORDERS_SQL)


def test_whole_events_are_not_shuffled_to_find_latest_loads(spark, sf001):
    plan = web.run_normalize_web_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
