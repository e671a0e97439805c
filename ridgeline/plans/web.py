"""Web analytics over the tracker log: normalization, sessions, identity
stitching, event sequencing, session summaries and channels, incremental
session numbering and loads, and small reports on top.

The crawler cookie holds a large share of all events, so nothing here orders
one visitor's events in a single task: ordered steps go through
:mod:`ridgeline.operators.ordered` (time-chunked windows), neighbour lookups
work on blocks of dense sequence numbers, and per-visitor or per-session
aggregates use partial (map-side) aggregation.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import web as W
from ridgeline.functions.keys import md5_prefix_int
from ridgeline.functions.time import utc_date, week_start_sunday, whole_units_between
from ridgeline.operators.ordered import CHUNK, dense_sequence, neighbours, next_value, previous_ts, running_sums
from ridgeline.session import lake_root, materialize, materialize_small, pin_utc
from ridgeline.sources.paths import content_key
from ridgeline.sources.sinks import overwrite_partition
from ridgeline.sources.tables import read_table, table_path
from ridgeline.sources.versioned import publish_version, read_current

SESSION_GAP_SECONDS = 1800
CONVERSION_EVENTS = ("order_checkout", "contact_us_pressed")


# ---------------------------------------------------------------- normalize

def latest_loads(raw: DataFrame) -> DataFrame:
    """Rows whose ``uuid_ts`` is their id's greatest; ties (exact repeats) all stay.

    Only ids and load times are grouped.  Whole rows are compared with the ids
    that were loaded at several times, which are few as a rule.
    """
    times = raw.groupBy("id").agg(F.min("uuid_ts").alias("_first"), F.max("uuid_ts").alias("_latest"))
    reloaded = materialize_small(times.filter("_first < _latest").drop("_first"), "reloaded-ids")
    return (raw.filter("id is not null and uuid_ts is not null").join(reloaded, "id", "left")
            .filter("_latest is null or uuid_ts = _latest").drop("_latest"))


def normalize_web_events(raw: DataFrame) -> DataFrame:
    return _normalized(raw).drop("_loaded_at")


def _normalized(raw: DataFrame) -> DataFrame:
    e = latest_loads(raw)
    is_page = F.col("event") == "page"
    dev = W.device("user_agent")
    return e.select(
        F.col("id").alias("event_id"),
        F.when(is_page, F.lit("Page View")).otherwise(F.col("event")).alias("event_type"),
        F.col("received_at").alias("event_ts"),
        F.when(is_page, F.col("title")).otherwise(F.col("event_text")).alias("event_details"),
        F.col("title").alias("page_title"),
        F.col("url").alias("page_url"),
        W.url_host("url").alias("page_url_host"),
        F.col("path").alias("page_url_path"),
        W.referrer_host("referrer").alias("referrer_host"),
        "search",
        W.url_param("url", "gclid").alias("gclid"),
        F.col("campaign_source").alias("utm_source"),
        F.col("campaign_medium").alias("utm_medium"),
        F.col("campaign_name").alias("utm_campaign"),
        F.col("campaign_content").alias("utm_content"),
        F.col("campaign_term").alias("utm_term"),
        "ip",
        F.col("anonymous_id").alias("visitor_id"),
        "user_id",
        dev.alias("device"),
        W.device_category(dev).alias("device_category"),
        F.when(F.col("event") == "order_checkout", F.col("event_text")).alias("order_id"),
        F.col("revenue").alias("total_revenue"),
        F.col("currency").alias("currency_code"),
        F.col("uuid_ts").alias("_loaded_at"),
    )


# ---------------------------------------------------------------- sessions

def _visitor_order():
    return [F.col("event_ts").asc(), F.col("event_id").asc()]


def sessionize(events: DataFrame, start: DataFrame | None = None, users: DataFrame | None = None) -> DataFrame:
    """Add ``event_number``, ``session_number``, ``session_id`` and ``new_session``.

    A visitor's events are ordered by ``event_ts`` then ``event_id``; a gap of
    more than 1800 whole seconds starts a session.  ``start`` (visitor_id,
    _prev0, _base_event_number, _base_session_number) continues the numbering
    of an earlier run; the other columns of ``users`` (one row per visitor)
    are added to the visitor's events.
    """
    keys = ["visitor_id"]
    with_prev = previous_ts(events, keys, _visitor_order(), "event_ts", "_prev_ts", start=start)
    flagged = with_prev.withColumn(
        "new_session",
        F.col("_prev_ts").isNull()
        | (whole_units_between("SECOND", "_prev_ts", "event_ts") > SESSION_GAP_SECONDS))
    numbered = running_sums(flagged, keys, _visitor_order(), "event_ts",
                            {"event_number": F.lit(1), "session_number": F.col("new_session").cast("int")},
                            start=start, per_key=users)
    return (numbered.drop(CHUNK, "_prev_ts")
            .withColumn("session_id", F.md5(F.concat_ws("-", "visitor_id", F.col("session_number").cast("string")))))


def sessionize_web_events(norm: DataFrame) -> DataFrame:
    return sessionize(norm).select("event_id", "visitor_id", "event_ts", "event_number", "session_number",
                                   "session_id", "new_session")


def stitch_identity(norm: DataFrame) -> DataFrame:
    latest_user = F.max_by(F.col("user_id"),
                           F.when(F.col("user_id").isNotNull(), F.struct("event_ts", "event_id")))
    return (norm.groupBy("visitor_id")
            .agg(latest_user.alias("user_id"), F.min("event_ts").alias("first_seen_at"),
                 F.max("event_ts").alias("last_seen_at"))
            .withColumn("blended_user_id", F.coalesce("user_id", "visitor_id")))


def sessionized_with_users(norm: DataFrame) -> DataFrame:
    """Normalized events with session columns and the visitor's blended user id.

    The stitch table has one row per visitor and reaches the events together
    with their numbers.  Every column of ``norm`` is shuffled: pass only those
    that are needed.
    """
    return sessionize(norm, users=stitch_identity(norm).select("visitor_id", "blended_user_id"))


def sequence_web_events(norm: DataFrame) -> DataFrame:
    needed = norm.select("event_id", "visitor_id", "user_id", "event_ts", "event_type", "page_url", "page_title")
    ev = materialize(sessionized_with_users(needed).drop("user_id", "session_number", "new_session"), "sessionized")
    order = [F.col("event_ts").asc(), F.col("visitor_id").asc(), F.col("event_number").asc()]
    ev = dense_sequence(ev, ["blended_user_id"], order, "event_ts", "event_seq")
    ev = dense_sequence(ev, ["blended_user_id", "session_id"], order, "event_ts", "event_in_session_seq")
    ev = neighbours(ev, ["visitor_id"], "event_number", {1: {"event_ts": "_next_ts", "session_id": "_next_sid"}})
    on_page = (F.col("event_type") == "Page View") & (F.col("_next_sid") == F.col("session_id"))
    ev = ev.withColumn("time_on_page_secs",
                       F.when(on_page, F.greatest(F.lit(0).cast("bigint"),
                                                  whole_units_between("SECOND", "event_ts", "_next_ts"))))
    before = {(lag, prefix): {c: f"{prefix}_{c}" for c in ("page_url", "page_title")} for lag, prefix in ((1, "converting"), (2, "pre_converting"))}
    out = neighbours(ev, ["blended_user_id"], "event_seq", {-lag: names for (lag, _), names in before.items()})
    converts = F.col("event_type").isin(*CONVERSION_EVENTS)
    out = out.withColumns({name: F.when(converts, F.col(name)) for names in before.values() for name in names.values()})
    return out.select("event_id", "blended_user_id", "session_id", "event_seq", "event_in_session_seq",
                      "time_on_page_secs", "converting_page_url", "converting_page_title",
                      "pre_converting_page_url", "pre_converting_page_title")


def duration_tier(secs) -> F.Column:
    return (F.when(secs < 10, "0s to 9s").when(secs < 30, "10s to 29s").when(secs < 60, "30s to 59s")
            .otherwise("60s or more"))


_FIRST_FIELDS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "search", "gclid",
                 "page_url", "page_url_host", "page_url_path", "referrer_host", "device", "device_category"]
SESSION_INPUTS = ["event_id", "visitor_id", "user_id", "event_ts", *_FIRST_FIELDS]


def summarize_sessions(ev: DataFrame) -> DataFrame:
    """One row per session from sessionized events carrying ``blended_user_id``.

    ``min_by``/``max_by`` on the event number are partial aggregates, so even
    the crawler's long sessions are reduced map-side before the shuffle.
    """
    first = F.min_by(F.struct(*_FIRST_FIELDS), F.col("event_number"))
    s = ev.groupBy("session_id").agg(
        F.first("visitor_id").alias("visitor_id"),
        F.first("blended_user_id").alias("blended_user_id"),
        F.min("event_ts").alias("session_start_ts"),
        F.max("event_ts").alias("session_end_ts"),
        F.count(F.lit(1)).alias("events"),
        first.alias("_f"),
        F.max_by("page_url", "event_number").alias("last_page_url"),
    )
    dur = whole_units_between("SECOND", "session_start_ts", "session_end_ts")
    return s.select(
        "session_id", "visitor_id", "blended_user_id", "session_start_ts", "session_end_ts", "events",
        *[F.col(f"_f.{c}").alias(c) for c in _FIRST_FIELDS[:7]],
        F.col("_f.page_url").alias("first_page_url"),
        F.col("_f.page_url_host").alias("first_page_url_host"),
        F.col("_f.page_url_path").alias("first_page_url_path"),
        F.col("_f.referrer_host").alias("referrer_host"),
        F.col("_f.device").alias("device"),
        F.col("_f.device_category").alias("device_category"),
        "last_page_url",
        dur.alias("duration_in_s"),
        duration_tier(dur).alias("duration_in_s_tier"),
    )


def map_session_channels(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "blended_user_id", "session_start_ts", "utm_medium", "referrer_host",
                           W.session_channel("utm_medium", "referrer_host").alias("channel"))


def session_facts(sessions: DataFrame) -> DataFrame:
    s = materialize(sessions.select("session_id", "blended_user_id", "session_start_ts", "events", "duration_in_s",
                                    W.session_channel("utm_medium", "referrer_host").alias("channel")), "sessions")
    order = [F.col("session_start_ts").asc(), F.col("session_id").asc()]
    keys = ["blended_user_id"]
    s = previous_ts(s, keys, order, "session_start_ts", "_prev_start", chunk_seconds=86400)
    s = running_sums(s, keys, order, "session_start_ts", {"user_session_number": F.lit(1)})
    return s.select(
        "session_id", "blended_user_id", "session_start_ts", "user_session_number",
        whole_units_between("MINUTE", "_prev_start", "session_start_ts").alias("mins_between_sessions"),
        (F.col("events") == 1).alias("is_bounced_session"),
        "channel", "events", "duration_in_s",
    )


# ---------------------------------------------------------------- incremental

STATE_COLUMNS = ["event_id", "visitor_id", "event_ts", "event_number", "session_number", "session_id"]
STATE_SCHEMA = ("event_id string, visitor_id string, event_ts timestamp, event_number long, session_number long, "
                "session_id string, event_day date")


def renumber_recent(norm: DataFrame, state: DataFrame, since) -> tuple[DataFrame, DataFrame]:
    """Split numbered events into those that stay and those numbered anew from ``since`` on.

    Events at or after ``since`` are read again from ``norm``, late arrivals
    included.  A session of ``state`` that reaches into that time is reopened
    from its first event.  Numbering goes on from each visitor's totals over
    the rows that stay; as it never depends on later events, both parts
    together equal a full rebuild.
    """
    since = F.lit(since).cast("timestamp")
    reopen = (state.filter(F.col("event_ts") >= since)
              .groupBy("visitor_id").agg(F.min("session_number").alias("_reopen")))
    st = state.join(reopen, "visitor_id", "left")
    stays = F.col("_reopen").isNull() | (F.col("session_number") < F.col("_reopen"))
    kept = st.filter(stays).select(*state.columns)
    start = kept.groupBy("visitor_id").agg(
        F.max("event_ts").alias("_prev0"),
        F.max("event_number").alias("_base_event_number"),
        F.max("session_number").alias("_base_session_number"))
    again = (st.filter(~stays & (F.col("event_ts") < since)).select("event_id", "visitor_id", "event_ts")
             .unionByName(norm.filter(F.col("event_ts") >= since).select("event_id", "visitor_id", "event_ts")))
    return kept, sessionize(materialize(again, "recent-events"), start=start).select(*STATE_COLUMNS)


def update_session_state(norm: DataFrame, state_dir: str, trailing_hours: int = 3) -> DataFrame:
    """Bring the numbered events stored under ``state_dir`` up to ``norm`` and return them.

    The first run numbers everything.  Later ones go back ``trailing_hours``
    from the newest event of the last run and rewrite only the days that hold
    renumbered events.  That time is recorded after the events are written, so
    a run that breaks off is repeated by the next one.
    """
    spark = norm.sparkSession
    events, marks = os.path.join(state_dir, "events"), os.path.join(state_dir, "marks")
    mark = read_current(spark, marks)
    if mark is None:
        numbered = sessionize(materialize(norm.select("event_id", "visitor_id", "event_ts"), "events")).select(*STATE_COLUMNS)
        (numbered.withColumn("event_day", utc_date("event_ts")).repartitionByRange("event_day", "event_id")
         .write.mode("overwrite").partitionBy("event_day").parquet(events))
    else:
        since = mark.select(F.col("newest") - F.expr(f"interval {trailing_hours} hours")).first()[0]
        kept, redone = renumber_recent(norm, spark.read.schema(STATE_SCHEMA).parquet(events), since)
        redone = materialize(redone.withColumn("event_day", utc_date("event_ts")), "renumbered")
        days = redone.select("event_day").distinct()
        changed = materialize(kept.join(days, "event_day", "left_semi").unionByName(redone), "changed-days")
        overwrite_partition(changed, events, "event_day")
    stored = spark.read.schema(STATE_SCHEMA).parquet(events).select(*STATE_COLUMNS)
    newest = stored.agg(F.max("event_ts").alias("newest"))
    if newest.first()[0] is not None:
        publish_version(newest, marks)
    return stored


def merge_increment(target: DataFrame, raw: DataFrame, overlap_hours: int = 1) -> tuple[DataFrame, object]:
    """Merge raw rows loaded since the target's high-water mark (less an overlap).

    Returns the merged table and the mark the next run should use.  Ids seen
    in the increment replace all their target rows with their latest load;
    other ids keep their target rows.
    """
    mark = target.agg(F.max("_loaded_at")).first()[0]
    inc_raw = raw if mark is None else raw.filter(
        F.col("uuid_ts") >= F.lit(mark) - F.expr(f"interval {overlap_hours} hours"))
    inc = _normalized(inc_raw)
    replaced = materialize_small(target.select("event_id").join(inc_raw.select(F.col("id").alias("event_id")), "event_id", "left_semi").distinct(),
                                 "replaced-ids")
    kept = target.join(replaced, "event_id", "left_anti")
    merged = kept.unionByName(inc.select(*target.columns))
    new_mark = inc_raw.agg(F.max("uuid_ts")).first()[0]
    return merged, (new_mark if new_mark is not None else mark)


def load_incremental(spark: SparkSession, raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge new loads into the normalized table under ``table_dir`` and return what was published.

    The high-water mark is the table's greatest ``_loaded_at``, so table and
    mark change together: a failed write leaves both as they were, and
    rerunning with nothing new reproduces the same table.
    """
    target = read_current(spark, table_dir)
    if target is None:
        target = _normalized(raw.limit(0))
    merged, _ = merge_increment(target, raw)
    publish_version(merged, table_dir)
    return read_current(spark, table_dir)


# ---------------------------------------------------------------- reports

def weekly_revenue_change(norm: DataFrame) -> DataFrame:
    orders = norm.filter(F.col("event_type") == "order_checkout").select(
        week_start_sunday(utc_date("event_ts")).alias("week_start"),
        F.upper(F.trim("currency_code")).alias("currency"),
        F.coalesce("total_revenue", F.lit(0)).alias("rev"))
    weekly = orders.groupBy("week_start", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").cast("decimal(28,2)").alias("revenue"))
    prior = weekly.select(F.date_add("week_start", 7).alias("_ws"), F.col("currency").alias("_cur"),
                          F.col("revenue").alias("prior_revenue"))
    j = weekly.join(prior, (weekly.week_start == prior._ws) & weekly.currency.eqNullSafe(prior._cur), "left")
    return j.select(
        "week_start", "currency", "orders", "revenue", "prior_revenue",
        F.when(F.col("prior_revenue") != 0,
               ((F.col("revenue") - F.col("prior_revenue")) / F.col("prior_revenue")).cast("double"))
        .alias("pct_change"))


def threshold_landing_pages(sessions: DataFrame, min_visitors: int = 20) -> DataFrame:
    g = sessions.groupBy("first_page_url_path", "device_category").agg(
        F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_in_s").alias("avg_duration_s"),
        F.avg((F.col("events") == 1).cast("double")).alias("bounce_rate"))
    return g.filter(F.col("visitors") >= min_visitors)


# Steps of the purchase funnel, in the order a session must reach them.
FUNNEL_STEPS = ("product_viewed", "add_to_cart", "order_checkout")


def session_funnel(ev: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Per session start day: sessions and how many reached each funnel step in order.

    A session reaches step k when it has a step-k event after the first event
    at which it reached step k-1 (event order within the visitor).  Each step
    is a map-side-reduced ``min`` of event numbers per session joined to the
    previous step's one row per session, so a very long session is never
    ordered in one task; the per-day counts are a single aggregate at the end.
    The four narrow columns it needs are written once to the shared scratch
    folder, so the sessionization is computed once rather than once per step.
    """
    ev = materialize(ev.select("session_id", "event_number", "event_type", "event_ts"), "funnel-events")
    reached, prev = [], None
    for k, step in enumerate(steps, start=1):
        hits = ev.filter(F.col("event_type") == step).select("session_id", "event_number")
        if prev is not None:
            hits = (hits.join(prev, "session_id").filter(F.col("event_number") > F.col("_at"))
                    .select("session_id", "event_number"))
        prev = hits.groupBy("session_id").agg(F.min("event_number").alias("_at"))
        reached.append(prev.select("session_id", F.lit(k).alias("_depth")))
    depth = reached[0]
    for r in reached[1:]:
        depth = depth.unionByName(r)
    depth = depth.groupBy("session_id").agg(F.max("_depth").alias("_depth"))
    starts = ev.groupBy("session_id").agg(F.min("event_ts").alias("_start"))
    per_session = starts.join(depth, "session_id", "left").select(
        F.to_date("_start").alias("session_date"), F.coalesce("_depth", F.lit(0)).alias("_depth"))
    names = ["product_view_sessions", "add_to_cart_sessions", "checkout_sessions"]
    daily = per_session.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col("_depth") >= k).alias(n) for k, n in enumerate(names, start=1)])

    def rate(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return daily.select(
        "session_date", "sessions", *names,
        rate("add_to_cart_sessions", "product_view_sessions").alias("view_to_cart_rate"),
        rate("checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_rate"),
        rate("checkout_sessions", "sessions").alias("session_conversion_rate"))


def campaign_performance(report: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ad networks' daily ``report`` per campaign against the sessions that were really seen.

    ``report`` has utm_campaign, stat_date, clicks, impressions and spend.
    Ratios are NULL where they would divide by zero.
    """
    seen = (sessions.groupBy("utm_campaign", utc_date("session_start_ts").alias("stat_date"))
            .agg(F.count(F.lit(1)).alias("sessions")))
    joined = report.join(seen, ["utm_campaign", "stat_date"], "left").fillna(0, ["sessions"])

    def ratio(top: str, bottom: str, factor: int = 1):
        divisor = F.col(bottom).cast("double")
        return F.when(divisor != 0, factor * F.col(top).cast("double") / divisor)

    return joined.select(
        "utm_campaign", "stat_date", "clicks", "impressions", "spend", "sessions",
        ratio("sessions", "clicks").alias("actual_vs_reported_clicks"),
        ratio("spend", "clicks").alias("reported_cpc"), ratio("spend", "sessions").alias("actual_cpc"),
        ratio("clicks", "impressions").alias("reported_ctr"), ratio("sessions", "impressions").alias("actual_ctr"),
        ratio("spend", "impressions", 1000).alias("reported_cpm"))


# ---------------------------------------------------------------- stored daily summary

def daily_summary(norm: DataFrame) -> DataFrame:
    return norm.groupBy(utc_date("event_ts").alias("event_date"), "device_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "Page View").alias("page_views"),
        F.count_if(F.col("event_type") == "order_checkout").alias("orders"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def update_daily_summary(spark: SparkSession, raw: DataFrame, table_dir: str, loaded_from: str | None = None) -> None:
    """Bring the stored summary up to date with the rows of ``raw`` loaded since ``loaded_from``.

    An event loaded again may leave one date for another, so the dates of all
    versions of the newly loaded events are computed anew; other dates keep
    their stored rows.  The summary is published whole, as it is small.
    """
    stored = read_current(spark, table_dir)
    if stored is None or loaded_from is None:
        publish_version(daily_summary(normalize_web_events(raw)), table_dir)
        return
    loaded = raw.filter(F.col("uuid_ts") >= F.lit(loaded_from).cast("timestamp")).select("id")
    dates = materialize(raw.join(loaded, "id", "left_semi").select(utc_date("received_at").alias("event_date"))
                        .distinct(), "summary-dates")
    touched = raw.withColumn("event_date", utc_date("received_at")).join(dates, "event_date", "left_semi")
    versions = raw.select("id", "uuid_ts").groupBy("id").agg(F.max("uuid_ts").alias("uuid_ts"))
    renewed = daily_summary(normalize_web_events(touched.join(versions, ["id", "uuid_ts"], "left_semi")))
    publish_version(stored.join(dates, "event_date", "left_anti").unionByName(renewed), table_dir)


def summary_totals(summary: DataFrame, first: str, last: str) -> DataFrame:
    """Totals for the dates from ``first`` to ``last``, read from the stored summary alone."""
    return (summary.filter(F.col("event_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("events", "page_views", "orders", "revenue")]))


def sample_visitors(norm: DataFrame, modulus: int = 10) -> DataFrame:
    """Deterministic visitor sample: MD5's first 8 hex digits divisible by ``modulus``."""
    picked = md5_prefix_int("visitor_id", 8) % modulus == 0
    return norm.filter(picked).select("event_id", "visitor_id", "event_type", "event_ts", "user_id", "page_url")


# ---------------------------------------------------------------- entry points

def pages_leading_to_orders(norm: DataFrame) -> DataFrame:
    """Per page path, how many views the same user followed with an order, and after how long.

    Only page views and orders are ordered, in chunks of a day, and a view
    takes its next order from any later chunk.
    """
    users = stitch_identity(norm).select("visitor_id", "blended_user_id")
    wanted = (norm.filter(F.col("event_type").isin("Page View", "order_checkout")).dropDuplicates(["event_id"])
              .select("visitor_id", "event_type", "event_ts", "page_url_path").join(users, "visitor_id"))
    timed = wanted.withColumn("_order", F.when(F.col("event_type") == "order_checkout", F.col("event_ts")))
    views = next_value(timed, ["blended_user_id"], "event_ts", "_order", "_next", chunk_seconds=86400).filter("event_type = 'Page View'")
    hours = (F.unix_micros("_next") - F.unix_micros("event_ts")) / 3_600_000_000
    return views.groupBy("page_url_path").agg(
        F.count(F.lit(1)).alias("page_views"), F.count("_next").alias("views_before_order"), (F.count("_next") / F.count(F.lit(1))).alias("order_rate"),
        F.avg(hours).alias("mean_hours_to_order"))


def _norm(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return normalize_web_events(read_table(spark, base, "web_events"))


def sessions_of(norm: DataFrame) -> DataFrame:
    return summarize_sessions(sessionized_with_users(norm.select(*SESSION_INPUTS)))


def run_normalize_web_events(spark, base):
    return _norm(spark, base)


def run_sessionize_web_events(spark, base):
    return sessionize_web_events(_norm(spark, base))


def run_stitch_identity(spark, base):
    return stitch_identity(_norm(spark, base))


def run_sequence_web_events(spark, base):
    return sequence_web_events(_norm(spark, base))


def run_summarize_sessions(spark, base):
    return sessions_of(_norm(spark, base))


def run_map_session_channels(spark, base):
    return map_session_channels(sessions_of(_norm(spark, base)))


def run_session_facts(spark, base):
    return session_facts(sessions_of(_norm(spark, base)))


INCREMENTAL_CUTOFF = "2026-03-01 00:00:00"


def run_number_sessions_incremental(spark, base):
    """Number the events before the cutoff, then bring the stored state up to all events.

    The state is kept for the events under ``base``: a later run only goes
    through the trailing hours again.
    """
    norm = _norm(spark, base)
    state_dir = os.path.join(lake_root(spark), f"web_sessions-{content_key(spark, table_path(base, 'web_events'))}")
    if read_current(spark, os.path.join(state_dir, "marks")) is None:
        update_session_state(norm.filter(F.col("event_ts") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp")), state_dir)
    return update_session_state(norm, state_dir)


def run_load_incremental_web_events(spark, base):
    """Load what had arrived by the cutoff, then merge the later loads into the stored table."""
    raw = read_table(pin_utc(spark), base, "web_events")
    table_dir = os.path.join(lake_root(spark), f"web_events-{uuid.uuid4().hex[:12]}")
    load_incremental(spark, raw.filter(F.col("uuid_ts") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp")), table_dir)
    return load_incremental(spark, raw, table_dir).select(
        "event_id", "event_type", "event_ts", "visitor_id", "user_id", "page_url", "total_revenue")


def run_weekly_revenue_change(spark, base):
    return weekly_revenue_change(_norm(spark, base))


def run_threshold_landing_pages(spark, base):
    return threshold_landing_pages(sessions_of(_norm(spark, base)))


def run_session_funnel(spark, base):
    return session_funnel(sessionize(_norm(spark, base)))


def run_web_daily_summary(spark, base):
    """Build the summary from what had arrived by the cutoff, then update it with the later loads."""
    raw = read_table(pin_utc(spark), base, "web_events")
    table_dir = os.path.join(lake_root(spark), f"web_daily_summary-{uuid.uuid4().hex[:12]}")
    update_daily_summary(spark, raw.filter(F.col("uuid_ts") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp")), table_dir)
    update_daily_summary(spark, raw, table_dir, INCREMENTAL_CUTOFF)
    return read_current(spark, table_dir)


def run_pages_leading_to_orders(spark, base):
    return pages_leading_to_orders(materialize(_norm(spark, base).select("event_id", "event_type", "event_ts", "page_url_path", "visitor_id", "user_id"), "web-events"))


def run_sample_visitors(spark, base):
    return sample_visitors(_norm(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

NORMALIZED_CTE = r"""
norm as (
  select id as event_id,
    case when event = 'page' then 'Page View' else event end as event_type,
    received_at as event_ts,
    case when event = 'page' then title else event_text end as event_details,
    title as page_title, url as page_url,
    nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '') as page_url_host,
    path as page_url_path,
    regexp_replace(nullif(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), ''), '^www\.', '')
      as referrer_host,
    search,
    nullif(regexp_extract(url, '[?&]gclid=([^&#]*)', 1), '') as gclid,
    campaign_source as utm_source, campaign_medium as utm_medium, campaign_name as utm_campaign,
    campaign_content as utm_content, campaign_term as utm_term, ip, anonymous_id as visitor_id, user_id,
    case when lower(user_agent) like '%android%' then 'Android'
         when strpos(user_agent, '(') > 0 then trim(regexp_extract(user_agent, '\(([^;)]*)', 1)) end as device,
    case when event = 'order_checkout' then event_text end as order_id,
    revenue as total_revenue, currency as currency_code
  from web_events w
  where uuid_ts = (select max(uuid_ts) from web_events w2 where w2.id = w.id)
),
normd as (
  select *, case when device = 'iPhone' then 'iPhone' when device = 'Android' then 'Android'
    when device in ('iPad', 'iPod') then 'Tablet' when device in ('Windows', 'Macintosh', 'X11') then 'Desktop'
    else 'Uncategorized' end as device_category
  from norm
)"""

SESSIONIZED_CTE = NORMALIZED_CTE + r""",
gaps as (
  select *, row_number() over (partition by visitor_id order by event_ts, event_id) as event_number,
    lag(event_ts) over (partition by visitor_id order by event_ts, event_id) as prev_ts
  from normd
),
flags as (
  select *, prev_ts is null or trunc((epoch_us(event_ts) - epoch_us(prev_ts)) / 1000000) > 1800 as new_session from gaps
),
sess as (
  select *, sum(case when new_session then 1 else 0 end) over (partition by visitor_id order by event_number
    rows between unbounded preceding and current row) as session_number
  from flags
),
sessd as (select *, md5(visitor_id || '-' || cast(session_number as varchar)) as session_id from sess),
stitch as (
  select visitor_id, arg_max(user_id, (event_ts, event_id)) filter (where user_id is not null) as user_id,
    min(event_ts) as first_seen_at, max(event_ts) as last_seen_at
  from normd group by visitor_id
),
ev as (
  select s.*, coalesce(st.user_id, s.visitor_id) as blended_user_id
  from sessd s join stitch st using (visitor_id)
)"""

SESSIONIZE_WEB_EVENTS_SQL = "with " + SESSIONIZED_CTE + """
select event_id, visitor_id, event_ts, event_number, session_number, session_id, new_session from ev
"""

STITCH_IDENTITY_SQL = "with " + SESSIONIZED_CTE + """
select visitor_id, user_id, first_seen_at, last_seen_at, coalesce(user_id, visitor_id) as blended_user_id
from stitch
"""

SEQUENCE_WEB_EVENTS_SQL = "with " + SESSIONIZED_CTE + r""",
seq as (
  select *,
    row_number() over (partition by blended_user_id order by event_ts, visitor_id, event_number) as event_seq,
    row_number() over (partition by blended_user_id, session_id order by event_ts, visitor_id, event_number)
      as event_in_session_seq,
    lead(event_ts) over (partition by visitor_id order by event_number) as next_ts,
    lead(session_id) over (partition by visitor_id order by event_number) as next_sid
  from ev
),
prevs as (
  select *,
    lag(page_url, 1) over (partition by blended_user_id order by event_seq) as p1_url,
    lag(page_title, 1) over (partition by blended_user_id order by event_seq) as p1_title,
    lag(page_url, 2) over (partition by blended_user_id order by event_seq) as p2_url,
    lag(page_title, 2) over (partition by blended_user_id order by event_seq) as p2_title
  from seq
)
select event_id, blended_user_id, session_id, event_seq, event_in_session_seq,
  case when event_type = 'Page View' and next_sid = session_id
       then greatest(0, cast(trunc((epoch_us(next_ts) - epoch_us(event_ts)) / 1000000) as bigint)) end as time_on_page_secs,
  case when event_type in ('order_checkout', 'contact_us_pressed') then p1_url end as converting_page_url,
  case when event_type in ('order_checkout', 'contact_us_pressed') then p1_title end as converting_page_title,
  case when event_type in ('order_checkout', 'contact_us_pressed') then p2_url end as pre_converting_page_url,
  case when event_type in ('order_checkout', 'contact_us_pressed') then p2_title end as pre_converting_page_title
from prevs
"""

SESSIONS_CTE = SESSIONIZED_CTE + r""",
sessions as (
  select session_id, any_value(visitor_id) as visitor_id, any_value(blended_user_id) as blended_user_id,
    min(event_ts) as session_start_ts, max(event_ts) as session_end_ts, count(*) as events,
    arg_min_null(utm_source, event_number) as utm_source, arg_min_null(utm_medium, event_number) as utm_medium,
    arg_min_null(utm_campaign, event_number) as utm_campaign, arg_min_null(utm_content, event_number) as utm_content,
    arg_min_null(utm_term, event_number) as utm_term, arg_min_null(search, event_number) as search,
    arg_min_null(gclid, event_number) as gclid, arg_min_null(page_url, event_number) as first_page_url,
    arg_min_null(page_url_host, event_number) as first_page_url_host,
    arg_min_null(page_url_path, event_number) as first_page_url_path,
    arg_min_null(referrer_host, event_number) as referrer_host, arg_min_null(device, event_number) as device,
    arg_min_null(device_category, event_number) as device_category,
    arg_max_null(page_url, event_number) as last_page_url,
    cast(trunc((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) as bigint) as duration_in_s
  from ev group by session_id
)"""

SUMMARIZE_SESSIONS_SQL = "with " + SESSIONS_CTE + """
select *, case when duration_in_s < 10 then '0s to 9s' when duration_in_s < 30 then '10s to 29s'
  when duration_in_s < 60 then '30s to 59s' else '60s or more' end as duration_in_s_tier
from sessions
"""

SESSION_FACTS_SQL = "with " + SESSIONS_CTE + r""",
ch as (
  select *, case lower(trim(utm_medium)) when 'cpc' then 'Paid Search' when 'paid_social' then 'Paid Social'
    when 'display' then 'Display' when 'email' then 'Email' when 'social' then 'Social'
    when 'affiliate' then 'Affiliate' when 'referral' then 'Referral' when 'organic' then 'Organic Search'
    else case when referrer_host like '%searchly.example' or referrer_host like '%duck.example' then 'Organic Search'
              when referrer_host like '%social.example' then 'Social'
              when referrer_host is not null and referrer_host <> '' then 'Referral' else 'Direct' end end as channel
  from sessions
)
select session_id, blended_user_id, session_start_ts,
  row_number() over (partition by blended_user_id order by session_start_ts, session_id) as user_session_number,
  cast(trunc((epoch_us(session_start_ts) - epoch_us(lag(session_start_ts) over (partition by blended_user_id
    order by session_start_ts, session_id))) / 60000000) as bigint) as mins_between_sessions,
  events = 1 as is_bounced_session, channel, events, duration_in_s
from ch
"""

SESSION_FUNNEL_SQL = "with " + SESSIONIZED_CTE + r""",
s1 as (
  select session_id, min(event_number) as at from ev where event_type = 'product_viewed' group by session_id
),
s2 as (
  select e.session_id, min(e.event_number) as at from ev e join s1 on e.session_id = s1.session_id
  where e.event_type = 'add_to_cart' and e.event_number > s1.at group by e.session_id
),
s3 as (
  select e.session_id, min(e.event_number) as at from ev e join s2 on e.session_id = s2.session_id
  where e.event_type = 'order_checkout' and e.event_number > s2.at group by e.session_id
),
starts as (select session_id, cast(min(event_ts) as date) as session_date from ev group by session_id),
daily as (
  select st.session_date, count(*) as sessions, count(s1.session_id) as product_view_sessions,
    count(s2.session_id) as add_to_cart_sessions, count(s3.session_id) as checkout_sessions
  from starts st
  left join s1 on st.session_id = s1.session_id
  left join s2 on st.session_id = s2.session_id
  left join s3 on st.session_id = s3.session_id
  group by st.session_date
)
select session_date, sessions, product_view_sessions, add_to_cart_sessions, checkout_sessions,
  case when product_view_sessions > 0 then add_to_cart_sessions / product_view_sessions end as view_to_cart_rate,
  case when add_to_cart_sessions > 0 then checkout_sessions / add_to_cart_sessions end as cart_to_checkout_rate,
  case when sessions > 0 then checkout_sessions / sessions end as session_conversion_rate
from daily
"""

WEB_DAILY_SUMMARY_SQL = "with " + NORMALIZED_CTE + """
select event_ts::date as event_date, device_category, count(*) as events,
  count(*) filter (event_type = 'Page View') as page_views,
  count(*) filter (event_type = 'order_checkout') as orders, coalesce(sum(total_revenue), 0) as revenue
from normd group by 1, 2
"""

PAGES_LEADING_TO_ORDERS_SQL = "with " + SESSIONIZED_CTE + """,
once as (select distinct event_id, event_type, event_ts, page_url_path, blended_user_id from ev),
orders as (select distinct blended_user_id, event_ts as order_ts from once where event_type = 'order_checkout'),
views as (
  select v.*, order_ts from (select * from once where event_type = 'Page View') v
  asof left join orders o on v.blended_user_id = o.blended_user_id and v.event_ts < o.order_ts)
select page_url_path, count(*) as page_views, count(order_ts) as views_before_order, count(order_ts) / count(*) as order_rate,
  avg((epoch_us(order_ts) - epoch_us(event_ts)) / 3600000000) as mean_hours_to_order
from views group by page_url_path
"""
