"""Multi-touch marketing attribution over the behavioural event log.

Pipeline: page views -> channel per first page view of a session ->
conversion window derived from the data -> touches and conversions by
customer -> channel paths to conversion and to non-conversion -> path
summary -> credit per channel under leave-one-out and heuristic models ->
channel report.

Scale notes.  Customers and sessions can be very skewed (a crawler cookie or
a shared login), so:

* per-session "first page view" and per-event dedup are ``min(struct)``
  aggregations, which combine map-side before the shuffle instead of sorting
  a whole session in one task;
* a path is assembled from per-(customer, day) channel lists that are built
  (and combined map-side) before the join, and each conversion is joined to
  the 31 days it looks back over by an equi-join on (customer, day) - no
  range join, no pair explosion within a customer;
* a path depends only on the customer and the conversion's date, so it is
  built once per distinct (customer, date) and joined back to conversions;
* the window boundaries become timestamp-range filters that reach the
  Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions import paths as P
from ridgeline.functions.time import utc_date
from ridgeline.session import lake_root, materialize, pin_utc
from ridgeline.sources.tables import read_table

SHOP_HOSTS = ["www.trailnorth.example", "trailnorth.example", "shop.trailnorth.example"]
LOOKBACK_DAYS = 30
CONVERSION_WINDOW_DAYS = 30
PLACEHOLDER_SPEND = 10000.0


class WindowNotCoveredError(RuntimeError):
    """The event log does not reach back far enough for the requested window."""


# ---------------------------------------------------------------- page views

def page_views(events: DataFrame) -> DataFrame:
    """One row per page-view ``event_id``: the copy with the earliest ``collector_tstamp``.

    ``min`` over a struct led by the timestamp picks the earliest copy (ties
    broken by the remaining fields, i.e. any copy) with partial aggregation.
    """
    cols = [c for c in events.columns if c not in ("event_id", "collector_tstamp")]
    pv = events.filter(F.col("event_name") == "page_view")
    first = pv.groupBy("event_id").agg(F.min(F.struct("collector_tstamp", *cols)).alias("r"))
    return first.select("event_id", "r.*")


def classify_channels(views: DataFrame) -> DataFrame:
    return views.select("event_id", "mkt_medium", "mkt_source", "mkt_campaign",
                        P.marketing_channel().alias("channel"))


# ---------------------------------------------------------------- window

def attribution_window(views: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> dict:
    """Conversion window, path-lookback session window and whether the data cover it.

    Without dates the window ends the day before the latest page view and
    spans 30 days.  One aggregate row is fetched; a partial date pair or an
    uncovered window raises.
    """
    if (start is None) != (end is None):
        raise ValueError("give both conversion window dates or neither")
    r = views.agg(F.max(utc_date("derived_tstamp")).alias("last"),
                  F.min(utc_date("derived_tstamp")).alias("first")).first()
    if r.last is None:
        raise WindowNotCoveredError("no page views")
    if start is None:
        start = r.last - dt.timedelta(days=CONVERSION_WINDOW_DAYS)
        end = r.last - dt.timedelta(days=1)
    sessions_start = start - dt.timedelta(days=LOOKBACK_DAYS)
    win = {"conversion_window_start_date": start, "conversion_window_end_date": end,
           "sessions_start_date": sessions_start, "sessions_end_date": end,
           "first_page_view_date": r.first, "covered": r.first <= sessions_start}
    if not win["covered"]:
        raise WindowNotCoveredError(f"first page view {r.first} is after the session window start {sessions_start}")
    return win


def window_frame(spark: SparkSession, win: dict) -> DataFrame:
    return spark.createDataFrame([win], "conversion_window_start_date date, conversion_window_end_date date, "
                                        "sessions_start_date date, sessions_end_date date, "
                                        "first_page_view_date date, covered boolean")


def _utc_days(col: str, first: dt.date, last: dt.date):
    """``col`` falls on a UTC date in [first, last], as a timestamp range the scan can use."""
    lo = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


# ---------------------------------------------------------------- touches and conversions

def touchpoints(views: DataFrame, win: dict, hosts: list[str] = SHOP_HOSTS) -> DataFrame:
    """First page view of each session, on the shop hosts, inside the session window."""
    fields = ["event_id", "page_urlhost", "user_id", "domain_userid", "refr_urlpath",
              "mkt_medium", "mkt_source", "mkt_campaign"]
    first = (views.groupBy("domain_sessionid")
             .agg(F.min(F.struct("derived_tstamp", *fields)).alias("r")).select("r.*"))
    kept = first.filter(F.col("page_urlhost").isin(hosts)
                        & _utc_days("derived_tstamp", win["sessions_start_date"], win["sessions_end_date"]))
    return kept.select(
        "event_id", P.customer_key().alias("customer_id"), F.col("derived_tstamp").alias("visit_start_tstamp"),
        P.marketing_channel().alias("channel"), F.col("refr_urlpath").alias("referral_path"),
        F.col("mkt_campaign").alias("campaign"), F.col("mkt_source").alias("source"),
        F.col("mkt_medium").alias("medium"))


def conversions_by_customer(events: DataFrame, win: dict) -> DataFrame:
    """Every event row with a positive transaction total inside the conversion window."""
    rows = events.filter((F.col("tr_total") > 0) & _utc_days(
        "derived_tstamp", win["conversion_window_start_date"], win["conversion_window_end_date"]))
    return rows.select("event_id", P.customer_key().alias("customer_id"),
                       F.col("derived_tstamp").alias("conversion_tstamp"), F.col("tr_total").alias("revenue"))


# ---------------------------------------------------------------- paths

def _day_lists(touches: DataFrame) -> DataFrame:
    """Per (customer, UTC day): the day's (tstamp, channel) pairs, sorted."""
    return (touches.groupBy("customer_id", utc_date("visit_start_tstamp").alias("day"))
            .agg(F.array_sort(F.collect_list(F.struct("visit_start_tstamp", "channel"))).alias("touches")))


def paths_ending_on(anchors: DataFrame, touches: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Channel path per distinct (customer_id, anchor_day) over touches 0..lookback days before it.

    Each anchor is expanded to its ``lookback_days + 1`` days and equi-joined
    with the per-day lists; the day lists are then concatenated in date
    order.  Anchors without any touch are dropped.
    """
    days = (anchors.select("customer_id", "anchor_day").distinct()
            .withColumn("day", F.explode(F.sequence(F.date_sub("anchor_day", lookback_days), F.col("anchor_day")))))
    joined = days.join(_day_lists(touches), ["customer_id", "day"])
    per_anchor = (joined.groupBy("customer_id", "anchor_day")
                  .agg(F.array_sort(F.collect_list(F.struct("day", "touches"))).alias("d")))
    channels = F.flatten(F.transform("d", lambda x: F.transform(x["touches"], lambda t: t["channel"])))
    return (per_anchor.select("customer_id", "anchor_day", channels.alias("chs"))
            .select("customer_id", "anchor_day", P.join_path(F.col("chs")).alias("path"),
                    P.join_path(P.collapse_repeats(F.col("chs"))).alias("transformed_path")))


def paths_to_conversion(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    conv = (conversions.select("customer_id", "conversion_tstamp", "revenue").distinct()
            .withColumn("anchor_day", utc_date("conversion_tstamp")))
    paths = paths_ending_on(conv, touches)
    return (conv.join(paths, ["customer_id", "anchor_day"])
            .select("customer_id", "conversion_tstamp", "revenue", "path", "transformed_path"))


def paths_to_non_conversion(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    never = touches.join(conversions.select("customer_id"), "customer_id", "left_anti")
    last = never.groupBy("customer_id").agg(F.max("visit_start_tstamp").alias("non_conversion_tstamp"))
    anchors = last.withColumn("anchor_day", utc_date("non_conversion_tstamp"))
    paths = paths_ending_on(anchors, never)
    return (anchors.join(paths, ["customer_id", "anchor_day"])
            .select("customer_id", "non_conversion_tstamp", "path", "transformed_path"))


def path_transform_variants(conv_paths: DataFrame, non_paths: DataFrame, trim_to: int = 2) -> DataFrame:
    arr = P.split_path("path")
    distinct = conv_paths.select("path").union(non_paths.select("path")).distinct()
    return distinct.select(
        "path",
        P.join_path(P.last_n(arr, trim_to)).alias(f"trimmed_{trim_to}"),
        P.join_path(P.collapse_repeats(arr)).alias("exposure"),
        P.join_path(P.first_occurrences(arr)).alias("first"),
        P.join_path(P.frequencies(arr)).alias("frequency"),
        P.join_path(P.remove_channel(arr)).alias("remove_direct"),
        P.join_path(P.remove_trailing_channel(arr)).alias("remove_last_direct"))


def path_summary(conv_paths: DataFrame, non_paths: DataFrame) -> DataFrame:
    c = conv_paths.groupBy("transformed_path").agg(F.count(F.lit(1)).alias("conversions"),
                                                   F.sum("revenue").alias("revenue"))
    n = non_paths.groupBy("transformed_path").agg(F.count(F.lit(1)).alias("non_conversions"))
    return (c.join(n, "transformed_path", "full")
            .select("transformed_path", F.coalesce("conversions", F.lit(0)).alias("conversions"),
                    F.coalesce("non_conversions", F.lit(0)).alias("non_conversions"), "revenue"))


def channel_counts(touches: DataFrame) -> DataFrame:
    return (touches.groupBy("channel", "campaign", "source", "medium")
            .agg(F.count(F.lit(1)).alias("number_of_sessions")))


# ---------------------------------------------------------------- credit

def _positions(summary: DataFrame) -> DataFrame:
    arr = P.split_path("transformed_path")
    return (summary.select("transformed_path", arr.alias("chs"))
            .select("transformed_path", "chs", F.size("chs").alias("n"),
                    F.posexplode("chs").alias("pos", "channel")))


def _conversion_rate() -> F.Column:
    total = F.col("conversions") + F.col("non_conversions")
    return F.when(total > 0, F.col("conversions") / total).otherwise(F.lit(0.0))


def attribute_leave_one_out(summary: DataFrame) -> DataFrame:
    """Credit per (path, channel) from each position's drop in conversion rate when removed.

    The shortened sequence is looked up in the summary by its text (an
    equi-join, so hot shortened paths are handled by the shuffle, not a
    driver-side map).
    """
    rates = summary.select("transformed_path", _conversion_rate().alias("p"))
    pos = (_positions(summary)
           .withColumn("removed", P.join_path(P.without_position(F.col("chs"), F.col("pos"))))
           .join(rates, "transformed_path")
           .join(rates.select(F.col("transformed_path").alias("removed"), F.col("p").alias("p_removed")),
                 "removed", "left"))
    marginal = F.when(F.col("n") == 1, F.col("p")).otherwise(
        F.greatest(F.col("p") - F.coalesce("p_removed", F.lit(0.0)), F.lit(0.0)))
    w = Window.partitionBy("transformed_path")
    pos = pos.withColumn("m", marginal).withColumn("msum", F.sum("m").over(w))
    credit = F.when(F.col("msum") > 0, F.col("m") / F.col("msum")).otherwise(
        F.when(F.col("pos") == F.col("n") - 1, F.lit(1.0)).otherwise(F.lit(0.0)))
    per_channel = (pos.withColumn("credit", credit)
                   .groupBy("transformed_path", "channel").agg(F.sum("credit").alias("credit")))
    return (per_channel.join(summary.select("transformed_path", "conversions", "revenue"), "transformed_path")
            .select("transformed_path", "channel", "credit", "conversions", "revenue"))


def heuristic_attribution(summary: DataFrame) -> DataFrame:
    """First-touch, last-touch, linear and position-based credit per (path, model, channel)."""
    n, pos = F.col("n"), F.col("pos")
    first, last = pos == 0, pos == n - 1
    position_based = (F.when(n == 1, F.lit(1.0)).when(n == 2, F.lit(0.5))
                      .when(first | last, F.lit(0.4)).otherwise(F.lit(0.2) / (n - 2)))
    models = F.array(
        F.struct(F.lit("first_touch").alias("model"), F.when(first, 1.0).otherwise(0.0).alias("w")),
        F.struct(F.lit("last_touch").alias("model"), F.when(last, 1.0).otherwise(0.0).alias("w")),
        F.struct(F.lit("linear").alias("model"), (F.lit(1.0) / n).alias("w")),
        F.struct(F.lit("position_based").alias("model"), position_based.alias("w")))
    weighted = _positions(summary).select("transformed_path", "channel", F.explode(models).alias("m"))
    return (weighted.groupBy("transformed_path", F.col("m.model").alias("model"), "channel")
            .agg(F.sum("m.w").alias("credit")).filter(F.col("credit") > 0))


def path_channel_matrix(credits: DataFrame, channels: list[str] = P.CHANNELS) -> DataFrame:
    """One row per path with one credit column per channel (0 where it has none).

    ``channels`` always have a column, so that reports of different months
    line up; other channels that earned credit follow in order of their name.
    """
    credits = materialize(credits, "credits")
    found = {r.channel for r in credits.select("channel").distinct().collect()}
    channels = [*channels, *sorted(found - {None, *channels})]
    wide = (credits.groupBy("transformed_path", "conversions", "revenue")
            .pivot("channel", channels).agg(F.sum("credit")))
    return wide.fillna(0.0, subset=channels)


def channel_attribution_report(credits: DataFrame, summary: DataFrame,
                               spend: float = PLACEHOLDER_SPEND) -> DataFrame:
    joined = credits.drop("conversions", "revenue").join(
        summary.select("transformed_path", "conversions", "revenue"), "transformed_path")
    base = F.regexp_replace("channel", r"\(\d+\)$", "")
    rep = (joined.groupBy(base.alias("channel"))
           .agg(F.sum(F.col("credit") * F.col("conversions")).alias("conversions"),
                F.sum(F.col("credit") * F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).alias("revenue")))
    rep = rep.withColumn("spend", F.lit(float(spend)))
    return rep.withColumn("roas", F.when(F.col("spend") != 0, F.col("revenue") / F.col("spend")).otherwise(0.0))


def publish_attribution(spark: SparkSession, out_dir: str, summary: DataFrame, credits: DataFrame,
                        report: DataFrame, win: dict) -> dict[str, str]:
    """Write the path summary with credits, the channel report and the run parameters."""
    out = {name: os.path.join(out_dir, name) for name in ("path_credits", "channel_report", "run_parameters")}
    with_credits = summary.join(credits.select("transformed_path", "channel", "credit"), "transformed_path", "left")
    with_credits.write.mode("overwrite").parquet(out["path_credits"])
    report.write.mode("overwrite").parquet(out["channel_report"])
    params = dict(win, lookback_days=LOOKBACK_DAYS, spend=PLACEHOLDER_SPEND, model="leave_one_out")
    spark.createDataFrame([params]).write.mode("overwrite").parquet(out["run_parameters"])
    return out


# ---------------------------------------------------------------- runners

class _Run:
    """The shared inputs of one attribution run over ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        pin_utc(spark)
        self.events = read_table(spark, base, "atomic_events")
        self.views = page_views(self.events)
        self.win = attribution_window(self.views)
        self.touches = touchpoints(self.views, self.win)
        self.conversions = conversions_by_customer(self.events, self.win)

    def conv_paths(self):
        return paths_to_conversion(self.conversions, self.touches)

    def non_paths(self):
        return paths_to_non_conversion(self.touches, self.conversions)

    def summary(self):
        return path_summary(self.conv_paths(), self.non_paths())


def run_classify_channels(spark, base):
    return classify_channels(page_views(read_table(spark, base, "atomic_events")))


def run_attribution_window(spark, base):
    pin_utc(spark)
    views = page_views(read_table(spark, base, "atomic_events"))
    return window_frame(spark, attribution_window(views))


def run_touchpoints(spark, base):
    return _Run(spark, base).touches


def run_conversions_by_customer(spark, base):
    return _Run(spark, base).conversions


def run_paths_to_conversion(spark, base):
    return _Run(spark, base).conv_paths()


def run_paths_to_non_conversion(spark, base):
    return _Run(spark, base).non_paths()


def run_path_transform_variants(spark, base):
    r = _Run(spark, base)
    return path_transform_variants(r.conv_paths(), r.non_paths())


def run_path_summary(spark, base):
    return _Run(spark, base).summary()


def run_channel_counts(spark, base):
    return channel_counts(_Run(spark, base).touches)


def run_attribute_leave_one_out(spark, base):
    return attribute_leave_one_out(_Run(spark, base).summary())


def run_heuristic_attribution(spark, base):
    return heuristic_attribution(_Run(spark, base).summary())


def run_path_channel_matrix(spark, base):
    return path_channel_matrix(attribute_leave_one_out(_Run(spark, base).summary()))


def run_channel_attribution_report(spark, base):
    r = _Run(spark, base)
    summary = r.summary()
    credits = attribute_leave_one_out(summary)
    report = channel_attribution_report(credits, summary)
    out_dir = os.path.join(lake_root(spark), f"attribution-{os.urandom(6).hex()}")
    paths = publish_attribution(spark, out_dir, summary, credits, report, r.win)
    return spark.read.parquet(paths["channel_report"])


# ---------------------------------------------------------------- reference SQL

_PAGE_VIEWS_CTE = """
pv as (
  select * exclude (rn) from (
    select *, row_number() over (partition by event_id order by collector_tstamp) as rn
    from atomic_events where event_name = 'page_view') where rn = 1),
ch as (
  select *, case
    when lower(mkt_medium) in ('cpc', 'ppc') and lower(mkt_campaign) like '%brand%' then 'Paid_Search_Brand'
    when lower(mkt_medium) in ('cpc', 'ppc') and lower(mkt_campaign) like '%generic%' then 'Paid_Search_Generic'
    when lower(mkt_medium) in ('cpc', 'ppc') and lower(mkt_campaign) not like '%brand%'
         and lower(mkt_campaign) not like '%generic%' then 'Paid_Search_Other'
    when lower(mkt_medium) = 'organic' then 'Organic_Search'
    when lower(mkt_medium) in ('display', 'cpm', 'banner') and lower(mkt_campaign) like '%prospect%'
         then 'Display_Prospecting'
    when lower(mkt_medium) in ('display', 'cpm', 'banner') and (lower(mkt_campaign) like '%retargeting%'
         or lower(mkt_campaign) like '%re-targeting%' or lower(mkt_campaign) like '%remarketing%'
         or lower(mkt_campaign) like '%re-marketing%') then 'Display_Retargeting'
    when lower(mkt_medium) in ('display', 'cpm', 'banner') and lower(mkt_campaign) not like '%prospect%'
         and not (lower(mkt_campaign) like '%retargeting%' or lower(mkt_campaign) like '%re-targeting%'
         or lower(mkt_campaign) like '%remarketing%' or lower(mkt_campaign) like '%re-marketing%')
         then 'Display_Other'
    when lower(mkt_campaign) like '%video%' or lower(mkt_campaign) like '%youtube%'
         or lower(mkt_source) like '%video%' or lower(mkt_source) like '%youtube%' then 'Video'
    when lower(mkt_medium) = 'social' and lower(mkt_campaign) like '%prospect%' then 'Paid_Social_Prospecting'
    when lower(mkt_medium) = 'social' and (lower(mkt_campaign) like '%retargeting%'
         or lower(mkt_campaign) like '%re-targeting%' or lower(mkt_campaign) like '%remarketing%'
         or lower(mkt_campaign) like '%re-marketing%') then 'Paid_Social_Retargeting'
    when lower(mkt_medium) = 'social' and lower(mkt_campaign) not like '%prospect%'
         and not (lower(mkt_campaign) like '%retargeting%' or lower(mkt_campaign) like '%re-targeting%'
         or lower(mkt_campaign) like '%remarketing%' or lower(mkt_campaign) like '%re-marketing%')
         then 'Paid_Social_Other'
    when lower(mkt_source) = '(direct)' then 'Direct'
    when lower(mkt_medium) = 'referral' then 'Referral'
    when lower(mkt_medium) = 'email' then 'Email'
    when lower(mkt_medium) in ('cpc', 'ppc', 'cpv', 'cpa', 'affiliates') then 'Other_Advertising'
    else 'Unmatched_Channel' end as channel
  from pv),
w as (
  select max(cast(derived_tstamp as date)) - 30 as cs, max(cast(derived_tstamp as date)) - 1 as ce,
         max(cast(derived_tstamp as date)) - 60 as ss, min(cast(derived_tstamp as date)) as fpv
  from pv),
tp as (
  select event_id,
         case when user_id is not null and user_id <> '' then 'u' || user_id else 'f' || domain_userid end
           as customer_id,
         derived_tstamp as visit_start_tstamp, channel, refr_urlpath as referral_path,
         mkt_campaign as campaign, mkt_source as source, mkt_medium as medium
  from (select *, row_number() over (partition by domain_sessionid order by derived_tstamp, event_id) as idx
        from ch), w
  where idx = 1 and page_urlhost in ('www.trailnorth.example', 'trailnorth.example', 'shop.trailnorth.example')
    and cast(derived_tstamp as date) between w.ss and w.ce),
cv as (
  select event_id,
         case when user_id is not null and user_id <> '' then 'u' || user_id else 'f' || domain_userid end
           as customer_id,
         derived_tstamp as conversion_tstamp, tr_total as revenue
  from atomic_events, w
  where tr_total > 0 and cast(derived_tstamp as date) between w.cs and w.ce),
pc as (
  select customer_id, conversion_tstamp, revenue,
         string_agg(channel, ' > ' order by visit_start_tstamp, channel) as path,
         list(channel order by visit_start_tstamp, channel) as l
  from (select distinct customer_id, conversion_tstamp, revenue from cv) c
  join tp using (customer_id)
  where cast(conversion_tstamp as date) - cast(visit_start_tstamp as date) between 0 and 30
  group by customer_id, conversion_tstamp, revenue),
nc_last as (
  select customer_id, max(visit_start_tstamp) as non_conversion_tstamp
  from tp where customer_id not in (select customer_id from cv) group by customer_id),
pn as (
  select customer_id, non_conversion_tstamp,
         string_agg(channel, ' > ' order by visit_start_tstamp, channel) as path,
         list(channel order by visit_start_tstamp, channel) as l
  from nc_last join tp using (customer_id)
  where cast(non_conversion_tstamp as date) - cast(visit_start_tstamp as date) between 0 and 30
  group by customer_id, non_conversion_tstamp),
pc2 as (
  select customer_id, conversion_tstamp, revenue, path,
         array_to_string(list_filter(l, lambda x, i: i = 1 or x <> l[i - 1]), ' > ') as transformed_path from pc),
pn2 as (
  select customer_id, non_conversion_tstamp, path,
         array_to_string(list_filter(l, lambda x, i: i = 1 or x <> l[i - 1]), ' > ') as transformed_path from pn),
ps as (
  select transformed_path, coalesce(c.conversions, 0) as conversions,
         coalesce(n.non_conversions, 0) as non_conversions, c.revenue
  from (select transformed_path, count(*) as conversions, sum(revenue) as revenue from pc2 group by 1) c
  full join (select transformed_path, count(*) as non_conversions from pn2 group by 1) n
  using (transformed_path))
"""

CLASSIFY_CHANNELS_SQL = ("with " + _PAGE_VIEWS_CTE +
                         "select event_id, mkt_medium, mkt_source, mkt_campaign, channel from ch")

TOUCHPOINTS_SQL = "with " + _PAGE_VIEWS_CTE + "select * from tp"

CONVERSIONS_BY_CUSTOMER_SQL = "with " + _PAGE_VIEWS_CTE + "select * from cv"

PATHS_TO_CONVERSION_SQL = "with " + _PAGE_VIEWS_CTE + "select * from pc2"

PATHS_TO_NON_CONVERSION_SQL = "with " + _PAGE_VIEWS_CTE + "select * from pn2"

PATH_SUMMARY_SQL = "with " + _PAGE_VIEWS_CTE + "select * from ps"

CHANNEL_COUNTS_SQL = ("with " + _PAGE_VIEWS_CTE +
                      "select channel, campaign, source, medium, count(*) as number_of_sessions "
                      "from tp group by all")

HEURISTIC_ATTRIBUTION_SQL = "with " + _PAGE_VIEWS_CTE + """,
pos as (
  select transformed_path, unnest(string_split(transformed_path, ' > ')) as channel,
         generate_subscripts(string_split(transformed_path, ' > '), 1) - 1 as pos,
         len(string_split(transformed_path, ' > ')) as n
  from ps),
wt as (
  select transformed_path, channel, 'first_touch' as model, case when pos = 0 then 1.0 else 0.0 end as w from pos
  union all
  select transformed_path, channel, 'last_touch', case when pos = n - 1 then 1.0 else 0.0 end from pos
  union all
  select transformed_path, channel, 'linear', 1.0 / n from pos
  union all
  select transformed_path, channel, 'position_based',
         case when n = 1 then 1.0 when n = 2 then 0.5 when pos = 0 or pos = n - 1 then 0.4
              else 0.2 / (n - 2) end from pos)
select transformed_path, model, channel, sum(w) as credit from wt group by all having sum(w) > 0
"""
