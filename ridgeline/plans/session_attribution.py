"""Session-level conversion attribution on the web tracker log.

A blended user's sessions are cut into conversion cycles that each end at a
converting session (a first registration, a first order or a repeat order).
Every session of a cycle then receives a share of the cycle's conversions
under eight models: first/last click (plain, non-direct, paid), an even
split and a seven-day time decay.  A data test checks that attributed totals
add back to the actual ones.

Scale: every "first", "last" and "per cycle" quantity is a grouped
aggregation (``min``/``max`` over structs, counts, sums) that combines
map-side, joined back on its key; the one ordered step - numbering cycles
through a user's sessions - uses the chunked running sum from
:mod:`ridgeline.operators.ordered`, so a user with a huge share of sessions
is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.time import utc_date
from ridgeline.operators.ordered import running_sums
from ridgeline.plans import web
from ridgeline.session import materialize

REGISTRATION_EVENT = "contact_us_pressed"
ORDER_EVENT = "order_checkout"
ELIGIBLE_DAYS = 30
DECAY_DAYS = 7
CYCLE = ["blended_user_id", "user_conversion_cycle"]
CLICK_MODELS = ["first_click", "first_non_direct_click", "first_paid_click", "last_click",
                "last_non_direct_click", "last_paid_click", "even_click"]
MODELS = CLICK_MODELS + ["time_decay"]
BALANCING_MODELS = ["first_click", "last_click", "even_click", "time_decay"]
OUTCOMES = {
    "registrations": "count_registration_conversions",
    "first_orders": "count_first_order_conversions",
    "repeat_orders": "count_repeat_order_conversions",
    "first_order_revenue": "first_order_total_revenue",
    "repeat_order_revenue": "repeat_order_total_revenue",
}
REV = "decimal(28,2)"


class AttributionTotalsError(RuntimeError):
    """A model that must balance does not add back to the actual conversions."""


def _first_per_user(conv: DataFrame, event_type: str, name: str) -> DataFrame:
    """The user's earliest event of ``event_type`` (by time, then id): its session and revenue."""
    first = (conv.filter(F.col("event_type") == event_type).groupBy("blended_user_id")
             .agg(F.min(F.struct("event_ts", "event_id", "session_id", "rev")).alias("f")))
    return first.select(F.col("f.session_id").alias("session_id"), F.lit(1).cast("bigint").alias(f"{name}_n"),
                        F.col("f.rev").alias(f"{name}_rev"))


def session_conversions(events: DataFrame) -> DataFrame:
    """Per converting session: counted registrations, first and repeat orders and their revenue.

    The first order of a user is its earliest order event; every other order
    row is a repeat order, so repeat counts are the session's order rows less
    the first one when it falls in this session.

    Conversions are few among the events, so they are stored once: the log is
    read once instead of once per count.
    """
    conv = materialize(events.filter(F.col("event_type").isin(REGISTRATION_EVENT, ORDER_EVENT))
                       .select("blended_user_id", "session_id", "event_id", "event_ts", "event_type",
                               F.coalesce(F.col("total_revenue"), F.lit(0)).cast(REV).alias("rev")), "conversions")
    reg = _first_per_user(conv, REGISTRATION_EVENT, "reg").drop("reg_rev")
    first = _first_per_user(conv, ORDER_EVENT, "first")
    orders = (conv.filter(F.col("event_type") == ORDER_EVENT).groupBy("session_id")
              .agg(F.count(F.lit(1)).alias("orders_n"), F.sum("rev").alias("orders_rev")))
    per = (orders.join(first, "session_id", "left").join(reg, "session_id", "full"))

    def z(c: str, t: str = "bigint"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    return per.select(
        "session_id",
        z("reg_n").alias("count_registration_conversions"),
        z("first_n").alias("count_first_order_conversions"),
        (z("orders_n") - z("first_n")).alias("count_repeat_order_conversions"),
        z("first_rev", REV).alias("first_order_total_revenue"),
        (z("orders_rev", REV) - z("first_rev", REV)).cast(REV).alias("repeat_order_total_revenue"))


def conversion_cycles(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions numbered into conversion cycles; sessions after the last conversion are dropped."""
    counts = session_conversions(events)
    s = (sessions.select("session_id", "blended_user_id", "session_start_ts")
         .join(counts, "session_id", "left").fillna(0, subset=list(OUTCOMES.values())))
    converted = (F.col("count_registration_conversions") + F.col("count_first_order_conversions")
                 + F.col("count_repeat_order_conversions")) > 0
    # the numbering reads its input twice, and the cycles read the numbered sessions twice
    s = materialize(s.withColumn("conversion_session", converted), "converting-sessions")
    order = [F.col("session_start_ts").asc(), F.col("session_id").asc()]
    s = running_sums(s, ["blended_user_id"], order, "session_start_ts",
                     {"_conv_upto": F.col("conversion_session").cast("int")}, chunk_seconds=86400).drop("_chunk")
    s = materialize(s.withColumn("user_conversion_cycle",
                                 F.col("_conv_upto") - F.col("conversion_session").cast("bigint") + 1), "numbered-sessions")
    closing = (s.filter("conversion_session")
               .select("blended_user_id", F.col("_conv_upto").alias("user_conversion_cycle"),
                       F.col("session_start_ts").alias("_conv_start")))
    out = s.join(closing, CYCLE)
    return out.select(
        "session_id", "blended_user_id", "session_start_ts", "user_conversion_cycle", "conversion_session",
        *OUTCOMES.values(),
        F.datediff(utc_date("_conv_start"), utc_date("session_start_ts")).alias("days_before_conversion"))


def click_attribution(cycles: DataFrame, channels: DataFrame) -> DataFrame:
    """Seven click-based shares per session, each summing to 1 (or 0) per cycle."""
    s = cycles.join(channels.select("session_id", "channel"), "session_id", "left")
    eligible = F.col("days_before_conversion") <= ELIGIBLE_DAYS
    lc = F.lower(F.col("channel"))
    kinds = {"": eligible, "non_direct_": eligible & (lc != "direct"), "paid_": eligible & lc.contains("paid")}
    key = F.struct("session_start_ts", "session_id")
    aggs = []
    for k, cond in kinds.items():
        aggs += [F.min(F.when(cond, key)).alias(f"_first_{k}"), F.max(F.when(cond, key)).alias(f"_last_{k}")]
    per_cycle = s.groupBy(*CYCLE).agg(*aggs, F.count(F.when(eligible, 1)).alias("_eligible"))
    s = s.join(per_cycle, CYCLE)
    cols = {}
    for end in ("first", "last"):
        for k in kinds:
            hit = F.coalesce(F.col(f"_{end}_{k}.session_id") == F.col("session_id"), F.lit(False))
            cols[f"{end}_{k}click_attrib_pct"] = F.when(hit, 1.0).otherwise(0.0)
    cols["even_click_attrib_pct"] = F.when(eligible, F.lit(1.0) / F.col("_eligible")).otherwise(0.0)
    order = ["first_click_attrib_pct", "first_non_direct_click_attrib_pct", "first_paid_click_attrib_pct",
             "last_click_attrib_pct", "last_non_direct_click_attrib_pct", "last_paid_click_attrib_pct",
             "even_click_attrib_pct"]
    return s.select("session_id", "blended_user_id", "user_conversion_cycle", "channel",
                    *[cols[c].alias(c) for c in order])


def time_decay_attribution(cycles: DataFrame) -> DataFrame:
    """Credit halving with each day before conversion, split across same-day sessions."""
    day = utc_date("session_start_ts")
    same_day = cycles.groupBy(*CYCLE, day.alias("_day")).agg(F.count(F.lit(1)).alias("_same_day"))
    d = F.col("days_before_conversion")
    s = (cycles.withColumn("_day", day).join(same_day, CYCLE + ["_day"])
         .withColumn("time_decay_score", F.when(d <= DECAY_DAYS, F.pow(F.lit(2.0), -d - 1) / DECAY_DAYS
                                                / F.col("_same_day"))))
    totals = s.groupBy(*CYCLE).agg(F.sum("time_decay_score").alias("_total"))
    return (s.join(totals, CYCLE)
            .select("session_id", "blended_user_id", "user_conversion_cycle", "days_before_conversion",
                    "time_decay_score", (F.col("time_decay_score") / F.col("_total")).alias("time_decay_attrib_pct")))


def attributed_outcomes(cycles: DataFrame, clicks: DataFrame, decay: DataFrame) -> DataFrame:
    """One row per (session, model): the cycle's conversions and revenue times the session's share."""
    totals = cycles.groupBy(*CYCLE).agg(*[F.max(c).alias(f"_t_{o}") for o, c in OUTCOMES.items()])
    shares = (clicks.select("session_id", *[f"{m}_attrib_pct" for m in CLICK_MODELS])
              .join(decay.select("session_id", "time_decay_attrib_pct"), "session_id"))
    per_model = F.explode(F.array(*[F.struct(F.lit(m).alias("model"),
                                             F.coalesce(F.col(f"{m}_attrib_pct"), F.lit(0.0)).alias("share"))
                                    for m in MODELS])).alias("m")
    s = (cycles.select("session_id", *CYCLE).join(shares, "session_id").join(totals, CYCLE)
         .select("session_id", *CYCLE, *[f"_t_{o}" for o in OUTCOMES], per_model))
    return s.select("session_id", F.col("m.model").alias("model"), *CYCLE, F.col("m.share").alias("share"),
                    *[(F.col(f"_t_{o}").cast("double") * F.col("m.share")).alias(o) for o in OUTCOMES])


def check_attribution_totals(outcomes: DataFrame, cycles: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per (model, outcome): attributed against actual totals."""
    actual_cycle = cycles.groupBy(*CYCLE).agg(*[F.max(c).cast("double").alias(o) for o, c in OUTCOMES.items()])
    actual = actual_cycle.agg(*[F.coalesce(F.sum(o), F.lit(0.0)).alias(o) for o in OUTCOMES])
    attributed = outcomes.groupBy("model").agg(*[F.coalesce(F.sum(o), F.lit(0.0)).alias(o) for o in OUTCOMES])
    models = outcomes.sparkSession.createDataFrame([(m,) for m in MODELS], "model string")
    per_model = models.join(attributed, "model", "left")

    def long(df: DataFrame, keys: list[str], value: str) -> DataFrame:
        return df.select(*keys, F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias(value))
                                                    for o in OUTCOMES])).alias("x")).select(*keys, "x.*")

    out = (long(per_model, ["model"], "attributed").join(long(actual, [], "actual"), "outcome")
           .select("model", "outcome", F.coalesce("attributed", F.lit(0.0)).alias("attributed"), "actual"))
    out = out.withColumn("difference", F.col("attributed") - F.col("actual"))
    return out.withColumn("passed", F.abs(F.col("difference")) <= F.lit(tolerance))


def attribution_totals_gate(checks: DataFrame, models: list[str] = BALANCING_MODELS) -> DataFrame:
    """Raise when a model that must balance has a failing row; the check table is bounded (models x outcomes).

    The returned rows are those that were judged, stored once instead of computed again for the caller.
    """
    checks = materialize(checks, "attribution-totals")
    bad = checks.filter(F.col("model").isin(models) & ~F.col("passed")).collect()
    if bad:
        listed = ", ".join(f"{r.model}/{r.outcome}: {r.difference:+.4f}" for r in bad)
        raise AttributionTotalsError(f"attributed totals do not add back: {listed}")
    return checks


# ---------------------------------------------------------------- runners

def _cycles_and_channels(spark, base):
    norm = web._norm(spark, base).select(*web.SESSION_INPUTS, "event_type", "total_revenue")
    events = materialize(web.sessionized_with_users(norm), "sessionized")
    sessions = materialize(web.summarize_sessions(events), "web-sessions")
    cycles = materialize(conversion_cycles(sessions, events), "conversion-cycles")
    return cycles, web.map_session_channels(sessions)


def run_conversion_cycles(spark, base):
    return _cycles_and_channels(spark, base)[0]


def run_click_attribution(spark, base):
    cycles, channels = _cycles_and_channels(spark, base)
    return click_attribution(cycles, channels)


def run_time_decay_attribution(spark, base):
    return time_decay_attribution(_cycles_and_channels(spark, base)[0])


def _outcomes(spark, base):
    cycles, channels = _cycles_and_channels(spark, base)
    return cycles, attributed_outcomes(cycles, click_attribution(cycles, channels), time_decay_attribution(cycles))


def run_attributed_outcomes(spark, base):
    return _outcomes(spark, base)[1]


def run_check_attribution_totals(spark, base):
    cycles, outcomes = _outcomes(spark, base)
    return attribution_totals_gate(check_attribution_totals(outcomes, cycles))


# ---------------------------------------------------------------- reference SQL

_CYCLES_CTE = web.SESSIONS_CTE + """,
conv as (
  select blended_user_id, session_id, event_type, coalesce(total_revenue, 0) as rev,
    row_number() over (partition by blended_user_id, event_type order by event_ts, event_id) as rn
  from ev where event_type in ('order_checkout', 'contact_us_pressed')),
per as (
  select session_id,
    count(*) filter (where event_type = 'contact_us_pressed' and rn = 1) as reg,
    count(*) filter (where event_type = 'order_checkout' and rn = 1) as fo,
    count(*) filter (where event_type = 'order_checkout' and rn > 1) as ro,
    coalesce(sum(rev) filter (where event_type = 'order_checkout' and rn = 1), 0) as fr,
    coalesce(sum(rev) filter (where event_type = 'order_checkout' and rn > 1), 0) as rr
  from conv group by session_id),
s as (
  select s.session_id, s.blended_user_id, s.session_start_ts,
    coalesce(reg, 0) as count_registration_conversions, coalesce(fo, 0) as count_first_order_conversions,
    coalesce(ro, 0) as count_repeat_order_conversions,
    cast(coalesce(fr, 0) as decimal(28,2)) as first_order_total_revenue,
    cast(coalesce(rr, 0) as decimal(28,2)) as repeat_order_total_revenue,
    coalesce(reg, 0) + coalesce(fo, 0) + coalesce(ro, 0) > 0 as conversion_session
  from sessions s left join per p using (session_id)),
c as (
  select *, coalesce(sum(case when conversion_session then 1 else 0 end) over (
    partition by blended_user_id order by session_start_ts, session_id
    rows between unbounded preceding and 1 preceding), 0) + 1 as user_conversion_cycle
  from s),
cl as (select blended_user_id, user_conversion_cycle, session_start_ts as conv_ts from c where conversion_session),
cyc as (
  select session_id, blended_user_id, session_start_ts, user_conversion_cycle, conversion_session,
    count_registration_conversions, count_first_order_conversions, count_repeat_order_conversions,
    first_order_total_revenue, repeat_order_total_revenue,
    cast(cast(conv_ts as date) - cast(session_start_ts as date) as integer) as days_before_conversion
  from c join cl using (blended_user_id, user_conversion_cycle))"""

CONVERSION_CYCLES_SQL = "with " + _CYCLES_CTE + "\nselect * from cyc"

TIME_DECAY_ATTRIBUTION_SQL = "with " + _CYCLES_CTE + """,
sc as (
  select *, case when days_before_conversion <= 7 then pow(2.0, -days_before_conversion - 1) / 7
    / count(*) over (partition by blended_user_id, user_conversion_cycle, cast(session_start_ts as date)) end
    as time_decay_score
  from cyc)
select session_id, blended_user_id, user_conversion_cycle, days_before_conversion, time_decay_score,
  time_decay_score / sum(time_decay_score) over (partition by blended_user_id, user_conversion_cycle)
    as time_decay_attrib_pct
from sc
"""
