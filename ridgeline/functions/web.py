"""URL, user-agent and marketing-channel expressions for tracker events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c: str | Column) -> Column:
    """Host of an absolute URL (``scheme://host/...``); NULL when there is none."""
    host = F.regexp_extract(_c(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.when(host != "", host)


def referrer_host(c: str | Column) -> Column:
    """Referrer host without a leading ``www.``; NULL for NULL, empty or hostless referrers."""
    return F.regexp_replace(url_host(c), r"^www\.", "")


def url_param(c: str | Column, name: str) -> Column:
    """Value of query parameter ``name``; NULL when absent or empty."""
    v = F.regexp_extract(_c(c), rf"[?&]{name}=([^&#]*)", 1)
    return F.when(v != "", v)


def device(user_agent: str | Column) -> Column:
    """'Android' for any Android agent, else the first token inside '(' up to ';' or ')'."""
    ua = _c(user_agent)
    token = F.trim(F.regexp_extract(ua, r"\(([^;)]*)", 1))
    return (F.when(F.lower(ua).contains("android"), F.lit("Android"))
            .when(ua.contains("("), token))


def device_category(dev: str | Column) -> Column:
    d = _c(dev)
    return (F.when(d == "iPhone", "iPhone").when(d == "Android", "Android")
            .when(d.isin("iPad", "iPod"), "Tablet")
            .when(d.isin("Windows", "Macintosh", "X11"), "Desktop")
            .otherwise("Uncategorized"))


# utm_medium (trimmed, lower case) -> channel
MEDIUM_CHANNELS = [
    ("cpc", "Paid Search"),
    ("paid_social", "Paid Social"),
    ("display", "Display"),
    ("email", "Email"),
    ("social", "Social"),
    ("affiliate", "Affiliate"),
    ("referral", "Referral"),
    ("organic", "Organic Search"),
]

# referrer host suffix -> channel
REFERRER_CHANNELS = [
    ("searchly.example", "Organic Search"),
    ("duck.example", "Organic Search"),
    ("social.example", "Social"),
]


def session_channel(medium: str | Column, referrer: str | Column) -> Column:
    """Channel from the medium map, else the referrer map, else Referral or Direct."""
    m = F.lower(F.trim(_c(medium)))
    r = _c(referrer)
    out = None
    for value, channel in MEDIUM_CHANNELS:
        out = F.when(m == value, channel) if out is None else out.when(m == value, channel)
    for suffix, channel in REFERRER_CHANNELS:
        out = out.when(r.endswith(suffix), channel)
    return out.when(r.isNotNull() & (r != ""), "Referral").otherwise("Direct")
