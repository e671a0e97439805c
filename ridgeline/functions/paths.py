"""Marketing channel rules and channel-path transforms as Column expressions.

Everything here is built from Spark's SQL functions and higher-order array
functions, so it runs inside whole-stage code generation with no Python in
the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = " > "
DIRECT = "Direct"

# Every channel the classifier can emit, in rule order, with the fallback last.
CHANNELS = [
    "Paid_Search_Brand", "Paid_Search_Generic", "Paid_Search_Other", "Organic_Search",
    "Display_Prospecting", "Display_Retargeting", "Display_Other", "Video",
    "Paid_Social_Prospecting", "Paid_Social_Retargeting", "Paid_Social_Other",
    "Direct", "Referral", "Email", "Other_Advertising", "Unmatched_Channel",
]

# Campaign words that mark a retargeting campaign.
RETARGETING_WORDS = ["retargeting", "re-targeting", "remarketing", "re-marketing"]


def _has(c: Column, word: str) -> Column:
    return c.contains(word)


def _has_any(c: Column, words: list[str]) -> Column:
    out = _has(c, words[0])
    for w in words[1:]:
        out = out | _has(c, w)
    return out


def marketing_channel(medium: str = "mkt_medium", source: str = "mkt_source",
                      campaign: str = "mkt_campaign") -> Column:
    """First matching channel rule on lower-cased medium, source and campaign.

    A NULL input makes its test NULL, which ``when`` treats as no match, so a
    negated test on a NULL campaign fails as well and the row falls through.
    """
    med, src, cam = (F.lower(F.col(medium)), F.lower(F.col(source)), F.lower(F.col(campaign)))
    search = med.isin("cpc", "ppc")
    display = med.isin("display", "cpm", "banner")
    social = med == "social"
    brand, generic = _has(cam, "brand"), _has(cam, "generic")
    prospect, retarget = _has(cam, "prospect"), _has_any(cam, RETARGETING_WORDS)
    video = _has_any(cam, ["video", "youtube"]) | _has_any(src, ["video", "youtube"])
    return (F.when(search & brand, "Paid_Search_Brand")
            .when(search & generic, "Paid_Search_Generic")
            .when(search & ~brand & ~generic, "Paid_Search_Other")
            .when(med == "organic", "Organic_Search")
            .when(display & prospect, "Display_Prospecting")
            .when(display & retarget, "Display_Retargeting")
            .when(display & ~prospect & ~retarget, "Display_Other")
            .when(video, "Video")
            .when(social & prospect, "Paid_Social_Prospecting")
            .when(social & retarget, "Paid_Social_Retargeting")
            .when(social & ~prospect & ~retarget, "Paid_Social_Other")
            .when(src == "(direct)", "Direct")
            .when(med == "referral", "Referral")
            .when(med == "email", "Email")
            .when(med.isin("cpc", "ppc", "cpv", "cpa", "affiliates"), "Other_Advertising")
            .otherwise("Unmatched_Channel"))


def customer_key(user_id: str = "user_id", cookie: str = "domain_userid") -> Column:
    """'u' + user id when it is set and non-empty, else 'f' + the first-party cookie."""
    u = F.col(user_id)
    return F.when(u.isNotNull() & (u != ""), F.concat(F.lit("u"), u)).otherwise(
        F.concat(F.lit("f"), F.col(cookie)))


# ---------------------------------------------------------------- arrays

def split_path(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, " > ", -1)


def join_path(arr: Column) -> Column:
    return F.array_join(arr, SEP)


def collapse_repeats(arr: Column) -> Column:
    """Drop every element equal to the one before it."""
    return F.filter(arr, lambda x, i: (i == 0) | (x != F.element_at(arr, i)))


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements; ``n = 0`` keeps all."""
    if n <= 0:
        return arr
    return F.when(F.size(arr) <= n, arr).otherwise(F.slice(arr, -n, n))


def first_occurrences(arr: Column) -> Column:
    return F.array_distinct(arr)


def frequencies(arr: Column) -> Column:
    """'channel(count)' per distinct channel, in first-seen order."""
    return F.transform(F.array_distinct(arr), lambda d: F.concat(
        d, F.lit("("), F.size(F.filter(arr, lambda x: x == d)).cast("string"), F.lit(")")))


def remove_channel(arr: Column, channel: str = DIRECT) -> Column:
    """Drop every ``channel`` unless nothing else is left."""
    rest = F.filter(arr, lambda x: x != F.lit(channel))
    return F.when(F.size(rest) == 0, arr).otherwise(rest)


def remove_trailing_channel(arr: Column, channel: str = DIRECT) -> Column:
    """Drop the trailing run of ``channel`` unless that empties the path."""
    last_other = F.array_max(F.transform(arr, lambda x, i: F.when(x != F.lit(channel), i + 1).otherwise(0)))
    return F.when(F.coalesce(last_other, F.lit(0)) == 0, arr).otherwise(F.slice(arr, 1, last_other))


def without_position(arr: Column, pos: Column) -> Column:
    """``arr`` with the element at 0-based ``pos`` removed."""
    return F.filter(arr, lambda x, i: i != pos)
