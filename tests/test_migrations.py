import datetime as dt
import random

from ridgeline.operators.links import final_ids
from ridgeline.plans.migrations import activity_of_merged_users


def plain_ends(links):
    target = {}
    for a, b in links:
        if a is not None and b is not None:
            target[a] = max(b, target.get(a, b))
    ends = {}
    for start in target:
        seen, at = [], start
        while at in target and at not in seen:
            seen.append(at)
            at = target[at]
        ends[start] = at if at not in target else min(seen[seen.index(at):])
    return ends


def ends(spark, links):
    return {r.id: r.final_id for r in final_ids(spark.createDataFrame(links, "id string, target string")).collect()}


def test_chains_forks_and_circles(spark):
    name = "n{:03d}".format
    chain = [(name(i), name(i + 1)) for i in range(37)]
    into_circle = [(name(100 + i), name(101 + i)) for i in range(30)] + [(name(130), name(141)), (name(141), name(145)), (name(145), name(130))]
    odd = [("a", "b"), ("a", "c"), ("self", "self"), (None, "a"), ("x", None), ("p", "q"), ("q", "p"), ("a", "c")]
    for links in (chain, into_circle, odd, chain + into_circle + odd, []):
        assert ends(spark, links) == plain_ends(links)


def test_random_links(spark):
    rng = random.Random(3)
    links = [(str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(90)]
    assert ends(spark, links) == plain_ends(links)


def test_activity_counts_events_once_per_final_user(spark):
    at = lambda h: dt.datetime(2026, 1, 1, h)
    events = spark.createDataFrame([("e1", "a", at(3)), ("e1", "b", at(2)), ("e2", "b", at(5)), ("e3", None, at(1)), ("e4", "z", at(4)), ("e4", "z", at(4))],
                                   "id string, user_id string, received_at timestamp")
    moves = spark.createDataFrame([("a", "b"), ("never seen", "b")], "id string, target string")
    got = {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in activity_of_merged_users(events, moves).collect()}
    assert got == {("b", ("a", "never seen"), 2, at(2), at(5)), ("z", (), 1, at(4), at(4))}
