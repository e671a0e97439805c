import datetime as dt
import random

from ridgeline.operators.ordered import neighbours, next_value


def test_next_value_crosses_chunks_and_skips_equal_times(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 1, 1)
    rows = [(rng.choice("aab"), start + dt.timedelta(minutes=rng.choice([rng.randrange(90), 60 * rng.randrange(3000)])), rng.choice([None, None, rng.randrange(99)]))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = sorted(map(tuple, next_value(df, ["k"], "ts", "v", "next").select("k", "ts", "v", "next").collect()), key=str)
    want = []
    for k, ts, v in rows:
        later = [(t, -w) for key, t, w in rows if key == k and t > ts and w is not None]
        want.append((k, ts, v, -min(later)[1] if later else None))
    assert got == sorted(want, key=str)


def test_neighbours_cross_blocks_and_move_rows_once(spark):
    df = spark.range(1, 24).selectExpr("if(id <= 17, 'a', 'b') as k", "if(id <= 17, id, id - 17) as n", "id * 10 as v").repartition(3)
    found = neighbours(df, ["k"], "n", {-1: {"v": "one"}, -2: {"v": "two"}, 3: {"v": "ahead"}}, block_rows=4)
    values = {(r.k, r.n): r.v for r in df.collect()}
    got = {(r.k, r.n): (r.one, r.two, r.ahead) for r in found.collect()}
    assert found.count() == 23
    assert got == {(k, n): tuple(values.get((k, n + o)) for o in (-1, -2, 3)) for k, n in values}
