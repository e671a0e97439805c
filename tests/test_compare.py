from ridgeline.operators.compare import table_diff


def test_diff_is_null_safe_and_symmetric(spark):
    old = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, v string")
    new = spark.createDataFrame([(1, None), (2, "A"), (4, "b")], "id int, v string")
    rows = {tuple(r) for r in table_diff(old, new, ["id", "v"]).collect()}
    assert rows == {("before", 2, "a"), ("after", 2, "A"), ("before", 3, "b"), ("after", 4, "b")}
    names = {"before": "after", "after": "before"}
    assert {(names[v], *r) for v, *r in table_diff(new, old, ["id", "v"]).collect()} == rows
