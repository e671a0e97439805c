from ridgeline.sources.versioned import publish_version, read_current


def test_an_unfinished_version_is_passed_over(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_current(spark, table) is None
    publish_version(spark.range(3), table)
    (tmp_path / "table" / "v000002").mkdir()
    assert read_current(spark, table).count() == 3
    publish_version(spark.range(5), table)
    assert read_current(spark, table).count() == 5
