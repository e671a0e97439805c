"""Stages of the corpus pipeline on small documents made up for the tests."""

from corpus_pipeline import remove_near_duplicates, weigh_sources


def test_copies_that_share_four_fifths_are_near_duplicates(spark):
    base = [f"w{i}" for i in range(204)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:167])), (3, " ".join(base[50:])), (None, "no id")]
    kept = remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id for r in kept} == {1, 3, None}


def test_rows_without_an_id_keep_a_rate(spark, tmp_path):
    texts = [("le la les un " if i % 4 == 0 else "the of and to ") * (1 + i % 7) for i in range(80)]
    rows = [(i if known else None, text, "fr" if i % 4 == 0 else "en") for known in (True, False) for i, text in enumerate(texts)]
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = weigh_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), str(tmp_path)).collect()
    known, unknown = (sorted((r.text, r.domain, r.rate) for r in got if (r.doc_id is None) == none) for none in (False, True))
    assert known and known == unknown
