import os

import pytest
from pyspark.errors import AnalysisException

from ridgeline.sources.copies import compare_files, copy_result
from ridgeline.sources.manifests import scan_manifest


def test_only_named_files_are_read(spark, tmp_path):
    folder = str(tmp_path / "table")
    spark.range(100).repartition(4).write.parquet(folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    manifest = tmp_path / "current"
    manifest.write_text("\n".join([names[1], names[3], names[1], ""]))
    (tmp_path / "table" / "stray.parquet").write_bytes(b"no Parquet")
    table = scan_manifest(spark, folder, str(manifest))
    assert {os.path.basename(f) for f in table.inputFiles()} == {names[1], names[3]}
    assert table.count() == sum(spark.read.parquet(f"{folder}/{names[i]}").count() for i in (1, 3))
    manifest.write_text("\n".join([names[0], "gone.parquet"]))
    with pytest.raises(AnalysisException):
        scan_manifest(spark, folder, str(manifest))
    os.rename(f"{folder}/{names[0]}", f"{folder}/_{names[0]}")
    manifest.write_text(f"{names[2]}\n_{names[0]}")
    with pytest.raises(FileNotFoundError):
        scan_manifest(spark, folder, str(manifest))
    manifest.write_text("")
    assert scan_manifest(spark, folder, str(manifest), table.schema).count() == 0


def test_every_difference_between_copies_is_found(spark, tmp_path):
    pairs = {"same": (b"abc", b"abc"), "deep/er": (b"x", b"x"), "cut off": (b"abc", b""), "changed": (b"abc", b"abd"), "longer": (b"abc", b"abcd"), "gone": (b"a", None), "new": (None, b"a")}
    for name, contents in pairs.items():
        for side, content in zip(("a", "b"), contents):
            if content is not None:
                path = tmp_path / side / name
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(content)
    report = compare_files(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert {r.name: (r.status, r.source_bytes, r.target_bytes) for r in report.collect()} == {
        "same": ("match", 3, 3), "deep/er": ("match", 1, 1), "cut off": ("missing_in_target", 3, None), "changed": ("mismatched", 3, 3), "longer": ("mismatched", 3, 4),
        "gone": ("missing_in_target", 1, None), "new": ("missing_in_source", None, 1)}
    assert copy_result(report) == "FAIL" and copy_result(report.filter("status = 'match'")) == "PASS"
