"""Keep or drop whole documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import materialize

SMALL = 1_000_000


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without an id stay."""
    ids = materialize(ids.select("doc_id").distinct(), "dropped")
    return docs.join(F.broadcast(ids) if ids.count() <= SMALL else ids, "doc_id", "left_anti").select(*docs.columns)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each repeated ``doc_id``; rows without an id stay."""
    again = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    again = materialize(again, "repeated")
    if again.isEmpty():
        return docs
    return drop_documents(docs, again).unionByName(docs.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
