"""What each filter removes, in every order in which the filters can run.

Documents are read as a stream of files, in a few large micro-batches.  What
the filters say about a text alone is found as it passes; whether it is a copy
depends on all other texts, so the stream's state keeps the least document id
of every text.  When a smaller id arrives later, the count made for the
earlier document is taken back and made again as a copy.  The report needs
only these counts, per source and set of failed filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from ridgeline.llm.hashing import text_bytes, word_hashes
from ridgeline.session import scratch_path
from ridgeline.sources.paths import size_of
from ridgeline.sources.tables import read_table, stream_table, table_path

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MICRO_BATCHES = 4
BYTES_PER_BUCKET = 32 << 20
MEASURES = ["n", "good", "toxic"]
COUNTS = "source string, failed int, n long, good long, toxic long"
_capital, _symbol, _first = np.zeros((3, 256), np.int64)
_capital[65:91] = 1
_symbol[list(b"#$%&*|")] = 1
_first[:] = 1
_first[0x80:0xC0] = 0  # the other bytes of a character
_same = np.arange(256, dtype=np.uint8)


def judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text``, the last column, by the bit sum ``failed`` of the filters A to D that it fails."""
    for batch in batches:
        for rows in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
            texts = rows.column("text")
            data, begins = text_bytes(texts)
            hashes, starts = word_hashes(texts, letters=_same)
            words = np.diff(starts)
            distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(starts[:-1], starts[1:])], np.int64)
            capitals, symbols, length = (np.add.reduceat(kind[data], begins[:-1]) for kind in (_capital, _symbol, _first))
            length -= 1  # the blank after each text
            fails = words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * length, symbols > 0
            failed = sum(fail.astype(np.int32) << i for i, fail in enumerate(fails))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(failed, pa.int32())], [*rows.schema.names[:-1], "failed"])


def gather_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count what is surely a copy, because a smaller id of this batch has the same text.

    Such counts carry no text, so that a text with very many copies adds one
    row for each batch to the state of its bucket.
    """
    for batch in batches:
        rows = batch.to_pandas()
        least = rows["doc_id"] == rows.groupby("text_key")["doc_id"].transform("min")
        copies = rows[~least].groupby(["source", "failed"], as_index=False)[MEASURES].sum()
        copies = copies.assign(failed=copies["failed"] | COPY, text_key=None, doc_id=0, bucket=np.resize(rows["bucket"], len(copies)))
        yield pa.RecordBatch.from_pandas(pd.concat([rows[least], copies]), schema=batch.schema, preserve_index=False)


def _pack(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def keep_least_ids(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts of new documents, and corrections of those that a smaller id turns into copies."""
    rows = pd.concat(list(frames)).drop(columns="bucket")
    counted, rows = rows[rows["text_key"].isna()], rows[rows["text_key"].notna()].assign(held=False)
    if state.exists:
        rows = pd.concat([pa.ipc.open_stream(state.get[0]).read_pandas().assign(held=True), rows])
    first = rows["doc_id"] == rows.groupby("text_key")["doc_id"].transform("min")
    retracted = rows[rows["held"] & ~first]
    copies = rows[~first]
    out = [counted, rows[first & ~rows["held"]], copies.assign(failed=copies["failed"] | COPY), retracted.assign(**-retracted[MEASURES])]
    state.update((_pack(rows[first].drop(columns="held")),))
    yield pd.concat(out).groupby(["source", "failed"], as_index=False)[MEASURES].sum()


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Documents of the stream ``docs`` per source and set of failed filters, once all its files are read.

    ``folder`` holds the stream's checkpoint and its counts; a run that broke
    off goes on there, with the same number of ``buckets``.  A micro-batch that is
    repeated writes its counts again in the same place.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.unhex(F.sha2(text, 256)).alias("text_key"),
                         text.alias("text")).mapInArrow(judge_texts, "doc_id long, source string, text_key binary, failed int")
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))])
    rows = judged.join(marks, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(buckets)).alias("bucket"), "text_key", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "source", "failed",
        F.lit(1).cast("long").alias("n"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("good", "toxic")])
    changes = (rows.mapInArrow(gather_copies, rows.schema).groupBy("bucket")
               .applyInPandasWithState(keep_least_ids, COUNTS, "texts binary", "append", "NoTimeout"))

    def write(batch: DataFrame, number: int) -> None:
        batch.groupBy("source", "failed").agg(*[F.sum(m).alias(m) for m in MEASURES]).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    query = changes.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts").groupBy("source", "failed").agg(*[F.sum(m).alias(m) for m in MEASURES])


def removal_report(counts: DataFrame) -> DataFrame:
    """For every order of the filters and each of its steps, what the step does to the documents of a source.

    ``shapley`` sums what a filter removes over all orders: of the filters
    that a document fails, each comes first in the same share of them.
    """
    failed = F.concat_ws("", *[F.when(F.col("failed").bitwiseAND(1 << i) > 0, letter) for i, letter in enumerate(FILTERS)])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (counts.select(F.col("source").alias("part"), failed.alias("failed"), *MEASURES, F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .selectExpr("*", "substr(filter_order, step, 1) own", "failed = translate(failed, substr(filter_order, 1, step - 1), '') arrives"))
    fails = F.instr("failed", F.col("own")) > 0

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    arrives = F.col("arrives")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(arrives & ~fails).alias("kept"), total(arrives & fails).alias("removed"), total(~arrives & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(arrives & fails, "good").alias("good_lost"),
        total(arrives & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.expr("120 div length(failed)")).otherwise(0)).cast("long").alias("shapley"))


def run_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The report over all documents under ``base``.

    NULL texts are empty, and documents without a source are a part of their
    own, named ''.  Documents without an id come after all others; rows that
    share text and id are no copies of each other.  A document is good or toxic
    if any of its labels says so.  An empty table gives an empty report.
    """
    files, size = size_of(spark, table_path(base, "documents"))
    docs = stream_table(spark, base, "documents", max(1, -(-files // MICRO_BATCHES)))
    return removal_report(count_failures(docs, read_table(spark, base, "labels"), scratch_path(spark, "filter-audit"), max(8, size // BYTES_PER_BUCKET)))
