"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that also starts elsewhere goes,
in the same text or another.  Repeats are found with suffix arrays, and the
work is divided by content so that equal strings always meet in one task:

1. each ``length``-byte window names its anchor, the ``GRAM``-byte substring
   with the least hash; equal windows name equal anchors at equal distances;
2. anchors that occur once cannot belong to a repeated window and are dropped;
3. the text around every other anchor, just wide enough for the windows that
   name it, goes to the anchor's task; equal slices are repeats as they are,
   and the different slices of an anchor go through a suffix array, where
   neighbours with a long enough common prefix are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix
from ridgeline.llm.suffix_array import repeated_positions
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

GRAM = 128
PIECE = 1 << 18
BLOCK = 1 << 20


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    out = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:
        out = out[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + out[width:]
        out ^= out >> np.uint64(29)
        width *= 2
    return mix(out)


def _first_least(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` hashes, the position of its first least one."""
    least = hashes
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(hashes) - span + 1], least[span - width:])
    # a least value stays the first one of its runs until it leaves them or a smaller one enters
    runs = np.arange(len(least))
    change = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    where = np.empty(len(least), np.int64)
    ends = np.append(change[1:], len(least))
    for a, b in zip(change.tolist(), ends.tolist()):
        hits = a + np.flatnonzero(hashes[a:b + span - 1] == least[a])
        where[a:b] = hits[0] if len(hits) == 1 else hits[np.searchsorted(hits, runs[a:b])]
    return where


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last window of each anchor of one text."""
    found = []
    for at in range(0, len(data) - length + 1, PIECE):
        hashes = _gram_hashes(data[at:at + PIECE + length - 1])
        where = _first_least(hashes, length - GRAM + 1)
        first = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
        last = np.append(first[1:], len(where)) - 1
        found.append((hashes[where[first]].view(np.int64), first + at, last + at))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        yield doc, np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def _anchor_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, *anchors(data, length)) for doc, data in _texts(batch) if len(data) >= length]
            if found:
                docs = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                hashes, first, last = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (docs, hashes, first, last)],
                                                 ["doc_id", "anchor", "first", "last"])
    return run


def _cut_slices(length: int):
    """Cut the text around each shared anchor; a slice repeated inside its text is sent once, with its count."""
    schema = pa.schema([("anchor", pa.int64()), ("print", pa.int64()), ("slice", pa.binary()), ("doc_id", pa.int64()),
                        ("first", pa.int64()), ("alone", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in schema]
            size = 0
            for (doc, data), spots in zip(_texts(batch), batch.column("spots").to_pylist()):
                raw, times = data.tobytes(), {}
                for spot in spots:
                    part = raw[spot["first"]:spot["last"] + length]
                    times.setdefault((spot["anchor"], part), []).append(spot["first"])
                for (anchor, part), firsts in times.items():
                    label = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)
                    for first in firsts if len(firsts) > 1 else firsts[:1]:
                        for column, value in zip(rows, (anchor, label, part if first == firsts[0] else None, doc, first, len(firsts) == 1)):
                            column.append(value)
                    size += len(part)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)
                    rows, size = [[] for _ in schema], 0
            if rows[0]:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)
    return run


def _repeats(length: int):
    """Read slices by anchor and content and return the repeated spans of each text."""
    def spans(docs: list, starts: list, ends: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                          ["doc_id", "start", "end"])

    def search(slices: list[tuple[bytes, list]]) -> pa.RecordBatch:
        docs, starts, ends = [], [], []
        # UTF-8 has no byte 255: one more than it is the separator
        marks = repeated_positions(np.frombuffer(b"\xff".join(s for s, _ in slices), np.uint8) + np.uint8(1), length)
        edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
        begins = np.cumsum([0] + [len(s) + 1 for s, _ in slices])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            at = int(np.searchsorted(begins, a, side="right")) - 1
            doc, first = slices[at][1]
            docs.append(doc)
            starts.append(first + a - int(begins[at]))
            ends.append(first + b - int(begins[at]) - 1 + length)
        return spans(docs, starts, ends)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[bytes, list]] = []  # different slices of the current and earlier anchors
        own, single, size, anchor, held = 0, False, 0, None, None

        def settle() -> None:
            nonlocal own, single, size
            if held is not None:
                waiting.append((held[1], held[2]))
                own, single, size = own + 1, single or not held[3], size + len(held[1])

        for batch in batches:
            docs, starts, ends = [], [], []
            for key, label, part, doc, first, alone in zip(*(batch.column(c).to_pylist() for c in ("anchor", "print", "slice", "doc_id", "first", "alone"))):
                if held is None or held[0] != (key, label):
                    settle()
                    held = None
                    if key != anchor:
                        if own == 1 or not single:  # nothing to compare with, or all known to repeat
                            size -= sum(len(s) for s, _ in waiting[len(waiting) - own:])
                            del waiting[len(waiting) - own:]
                        if size > BLOCK:
                            yield search(waiting)
                            waiting, size = [], 0
                        anchor, own, single = key, 0, False
                    held = [(key, label), part, [doc, first], False]
                    if alone:
                        continue
                if not held[3] and [doc, first] != held[2]:
                    docs.append(held[2][0])
                    starts.append(held[2][1])
                    ends.append(held[2][1] + len(held[1]))
                held[3] = True
                docs.append(doc)
                starts.append(first)
                ends.append(first + len(held[1]))
            if docs:
                yield spans(docs, starts, ends)
        settle()
        if len(waiting) > 1:
            yield search(waiting)

    return run


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated spans out of each text."""
    for batch in batches:
        rows = []
        for (doc, data), spans in zip(_texts(batch), batch.column("spans").to_pylist()):
            gone = np.zeros(len(data) + 1, np.int64)
            for span in spans or []:
                gone[span["start"]] += 1
                gone[span["end"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            rows.append((doc, len(data), int(gone.sum()), int(np.diff(gone, prepend=False).sum() + 1) // 2 if gone.any() else 0,
                         data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if rows
            else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs(doc_id, text)`` without repeated strings of ``length`` bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the
    remaining UTF-8 bytes joined together, and spans are maximal removed runs.
    Texts are judged as they came, so all copies of a string go.  NULL texts
    are empty, texts shorter than ``length`` never change, and rows without an
    id are left out.  Ids are expected to be unique.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(docs.mapInArrow(_anchor_batches(length), "doc_id long, anchor long, first long, last long"), "anchors")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    spots = found.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("spots"))
    slices = docs.join(spots, "doc_id").select("doc_id", "text", "spots").mapInArrow(
        _cut_slices(length), "anchor long, print long, slice binary, doc_id long, first long, alone boolean")
    spans = (slices.repartition("anchor").sortWithinPartitions("anchor", "print", F.col("slice").isNull(), "alone")
             .mapInArrow(_repeats(length), "doc_id long, start long, end long"))
    by_doc = materialize(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeats")
    return (docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_keep_rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def run_remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
