"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its distinct five-word shingles, each hashed once to
64 bits.  Documents with equal sets form one class and are represented by
their smallest id.  Among the representatives

1. neighbouring values of the bottom of each sketch key inverted lists; a
   pair at the threshold misses all common lists with a chance of about 2e-6;
2. inside a list, the sketch of the union estimates each pair's similarity
   and drops pairs far below the threshold;
3. the remaining pairs are confirmed on the full shingle sets.

A long list never emits all its pairs: the first pass links each member to the
most similar of the few that share most with the whole list, which joins a
family of copies through its common original.  A second pass then looks at
every pair whose ends are still in different components.  It reads wider
sketches, which hold the whole shingle set of most documents, so it confirms
their links at once and emits only those that join components.

Steps 1 and 2 rest on chance: a pair just at the threshold can miss all common
lists (about 2e-6) or be estimated more than four standard errors too low
(about 3e-5).  Links that step 3 confirms are exact but for 64-bit collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.hashing import mix, shingle_sets
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

SKETCH = 128
WIDE = 512
KEYED = 16
BLOCK = 1024
SMALL = 64
PIVOTS = 4
WIDTH = 2048
BROADCAST_IDS = 1_000_000
PAD = np.uint64(0xFFFFFFFFFFFFFFFF)


def _list_keys(low: np.ndarray) -> np.ndarray:
    """One key for each two neighbouring values at the bottom of a sketch."""
    low = low[..., :KEYED]
    return mix(low[..., :-1] * np.uint64(3) + low[..., 1:]).view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sizes, prints, sketches, keys = [], [], [], []
            for hashes in shingle_sets(part.column("text")):
                low = hashes[:SKETCH]
                sizes.append(len(hashes))
                prints.append(hashes.sum(dtype=np.uint64).tobytes() + mix(hashes + np.uint64(1)).sum(dtype=np.uint64).tobytes())
                sketches.append(low.tobytes())
                keys.append(_list_keys(low))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "fingerprint", "sketch", "keys"])


def _wide_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            found = [(len(hashes), hashes[:WIDE].tobytes()) for hashes in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([low for _, low in found], pa.binary())],
                ["doc_id", "n_shingles", "sketch"])


def _linked(sets: np.ndarray, sizes: np.ndarray, one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of whole shingle sets reach the threshold."""
    out = [np.empty(0, bool)]
    for at in range(0, len(one), 1024):
        a, b = one[at:at + 1024], two[at:at + 1024]
        both = np.sort(np.concatenate((sets[a], sets[b]), axis=1), axis=1)
        shared = np.sum((both[:, 1:] == both[:, :-1]) & (both[:, 1:] != PAD), axis=1)
        out.append(100 * shared >= percent * (sizes[a] + sizes[b] - shared))
    return np.concatenate(out)


def _joining(one: np.ndarray, two: np.ndarray, sure: np.ndarray) -> np.ndarray:
    """Marks the sure links that join labels, and the unsure pairs whose labels these do not join."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    marks = np.zeros(len(one), bool)
    for i in [*np.flatnonzero(sure).tolist(), *np.flatnonzero(~sure).tolist()]:
        a, b = root(int(one[i])), root(int(two[i]))
        marks[i] = a != b
        if sure[i]:
            parent[a] = b
    return marks


def _estimate(sketches: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Similarity of sketch pairs: the shared part of the bottom of each union."""
    out = [np.empty(0)]
    for at in range(0, len(one), 2048):
        union = np.sort(np.concatenate((sketches[one[at:at + 2048]], sketches[two[at:at + 2048]]), axis=1), axis=1)
        real = union != PAD
        twice = np.zeros(union.shape, bool)
        np.equal(union[:, 1:], union[:, :-1], out=twice[:, 1:])
        rank = np.cumsum(real & ~twice, axis=1)
        size = np.minimum(rank[:, -1], SKETCH)
        out.append(np.sum(twice & real & (rank <= size[:, None]), axis=1) / np.maximum(size, 1))
    return np.concatenate(out)


def _pair_finder(percent: int, first: bool):
    """Task that reads inverted lists, sorted by list and cell, and proposes similar pairs."""
    share = percent / 100
    least = share - 4 * (share * (1 - share) / SKETCH) ** 0.5

    def first_common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The smallest list key that both sketches have: where the pair is looked at."""
        out = [np.empty(0, np.int64)]
        for at in range(0, len(one), 2048):
            x, y = _list_keys(one[at:at + 2048]), _list_keys(two[at:at + 2048])
            real = one[at:at + 2048, 1:] != PAD
            out.append(np.where((x[:, :, None] == y[:, None, :]).any(2) & real, x, np.iinfo(np.int64).max).min(1))
        return np.concatenate(out)

    def propose(key: int, ids: np.ndarray, sides: np.ndarray, labels: np.ndarray, sizes: np.ndarray,
                blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(ids)
        wide = np.full((n, SKETCH if first else WIDE), PAD, np.uint64)
        for i, blob in enumerate(blobs):
            wide[i, :len(blob) // 8] = np.frombuffer(blob, np.uint64)
        sketches = wide[:, :SKETCH]
        filled = sketches != PAD
        lengths = filled.sum(1)
        hashed = np.zeros((n, WIDTH), np.float32)
        np.add.at(hashed, (np.nonzero(filled)[0], (sketches[filled] % np.uint64(WIDTH)).astype(np.int64)), 1)
        long = first and n > SMALL
        if long:  # the members that share most with the whole list
            rows = np.argsort(-(hashed @ hashed.sum(0)) / lengths, kind="stable")[:PIVOTS]
        else:  # every row outside the list's largest component
            names, of, counts = np.unique(labels, return_inverse=True, return_counts=True)
            rows = np.flatnonzero(of != np.argmax(counts))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(rows), 256):
            some = rows[at:at + 256]
            shared = hashed[some] @ hashed.T
            near = shared >= least * np.maximum(lengths[some][:, None], lengths)
            near &= np.minimum(sizes[some][:, None], sizes) * 100 >= percent * np.maximum(sizes[some][:, None], sizes)
            near &= labels[some][:, None] != labels
            near &= (sides[some][:, None] != sides) | (sides[some][:, None] == 0)
            if long:  # each member needs one link only
                near &= np.arange(len(some))[:, None] == np.argmax(np.where(near, shared, -1), axis=0)
            i, j = np.nonzero(near)
            if not first:
                here = first_common(sketches[some[i], :KEYED], sketches[j, :KEYED]) == key
                i, j = i[here], j[here]
            left.append(some[i])
            right.append(j)
        i, j = np.concatenate(left), np.concatenate(right)
        i, j = np.unique(np.stack([np.minimum(i, j), np.maximum(i, j)]), axis=1)
        keep = _estimate(sketches, i, j) >= least
        i, j = i[keep], j[keep]
        sure = np.zeros(len(i), bool)
        if not first:
            sure = np.maximum(sizes[i], sizes[j]) <= WIDE
            keep = ~sure
            keep[sure] = _linked(wide, sizes, i[sure], j[sure], percent)
            i, j, sure = i[keep], j[keep], sure[keep]
            keep = _joining(labels[i], labels[j], sure)
            i, j, sure = i[keep], j[keep], sure[keep]
        return np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j]), sure

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def lists(table: pa.Table) -> pa.RecordBatch:
            groups = np.stack([table.column(c).to_numpy() for c in ("key", "cell")])
            cuts = np.flatnonzero(np.any(np.diff(groups), axis=0)) + 1
            ids, sides, labels, sizes = (table.column(c).to_numpy() for c in ("doc_id", "side", "label", "n_shingles"))
            blobs = table.column("sketch").to_pylist()
            found = [propose(groups[0][a], ids[a:b], sides[a:b], labels[a:b], sizes[a:b], blobs[a:b])
                     for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]) if b - a > 1]
            columns = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else ([], [], [])))
            a, b, sure = np.unique(np.stack(list(columns)), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sure.astype(bool))], ["a", "b", "sure"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[-1].as_py() for c in ("key", "cell")]
            same = np.all([batch.column(c).to_numpy() == v for c, v in zip(("key", "cell"), last)], axis=0)
            cut = int(np.argmax(same))
            if cut or held and [held[0].column(c)[-1].as_py() for c in ("key", "cell")] != last:
                yield lists(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield lists(pa.Table.from_batches(held))

    return run


def _candidates(lists: DataFrame, sketches: DataFrame, percent: int, first: bool) -> DataFrame:
    """Similar pairs within the inverted lists ``(key, size, doc_id, label)``; ``sure`` ones are confirmed links.

    A list longer than a block is dealt into cells of two blocks each, so no
    task ever holds more than two blocks of a list.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        (F.least(block, other) * blocks + F.greatest(block, other)).cast("long").alias("cell"),
        F.when(other == block, 0).when(block < other, 1).otherwise(2).cast("long").alias("side")))
    dealt = (lists.join(sketches, "doc_id")
             .select("key", F.explode(cells).alias("c"), "doc_id", "label", "n_shingles", "sketch")
             .select("key", "c.cell", "c.side", "doc_id", "label", "n_shingles", "sketch"))
    return (dealt.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(_pair_finder(percent, first), "a long, b long, sure boolean").distinct())


def _rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``; while these are few, no text is shuffled to find them."""
    ids = materialize(ids.select("doc_id").distinct(), "ids")
    return docs.select("doc_id", "text").join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())],
                    ["doc_id", "hashes"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = materialize(_rows_of(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
                       .mapInArrow(full_sets, "doc_id long, hashes binary"), "shingle-sets")
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of near-identical documents for each row of ``docs(doc_id, text)``.

    Two documents are linked when 100 * shared >= ``percent`` * union over
    their shingle sets.  Returns ``doc_id, n_shingles, component_id, kept``:
    the component is the smallest id reachable over links, and only that
    document is kept.  NULL, empty and blank texts have an empty set and stay
    alone.  Rows that repeat an id count as one document; rows without an id
    cannot be referred to and are left out.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(docs.mapInArrow(_sketch_batches, "doc_id long, n_shingles long, fingerprint binary, sketch binary, keys array<long>"), "sketches")
    filled = sketches.filter("n_shingles > 0")
    classes = materialize(filled.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")), "classes")

    keyed = (filled.select("doc_id", "fingerprint", F.explode(F.array_distinct("keys")).alias("key"))
             .join(classes, "fingerprint").filter("doc_id = class_id").select("key", "doc_id").distinct())
    keyed = materialize(keyed, "keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    lists = materialize(keyed.join(shared, "key"), "lists")
    vectors = filled.select("doc_id", "n_shingles", "sketch")

    first = materialize(_candidates(lists.withColumn("label", F.col("doc_id")), vectors, percent, True), "pairs")
    links = materialize(_confirmed(first, docs, percent), "links")
    found = connected_components(links)
    labelled = lists.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "size", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    open_lists = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    still_open = materialize(labelled.join(open_lists.select("key"), "key"), "lists")
    wider = materialize(_rows_of(docs, still_open)
                        .mapInArrow(_wide_sketches, "doc_id long, n_shingles long, sketch binary"), "sketches")
    second = materialize(_candidates(still_open, wider, percent, False).join(first, ["a", "b"], "left_anti"), "pairs")
    if not second.isEmpty():
        links = links.union(second.filter("sure").select("a", "b")).union(_confirmed(second.filter("not sure"), docs, percent))
        found = connected_components(links)

    return (sketches.select("doc_id", "n_shingles", "fingerprint")
            .join(classes, "fingerprint", "left")
            .join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"),
                                   F.min(F.coalesce("component", "class_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(read_table(spark, base, "documents"))
