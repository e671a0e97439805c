"""Find benchmark items inside documents, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units after numbers become
typed placeholders, other words are lower-cased.  A capitalised word that
begins a sentence is tried both as a name and as another word.  Windows of template words of documents and benchmark items meet
in a hash join.  Where enough windows of an item are in a document, the two
texts are laid on each other: the document holds the item when the values
behind the placeholders correspond one to one within a copy, so a question
asked again with other numbers counts and a chance mix of phrases does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix, text_bytes, word_hashes
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

WINDOW = 5
FILTER_BITS = 1 << 22
#: units of measurement and money that follow a number
UNITS = ("mm cm m km in ft yd mi g kg mg t lb lbs oz l ml s sec ms min h hr hrs day days week weeks month months year years hour hours "
         "minute minutes second seconds meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch "
         "inches gram grams kilogram kilograms pound pounds liter liters litre litres percent degrees dollars dollar euros euro cents "
         "kmh mph kw kwh w v a hz khz mhz gb mb kb usd eur gbp").split()

#: stands for a mark inside a number
_MARK = 31
_breaks = np.ones(256, bool)
_breaks[[_MARK, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: whether each character of at most two UTF-8 bytes is a capital
_capitals = np.array([chr(c).isupper() for c in range(0x800)])
_number, _name, _unit = mix(np.array([1, 2, 3], np.uint64))


def _whole_numbers(texts: pa.Array) -> pa.Array:
    """The texts with a point or comma between two digits made part of the number, as in 1,950 or 2.5."""
    data, begins = text_bytes(texts)
    digit = (data >= 48) & (data <= 57)
    inside = np.zeros(len(data), bool)
    inside[1:-1] = ((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(begins), pa.py_buffer(np.where(inside, np.uint8(_MARK), data))])


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, the value behind each placeholder (0 elsewhere) and each text's first word.

    A capitalised word that begins a sentence may be a name or not, so words
    and values come twice: first as if it were none, then as if it were one.
    """
    texts = _whole_numbers(texts)
    words, offsets = word_hashes(texts, _breaks)
    data, begins = text_bytes(texts)
    gap = _breaks[data]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    first = data[starts]
    stops = np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8)))
    sentence = np.ones(len(words), bool)
    sentence[1:] = stops[starts[1:]] != stops[starts[:-1]]
    sentence[offsets[:-1][offsets[:-1] < len(words)]] = True
    number = (first >= 48) & (first <= 57)
    units = np.sort(word_hashes(pa.array([" ".join(UNITS)]), _breaks)[0])
    unit = np.zeros(len(words), bool)
    unit[1:] = number[:-1] & ~sentence[1:]
    unit &= units[np.minimum(np.searchsorted(units, words), len(units) - 1)] == words
    code = np.where((first >= 0xC2) & (first < 0xE0), (first.astype(int) & 31) << 6 | data[starts + 1] & 63, np.where(first < 128, first, 0))
    capital = _capitals[code]
    out = []
    for name in (capital & ~sentence, capital):
        out += [np.where(number, _number, np.where(name & ~unit, _name, np.where(unit, _unit, words))),
                np.where(number | name | unit, words, np.uint64(0))]
    return *out, offsets


def _windows(words: np.ndarray) -> np.ndarray:
    """Hash of the window that begins at each word, also where it runs into the next text."""
    n = max(len(words) - WINDOW + 1, 0)
    return mix(sum(words[i:n + i] * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64)) for i in range(WINDOW)))


def _window_batches(key: str, keep: np.ndarray | None):
    """Rows for both readings of the template windows of each text; ``keep`` marks the hash remainders worth sending.

    ``window`` is the reading without names at the start of sentences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                words, _, named, _, offsets = templates(part.column("text"))
                windows, others = _windows(words), _windows(named)
                text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                whole = text[:len(windows)] == text[WINDOW - 1:]
                for hashes, good in ((windows, whole), (others, whole & (others != windows))):
                    if keep is not None:
                        good = good & keep[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(key).take(pa.array(text[:len(windows)][good])), pa.array(windows[good].view(np.int64)),
                         pa.array(hashes[good].view(np.int64))], [key, "window", "hash"])
    return run


class _Template:
    """Words, values and windows of one text in both readings, and where each window occurs."""

    def __init__(self, words: np.ndarray, slots: np.ndarray, named: np.ndarray, named_slots: np.ndarray):
        self.words, self.slots, self.named_slots = words.tolist(), slots.tolist(), named_slots.tolist()
        self.windows, self.named = _windows(words), _windows(named)
        self.orders = [np.argsort(w, kind="stable") for w in (self.windows, self.named)]
        self.sorted = [w[order] for w, order in zip((self.windows, self.named), self.orders)]

    def places(self, item: _Template, i: int) -> np.ndarray:
        """Where the item's window ``i`` occurs in either reading."""
        return np.union1d(*[order[np.searchsorted(w, window):np.searchsorted(w, window, "right")]
                            for w, order, window in zip(self.sorted, self.orders, (item.windows[i], item.named[i]))])


def _pairs(item: _Template, doc: _Template, i: int, at: int) -> list[tuple[int, int]]:
    """Values that meet when the item's window ``i`` lies on the document's window ``at``."""
    pairs = [(item.slots[a], doc.slots[b]) if item.words[a] == doc.words[b] else (item.named_slots[a], doc.named_slots[b])
             for a, b in zip(range(i, i + WINDOW), range(at, at + WINDOW))]
    return [(a, b) for a, b in pairs if a]


def _best_copy(item: _Template, doc: _Template) -> tuple[bool, float]:
    """Whether the best copy of the item has its values too, and the share of the item's distinct windows in it.

    Every place where a window of the item occurs proposes where the copy
    begins.  Windows exactly in line with that beginning must agree on the
    values; the others, moved by inserted, missing or reordered words or with a
    possible name at the start of a sentence, count at their nearest occurrence
    where their values fit.
    """
    places = {i: at for i in range(len(item.windows)) if len(at := doc.places(item, i))}
    size = len(np.unique(item.windows))
    if not places:
        return False, 0.0
    most = len({item.windows[i] for i in places}) / size
    begins, votes = np.unique(np.concatenate([at - i for i, at in places.items()]), return_counts=True)
    best = (False, 0.0)
    for begin in begins[np.argsort(-votes, kind="stable")].tolist():
        near = []
        for i, at in places.items():
            k = int(np.searchsorted(at, begin + i))
            near.append(min((abs(int(p) - begin - i), bool(item.windows[i] != doc.windows[p]), i, int(p)) for p in at[max(k - 1, 0):k + 1]))
        there: dict[int, int] = {}
        back: dict[int, int] = {}
        found = set()
        for off, guessed, i, at in sorted(near):
            pairs = _pairs(item, doc, i, at)
            new, old = dict(pairs), {b: a for a, b in pairs}
            if all(there.get(a, new[a]) == b and back.get(b, old[b]) == a for a, b in pairs):
                there |= new
                back |= old
                found.add(item.windows[i])
            elif not off and not guessed:
                break
        else:
            best = max(best, (all(a == b for a, b in there.items()), len(found) / size))
            if best == (True, most):
                break
    return best


def _check_batches(share: float):
    """Rows for the items that documents hold, out of the candidates in their column ``items``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                items = part.column("items").flatten()
                (doc,), candidates = _split(part.column("text")), _split(items.field("text"))
                copies = [_best_copy(item, doc) for item in candidates]
                held = [i for i, (_, found) in enumerate(copies) if found >= share]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("doc_id").to_pylist() * len(held), pa.int64()), items.field("item_id").take(pa.array(held, pa.int64())),
                     pa.array([copies[i][1] for i in held], pa.float64()), pa.array([copies[i][0] for i in held], pa.bool_())],
                    ["doc_id", "item_id", "share", "verbatim"])
    return run


def _split(texts: pa.Array) -> list[_Template]:
    *words, offsets = templates(texts)
    return [_Template(*(w[a:b] for w in words)) for a, b in zip(offsets[:-1], offsets[1:])]


def find_contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` where the document holds the item.

    Returns ``doc_id, item_id, share, verbatim``: the share of the item's
    distinct windows found in its best copy, at least ``share``, and whether
    all values agree too.  NULL and empty texts and items under five words
    match nothing; rows without an id are left out.
    """
    texts = (benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
             .withColumn("item", F.xxhash64("item_id", "text")))
    items = texts.select("item", "text").mapInArrow(_window_batches("item", None), "item long, window long, hash long").distinct()
    # a filter of fixed size: it may let other windows pass, which the join then drops
    bits = items.select(F.pmod(F.conv(F.hex("hash"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("int").alias("b")).distinct().toArrow()
    keep = np.zeros(FILTER_BITS, bool)
    keep[bits.column("b").to_numpy()] = True
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInArrow(_window_batches("doc_id", keep), "doc_id long, window long, hash long").drop("window")
    sizes = items.groupBy("item").agg(F.countDistinct("window").alias("size"))
    # values are compared only where enough windows meet at all
    near = (found.join(items, "hash").select("doc_id", "item", "window").distinct().groupBy("doc_id", "item").agg(F.count(F.lit(1)).alias("n"))
            .join(sizes, "item").filter(F.col("n") / F.col("size") >= share))
    candidates = materialize(near.join(texts, "item").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "text")).alias("items")), "candidates")
    return (docs.join(candidates, "doc_id").select("doc_id", "text", "items")
            .mapInArrow(_check_batches(share), "doc_id long, item_id long, share double, verbatim boolean")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("verbatim", "share")).alias("best"))
            .select("doc_id", "item_id", "best.share", "best.verbatim"))


def run_contamination(spark: SparkSession, base: str) -> DataFrame:
    return find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
