"""How the vocabularies of a language's sources differ.

Tasks count terms with Arrow's own kernels: texts are lower-cased and split,
terms become dictionary codes, and a hash aggregate counts them per source.
Spark merges these partial counts into one row per term with its count in
every source that has it.  These rows are the shards over which tasks add up
the divergence of every pair of sources, all in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
ROWS_AT_ONCE = 2048
CELLS_AT_ONCE = 1 << 20
COUNTS = "lang string, source string, term string, n long, documents long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, for some rows of (lang, source, text) at a time."""
    for batch in batches:
        for rows in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
            words = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), BETWEEN_TERMS)
            terms = pc.list_flatten(words).dictionary_encode()
            row = pc.list_parent_indices(words)
            per_document = pa.table({"row": row, "term": terms.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
            counts = pa.table({
                "lang": lang.indices.take(per_document["row"]), "source": source.indices.take(per_document["row"]),
                "term": per_document["term"], "n": per_document["count_all"],
            }).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            found = pa.table([lang.dictionary.take(counts["lang"]), source.dictionary.take(counts["source"]),
                              terms.dictionary.take(counts["term"]), counts["n_sum"], counts["n_count"]],
                             ["lang", "source", "term", "n", "documents"])
            yield from found.filter(pc.not_equal(found["term"], "")).to_batches()


def term_shards(docs: DataFrame) -> DataFrame:
    """One row per kept term of a language: ``counts`` holds each source that has it with its occurrences."""
    partial = docs.select("lang", "source", "text").mapInArrow(count_terms, COUNTS)
    counts = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .filter(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total), by long division so that no product leaves 64 bits."""
    share, rest = np.zeros(np.broadcast_shapes(count.shape, total.shape), np.int64), count
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Language(NamedTuple):
    """A language's sources with the occurrences of kept terms in each, and how many terms it keeps."""

    sources: pa.Array
    occurrences: np.ndarray
    terms: int


def by_language(batches: Iterator[pa.RecordBatch], languages: dict[str, Language]) -> Iterator[tuple]:
    """Language name, its terms, and for each count of a source: position of term and source, and the count."""
    for batch in batches:
        for name in batch.column("lang").unique().to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), name))
            size = max(1, CELLS_AT_ONCE // len(languages[name].sources))
            for part in (rows.slice(at, size) for at in range(0, rows.num_rows, size)):
                counts = pc.list_flatten(part.column("counts"))
                source = pc.index_in(counts.field("source"), value_set=languages[name].sources)
                yield name, part.column("term"), pc.list_parent_indices(part.column("counts")).to_numpy(), source.to_numpy(), counts.field("n").to_numpy()


def pair_divergence(shards: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """Summed excess of each source over each other one, for languages that keep any term."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for name, terms, row, source, n in by_language(batches, languages):
            language = languages[name]
            width = len(language.sources)
            counts = np.zeros((len(terms), width), np.int64)
            counts[row, source] = n
            share = scaled_share(counts + 1, language.occurrences + language.terms)
            total = sums.setdefault(name, np.zeros((width, width), np.int64))
            for i in range(width):
                total[i] += excess(share[:, i:i + 1], share).sum(axis=0)
        for name, total in sums.items():
            sources = languages[name].sources
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(row)), pa.repeat(sources[i], len(row)), sources, pa.array(row)],
                                                 ["lang", "source", "item", "value"])

    return shards.mapInArrow(add_up, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def term_excess(shards: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """Terms whose share in a source exceeds their share in the language, with that excess."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, terms, row, source, n in by_language(batches, languages):
            language = languages[name]
            everywhere = np.zeros(len(terms), np.int64)
            np.add.at(everywhere, row, n)
            p = scaled_share(n + 1, language.occurrences[source] + language.terms)
            q = scaled_share(everywhere[row] + 1, language.occurrences.sum() + language.terms)
            more = np.flatnonzero(p > q)
            yield pa.RecordBatch.from_arrays([pa.repeat(name, len(more)), language.sources.take(pa.array(source[more])), terms.take(pa.array(row[more])),
                                              pa.array(excess(p[more], q[more]))], ["lang", "source", "item", "value"])

    return shards.mapInArrow(compare, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame) -> DataFrame:
    """Divergences between the sources of each language, and the terms that set a source apart.

    A language keeps the terms found in at least ``LEAST_DOCUMENTS`` of its
    documents.  Part ``pair`` has each other source of the language; part
    ``term`` the ``TOP_TERMS`` terms whose share in the source most exceeds
    their share in the language.

    NULL text, lang and source count as ''.  Every row is a document, also one
    that repeats another.  Ties are ranked by item.  A source without kept
    terms still has its pairs, the only source of a language has none, and an
    empty table gives an empty result.  Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = materialize(term_shards(docs), "term-shards")
    found = shards.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = materialize(docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0, ["n"])
                         .join(shards.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["terms"]), "source-sizes")
    # one row for each source, where the result has one for each pair of them
    sizes = groups.orderBy("lang", "source").toArrow().to_pandas()
    languages = {lang: Language(pa.array(rows["source"], pa.string()), rows["n"].to_numpy(np.int64), int(rows["terms"].iloc[0]))
                 for lang, rows in sizes.groupby("lang")}
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(pair_divergence(shards, languages), ["lang", "source", "item"], "left").fillna(0, ["value"]))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = term_excess(shards, languages).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_TERMS)
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank"))


def run_source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Divergence of all sources of the documents under ``base``."""
    return source_divergence(read_table(spark, base, "documents"))
