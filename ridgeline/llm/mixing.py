"""Mix documents to target shares of tokens per domain.

A document can belong to several domains: a classifier trained on labelled
rows gives its chance of each.  Projected gradient steps then fit one
nonnegative rate per document, the number of times that training should see
it, so that the expected tokens of every domain meet their target.  Each step
is one aggregation over the domain chances of all documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ridgeline.llm.hashing import word_hashes
from ridgeline.llm.quality import text_statistics
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

WORDS = 1024
#: share of all tokens that each domain should have
TARGETS = {"en": 0.45, "fr": 0.2, "de": 0.15, "es": 0.15, "junk": 0.05}


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shares of hashed words and document statistics, and the number of words."""
    hashes, offsets = word_hashes(texts)
    buckets = (hashes % np.uint64(WORDS)).astype(np.int64) + np.repeat(np.arange(len(texts)), np.diff(offsets)) * WORDS
    counts = np.bincount(buckets, minlength=WORDS * len(texts)).reshape(-1, WORDS)
    tokens = np.diff(offsets)
    shares = np.sqrt(counts / np.maximum(tokens, 1)[:, None])
    return np.column_stack((shares, text_statistics(texts), np.ones(len(texts)))), tokens


class DomainModel:
    """Softmax regression from a text to its chance of each domain."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, domains: int, steps: int = 300):
        x = _features(texts)[0]
        self.weights = np.zeros((x.shape[1], domains))
        want = np.eye(domains)[labels]
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1 if len(x) else 1):
            slope = x.T @ (self._chances(x) - want) / len(x) + 1e-5 * self.weights
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            self.weights -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    def _chances(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def chances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x, tokens = _features(texts)
        return self._chances(x), tokens


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = 4000) -> DomainModel:
    """Train on at most ``sample`` rows of ``labelled(doc_id, domain)``, chosen by a hash of their id."""
    chosen = (labelled.filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "domain").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "domain").toArrow()
    return DomainModel(rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string()),
                       np.array([domains.index(d) for d in rows.column("domain").to_pylist()], int), len(domains))


def _rate(steps: list[np.ndarray]) -> Column:
    """Each step moves a rate against its document's part of the gradient and cuts it off at zero."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*[F.lit(float(v)) for v in step]) for step in steps])

    def move(rate: Column, step: Column) -> Column:
        along = F.aggregate(F.zip_with("chances", step, lambda p, u: p * u), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), rate - along)

    return F.aggregate(moves, rate, move)


def mixing_rates(docs: DataFrame, model: DomainModel, targets: dict[str, float], rounds: int = 12,
                 keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``domain, tokens, chances, rate`` for each row of ``docs``, whose column ``text`` is read.

    ``domain`` is the likeliest one.  Texts without words have no tokens and
    do not affect the fit.  A domain that no document belongs to cannot meet
    its target; the others still do.  The fit goes on until all targets are
    met; where ``rounds`` steps or more no longer bring it closer, a warning
    names what is missing.
    """
    shared, names = docs.sparkSession.sparkContext.broadcast(model), list(targets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                chances, tokens = shared.value.chances(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, keep), pa.array([names[i] for i in chances.argmax(1)]), pa.array(tokens),
                     pa.array(list(chances), pa.list_(pa.float64()))], [*keep, "domain", "tokens", "chances"])

    schema = docs.select(*keep).schema.add("domain", "string").add("tokens", "long").add("chances", ArrayType(DoubleType()))
    belongs = materialize(docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema), "domains")
    cells = belongs.select("chances", F.col("tokens").cast("double").alias("tokens"))
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    want = np.array(list(targets.values())) / sum(targets.values()) * total
    steps: list[np.ndarray] = []
    p = [F.col("chances")[i] for i in range(len(names))]
    gaps: list[float] = []
    while total:
        rated = cells.withColumn("rate", _rate(steps))
        free = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0.0)
        sums = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * a) for a in p], *[F.sum(free * a * b) for a in p for b in p]).first()
        off = np.array(sums[:len(p)]) - want
        gaps.append(np.abs(off).max())
        if gaps[-1] < 1e-6 * total:
            break
        if len(gaps) > rounds and gaps[-1] > 0.9 * min(gaps[:-3]):
            warnings.warn("target tokens missed by " + ", ".join(f"{name}: {gap:.0f}" for name, gap in zip(names, off)), stacklevel=2)
            break
        curve = np.array(sums[len(p):]).reshape(len(p), -1)
        steps.append(np.linalg.solve(curve + 1e-6 * total * np.eye(len(p)), off))
    return belongs.withColumn("rate", _rate(steps))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: its language, or junk where its quality is 0."""
    return (docs.select("doc_id", "lang").join(labels.select("doc_id", "quality"), "doc_id")
            .select("doc_id", F.when(F.col("quality") == 0, "junk").otherwise(F.col("lang")).alias("domain")))


def run_mixing(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    model = fit_domains(docs, labelled_domains(docs, read_table(spark, base, "labels")), list(TARGETS))
    return mixing_rates(docs.withColumn("doc_id", F.col("doc_id").cast("long")), model, TARGETS)
