"""Text quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
of a text.  Every partition adds up its own normal equations, Spark sums them,
and one small system gives the ridge weights.  Isotonic regression then turns
ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import text_bytes, word_hashes
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

FEATURES = 128
BINS = 1000
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "line": (10,), "blank": (32, 9, 13),
            "stop": b".,;:?'\"()-", "mark": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "other": range(128, 256)}
_class_of = np.zeros(256, np.int64)
for _number, _bytes in enumerate(_CLASSES.values(), 1):
    _class_of[list(_bytes)] = _number
STATISTICS = len(_CLASSES) + 5


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, shares of character classes, word length and repetition."""
    data, begins = text_bytes(texts)
    words, offsets = word_hashes(texts)
    out = np.zeros((len(texts), STATISTICS))
    for i in range(len(texts)):
        own = data[begins[i]:begins[i + 1] - 1]
        if not len(own):
            continue
        out[i, :len(_CLASSES)] = np.bincount(_class_of[own], minlength=len(_CLASSES) + 1)[1:] / len(own)
        seen = np.sort(words[offsets[i]:offsets[i + 1]])
        n = max(len(seen), 1)
        pairs = np.sort(words[offsets[i]:offsets[i + 1] - 1] * np.uint64(3) + words[offsets[i] + 1:offsets[i + 1]]) if n > 1 else seen
        out[i, len(_CLASSES):] = (np.log1p(len(own)), np.log(len(own) / n), np.log1p(n),
                                  np.count_nonzero(np.diff(seen)) / n, np.count_nonzero(np.diff(pairs)) / n)
    return out


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(text_statistics(part.column("text"))), pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])


class QualityModel:
    """Standardisation, random features, ridge weights and the calibration steps."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.waves = rng.normal(0, 0.35, (STATISTICS, FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = np.array([0.0]), np.array([0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.spread, -6, 6)
        return np.concatenate((np.cos(z @ self.waves + self.phases), np.ones((len(z), 1))), axis=1)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.steps)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence nearest to ``values``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[:] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.empty(0)


def fit_quality(rows: DataFrame, ridge: float = 1.0) -> QualityModel:
    """Fit on all of ``rows(statistics, quality)``; no rows give a model that scores 0.5."""
    rows = rows.filter("quality is not null")
    cells = rows.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    moments = {r.i: r for r in cells.collect()}
    if not moments:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    model = QualityModel(np.array([moments[i].m for i in range(STATISTICS)]), np.array([moments[i].s for i in range(STATISTICS)]))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.array(batch.column("statistics").to_pylist()).reshape(-1, STATISTICS))
            total += x.T @ np.column_stack((x, batch.column("quality").to_numpy().astype(float)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = (rows.select("statistics", "quality").mapInArrow(normal_equations, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow().column("value").to_numpy())
    system = sums.reshape(FEATURES + 1, FEATURES + 2)
    penalty = ridge * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-6
    model.weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(np.array(batch.column("statistics").to_pylist()).reshape(-1, STATISTICS))
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(raw * BINS), -BINS, 2 * BINS).astype(np.int64)),
                                              batch.column("quality").cast(pa.int64())], ["bin", "quality"])

    bins = (rows.select("statistics", "quality").mapInArrow(binned, "bin long, quality long")
            .groupBy("bin").agg(F.avg("quality").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("bin").toPandas())
    model.steps = bins["bin"].to_numpy() / BINS, isotonic(bins["share"].to_numpy(), bins["n"].to_numpy())
    return model


def run_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents from a model that never saw the labels of the held-out third.

    NULL and empty texts have statistics of zero and are scored like others.
    """
    docs = read_table(spark, base, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    statistics = materialize(docs.mapInArrow(_statistics_batches, "doc_id long, statistics array<double>"), "statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, base, "labels").filter(~held_out).select("doc_id", "quality")
    model = fit_quality(materialize(statistics.join(labels, "doc_id"), "labelled"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist()).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
