"""Toxicity scores from a small bidirectional recurrent network.

Words enter with three numbers: how much more often the word, its first and
its last letters occur in toxic than in other labelled texts.  A gated
recurrent network reads each window of words in both directions, attention
pools its states, and the highest window decides the text's score.  The
network is trained in NumPy on a bounded sample of labelled rows; scoring
covers every overlapping window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import word_hashes
from ridgeline.sources.tables import read_table

WINDOW, STRIDE, HIDDEN = 16, 8, 6
BUCKETS = 1 << 18
AFFIX = 5
CLIP = 4.0
AT_ONCE = 8192

_breaks = np.ones(256, bool)
_breaks[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts, _breaks, AFFIX)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Network:
    """Bidirectional gated recurrent network with attention pooling and one output."""

    def __init__(self, inputs: int, hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in "fb":
            self.weights[f"in_{way}"] = rng.normal(0, 0.4, (inputs + 1, 3 * hidden)).astype(np.float32)
            self.weights[f"back_{way}"] = rng.normal(0, 0.3, (hidden, 3 * hidden)).astype(np.float32)
        self.weights["look"] = rng.normal(0, 0.3, 2 * hidden).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, 2 * hidden + 1).astype(np.float32)

    def _read(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one direction; ``x`` is (steps, windows, inputs + 1)."""
        size, back = self.hidden, self.weights[f"back_{way}"]
        drive = x @ self.weights[f"in_{way}"]
        states = np.empty((*x.shape[:2], size), np.float32)
        h = np.zeros((x.shape[1], size), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            gates = _sigmoid(drive[t, :, :2 * size] + h @ back[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(drive[t, :, 2 * size:] + (reset * h) @ back[:, 2 * size:])
            if keep is not None:
                keep.append((t, h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit for each window of ``x`` (steps, windows, inputs)."""
        x = np.concatenate((x, np.ones((*x.shape[:2], 1), np.float32)), axis=2)
        steps = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, way, steps[way]) for way in "fb"], axis=2)
        look = states @ self.weights["look"]
        look = np.exp(look - look.max(0))
        look /= look.sum(0)
        pooled = np.einsum("tn,tnh->nh", look, states)
        if keep is not None:
            keep.update(x=x, steps=steps, states=states, look=look, pooled=pooled)
        return pooled @ self.weights["out"][:-1] + self.weights["out"][-1]

    def gradients(self, kept: dict, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights, given the loss's slope at each logit."""
        x, states, look, pooled = (kept[k] for k in ("x", "states", "look", "pooled"))
        out = {"out": np.append(slope @ pooled, slope.sum())}
        into = slope[:, None] * self.weights["out"][:-1]
        to_look = np.einsum("nh,tnh->tn", into, states)
        to_look = look * (to_look - (look * to_look).sum(0))
        out["look"] = np.einsum("tn,tnh->h", to_look, states)
        to_states = look[:, :, None] * into + to_look[:, :, None] * self.weights["look"]
        size = self.hidden
        for i, way in enumerate("fb"):
            back = self.weights[f"back_{way}"]
            to_in, to_back = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(back)
            later = np.zeros((x.shape[1], size), np.float32)
            for t, h, update, reset, new in reversed(kept["steps"][way]):
                total = later + to_states[t, :, i * size:(i + 1) * size]
                to_new = total * update * (1 - new * new)
                gated = to_new @ back[:, 2 * size:].T
                to_gates = np.concatenate((total * (new - h) * update * (1 - update), gated * h * reset * (1 - reset)), axis=1)
                to_in += x[t].T @ np.concatenate((to_gates, to_new), axis=1)
                to_back[:, :2 * size] += h.T @ to_gates
                to_back[:, 2 * size:] += (reset * h).T @ to_new
                later = total * (1 - update) + gated * reset + to_gates @ back[:, :2 * size].T
            out[f"in_{way}"], out[f"back_{way}"] = to_in, to_back
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int, seed: int) -> None:
        """Adam on balanced batches of windows."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = np.concatenate([rng.choice(s, 128) for s in sides])
            kept: dict = {}
            slope = (_sigmoid(self.forward(x[:, some], kept)) - labels[some]).astype(np.float32) / len(some)
            for k, g in self.gradients(kept, slope).items():
                g = g + 1e-4 * self.weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (0.02 * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def _window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each overlapping window, and the text it belongs to."""
    counts = np.diff(offsets)
    windows = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    return offsets[text] + number * STRIDE, text


def _gather(values: np.ndarray, offsets: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Inputs of windows as (steps, windows, 3); words past the end of a text are zeros."""
    at = starts + np.arange(WINDOW)[:, None]
    inside = at < offsets[text + 1]
    return values[np.minimum(at, len(values) - 1)] * inside[:, :, None]


def _windows(values: np.ndarray, offsets: np.ndarray, starts: np.ndarray, text: np.ndarray) -> Iterator[np.ndarray]:
    """Inputs of all windows, ``AT_ONCE`` at a time."""
    for at in range(0, max(len(text), 1), AT_ONCE):
        some = slice(at, at + AT_ONCE)
        yield _gather(values, offsets, starts[some], text[some])


class ToxicityModel:
    """Word weights, network and calibration learned from labelled texts."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, seed: int = 7):
        # a few hundred texts at a time: only their words' buckets stay in memory
        parts = [_buckets(texts.slice(at, 256)) for at in range(0, len(texts), 256)]
        buckets = np.concatenate([np.empty((0, 3), np.int32), *[b.astype(np.int32) for b, _ in parts]])
        offsets = np.cumsum([0, *np.concatenate([np.empty(0, np.int64), *[np.diff(o) for _, o in parts]])])
        del parts
        text = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(offsets))
        self.network = Network(3, HIDDEN, seed)
        base = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        self.tables = np.zeros((3, BUCKETS), np.float32)
        own = np.zeros((len(buckets), 3), np.float32)
        spans = [slice(a, b) for a, b in zip(offsets[:-1:256], [*offsets[256::256], offsets[-1]])]
        for i in range(3):
            total, toxic = np.zeros((2, BUCKETS))
            for some in spans:
                seen = np.unique(text[some] * np.int64(BUCKETS) + buckets[some, i])
                total += np.bincount(seen % BUCKETS, minlength=BUCKETS)
                toxic += np.bincount(seen % BUCKETS, labels[seen // BUCKETS], minlength=BUCKETS)

            def weight(toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
                share = (toxic + 3 * base) / (total + 3)
                return np.clip(np.log(share / (1 - share)) - np.log(base / (1 - base)), -CLIP, CLIP) / 2

            self.tables[i] = weight(toxic, total)
            # a training text must not see its own label in its words' weights
            for some in spans:
                own[some, i] = weight(toxic[buckets[some, i]] - labels[text[some]], total[buckets[some, i]] - 1)
        del buckets
        self.scale = np.array([1.0, 0.0])
        if len(np.unique(labels)) < 2:
            self.scale = np.array([0.0, np.log(base / (1 - base))])
            return
        starts, of = _window_starts(offsets)
        strength = np.concatenate([np.sort(x[:, :, 0] + x[:, :, 1], axis=0)[-2:].sum(0) for x in _windows(own, offsets, starts, of)])
        order = np.lexsort((-strength, of))
        rank = np.arange(len(of)) - np.searchsorted(of[order], of[order])
        rng = np.random.default_rng(seed)
        chosen = order[np.where(labels[of[order]] == 1, rank < 1, (rank < 3) | (rng.random(len(order)) < 0.05))]
        self.network.fit(_gather(own, offsets, starts[chosen], of[chosen]), labels[of[chosen]], 700, seed)
        top = self._highest(own, offsets, starts, of, -np.inf)
        known = np.isfinite(top)
        self.scale = _fit_line(top[known], labels[known])

    def _highest(self, values: np.ndarray, offsets: np.ndarray, starts: np.ndarray, text: np.ndarray, least: float) -> np.ndarray:
        """The highest logit among each text's windows, or ``least``."""
        out = np.full(len(offsets) - 1, least)
        for i, x in enumerate(_windows(values, offsets, starts, text)):
            np.maximum.at(out, text[i * AT_ONCE:(i + 1) * AT_ONCE], self.network.forward(x))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; texts without words get the lowest one."""
        buckets, offsets = _buckets(texts)
        values = np.stack([self.tables[i][buckets[:, i]] for i in range(3)], axis=1)
        starts, text = _window_starts(offsets)
        top = self._highest(values, offsets, starts, text, -30.0)
        return _sigmoid(self.scale[0] * top + self.scale[1])


def _fit_line(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic fit by damped Newton steps."""
    x1 = np.stack([x, np.ones_like(x)], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x1 @ line)
        curve = (x1 * (p * (1 - p))[:, None]).T @ x1 + 1e-2 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x1.T @ (p - y) + 1e-2 * (line - [1, 0])), -1, 1)
    return np.array([max(line[0], 0.05), line[1]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> ToxicityModel:
    """Train on at most ``sample`` rows of ``labels(doc_id, toxic)``, chosen by a hash of their id."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic").toArrow()
    return ToxicityModel(rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string()),
                         rows.column("toxic").to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``, NULL and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.score(part.column("text")))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array(shared.value.score(part.column("text")) < limit))

    return docs.mapInArrow(run, docs.schema)


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents from a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, base, "labels").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
