"""Toxicity of whole texts: a bidirectional gated recurrent network over word windows.

Each word gives two inputs: how strongly the word itself, and how strongly its
character sequences, went with toxic documents among the labelled ones. A
small bidirectional GRU reads windows of words, attention pools its states,
and a document scores as its most toxic window. The network is trained in
numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.samples import fold, labelled_texts
from cadence.llm.texts import column_bytes, lowered, pieces, word_hashes, word_spans

WINDOW, STRIDE = 32, 16
BITS = 18
GRAM = 5
HIDDEN = 8


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed inputs of every word: word bucket, character-sequence buckets, their first index per word, words per row.

    Character sequences are the runs of ``GRAM`` bytes inside a word that is
    framed by one blank; a shorter word gives a single shorter run.
    """
    data = np.insert(lowered(data), offsets, 32)
    offsets = offsets + np.arange(len(offsets))
    starts, ends, rows = word_spans(data, offsets)
    buckets = (word_hashes(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int32)
    if not len(starts):
        return buckets, np.zeros(0, np.int32), np.zeros(0, np.int64), rows
    data = np.append(np.where(data < 33, np.uint8(32), data), np.full(GRAM, 32, np.uint8)).astype(np.uint64)
    code = data[:-GRAM]
    for k in range(1, GRAM):
        code = (code << np.uint64(8)) | data[k:k - GRAM]
    lengths = ends - starts
    counts = np.maximum(lengths + 3 - GRAM, 1)
    first = np.cumsum(counts) - counts
    code = code[np.arange(int(counts.sum())) - np.repeat(first - starts + 1, counts)]
    short = np.flatnonzero(lengths < GRAM - 2)
    code[first[short]] >>= (8 * (GRAM - 2 - lengths[short])).astype(np.uint64)
    grams = ((code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32)
    return buckets, grams, first, rows


def _evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Log odds that a feature speaks for a toxic text, drawn to 0 where it is rare."""
    p = (toxic + 2 * rate) / (toxic + clean + 2)
    return (np.log(p / (1 - p)) - np.log(rate / (1 - rate))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Bidirectional GRU with attention pooling; inputs are (windows, words, features)."""

    def __init__(self, features: int, hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {}
        for side in "fb":
            self.p |= {f"x{side}": draw(features, 3 * hidden), f"h{side}": draw(hidden, 3 * hidden),
                       f"c{side}": np.zeros(3 * hidden, np.float32)}
        self.p |= {"att": draw(2 * hidden, 1), "out": draw(2 * hidden, 1), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after each word in reading order of ``side``."""
        n, steps, _ = x.shape
        w, size = self.p["h" + side], self.p["h" + side].shape[0]
        given = x @ self.p["x" + side] + self.p["c" + side]
        h = np.zeros((n, size), np.float32)
        out = np.empty((n, steps, size), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            own = h @ w
            gates = _sigmoid(given[:, t, :2 * size] + own[:, :2 * size])
            z, r = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, t, 2 * size:] + r * own[:, 2 * size:])
            if keep is not None:
                keep.append((t, h, z, r, new, own[:, 2 * size:]))
            h = z * h + (1 - z) * new
            out[:, t] = h
        return out

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        level = np.where(mask, (states @ self.p["att"])[..., 0], -1e9)
        share = np.exp(level - level.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", share, states)
        return share, pooled, (pooled @ self.p["out"])[:, 0] + self.p["bias"][0]

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Logit of each window; both directions advance together."""
        n, steps, _ = x.shape
        size = self.p["hf"].shape[0]
        w = np.zeros((2, 3, size, 2, size), np.float32)
        given = np.empty((steps, 6 * size, n), np.float32)
        for k, side in enumerate("fb"):
            w[k, :, :, k] = self.p["h" + side].reshape(size, 3, size).transpose(1, 2, 0)
            own = (self.p["x" + side].T @ (x if side == "f" else x[:, ::-1]).transpose(1, 2, 0)
                   + self.p["c" + side][:, None])
            given.reshape(steps, 3, 2, size, n)[:, :, k] = own.reshape(steps, 3, size, n)
        w = w.transpose(1, 0, 2, 3, 4).reshape(6 * size, 2 * size)
        h = np.zeros((2 * size, n), np.float32)
        states = np.empty((steps, 2 * size, n), np.float32)
        for t in range(steps):
            own = w @ h
            gates = np.tanh((given[t, :4 * size] + own[:4 * size]) * np.float32(0.5))
            gates += 1
            gates *= np.float32(0.5)
            own = own[4 * size:]
            own *= gates[2 * size:]
            own += given[t, 4 * size:]
            new = np.tanh(own, out=own)
            h = new + gates[:2 * size] * (h - new)
            states[t, :size] = h[:size]
            states[steps - 1 - t, size:] = h[size:]
        level = np.where(mask.T, np.tensordot(self.p["att"][:, 0], states, (0, 1)), np.float32(-1e9))
        share = np.exp(level - level.max(0))
        value = np.tensordot(self.p["out"][:, 0], states, (0, 1))
        return (share * value).sum(0) / share.sum(0) + self.p["bias"][0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Mean gradient of the logistic loss by back-propagation through time."""
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(x, s, kept[s]) for s in "fb"], 2)
        share, pooled, logit = self._pool(states, mask)
        d = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        g = {"out": pooled.T @ d[:, None], "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"][:, 0]
        d_share = np.einsum("nh,nth->nt", d_pooled, states)
        d_level = share * (d_share - (share * d_share).sum(1, keepdims=True))
        g["att"] = np.einsum("nt,nth->h", d_level, states)[:, None]
        d_states = share[..., None] * d_pooled[:, None] + d_level[..., None] * self.p["att"][:, 0]
        size = self.p["hf"].shape[0]
        for k, side in enumerate("fb"):
            w, d_h = self.p["h" + side], np.zeros((len(y), size), np.float32)
            d_given = np.zeros((*x.shape[:2], 3 * size), np.float32)
            g["h" + side] = np.zeros_like(w)
            for t, h, z, r, new, own in reversed(kept[side]):
                d_h = d_h + d_states[:, t, k * size:(k + 1) * size]
                d_new = d_h * (1 - z) * (1 - new ** 2)
                d_in = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * own * r * (1 - r), d_new], 1)
                d_given[:, t] = d_in
                d_own = np.concatenate([d_in[:, :2 * size], d_new * r], 1)
                g["h" + side] += h.T @ d_own
                d_h = d_h * z + d_own @ w.T
            g["x" + side] = np.einsum("ntf,nth->fh", x, d_given)
            g["c" + side] = d_given.sum((0, 1))
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 128,
              rate: float = 0.01, seed: int = 7) -> None:
        """Fit by Adam on shuffled batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        power = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        epochs = max(epochs, -(-400 * batch // max(len(y), 1)))
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                rows = order[at:at + batch]
                step += 1
                for k, g in self.gradients(x[rows], mask[rows], y[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    power[k] = 0.99 * power[k] + 0.01 * g * g
                    self.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(power[k] / (1 - 0.99 ** step)) + 1e-6)


def _windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every overlapping window and the row it belongs to."""
    counts = np.diff(rows)
    windows = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    row = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return rows[row] + number * STRIDE, row


class ToxicityModel:
    """Evidence tables for words and character sequences, and the network that reads them."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray):
        """``texts``: word buckets, sequence buckets and each word's first sequence, per labelled document."""
        size = 1 << BITS
        self.rate = float(np.clip(labels.mean(), 0.01, 0.5)) if len(labels) else 0.5
        seen = np.zeros((2, 2, size), np.float32)
        for (words, grams, _), label in zip(texts, labels, strict=True):
            seen[0, int(label), np.unique(words)] += 1
            seen[1, int(label), np.unique(grams)] += 1
        self.tables = np.stack([_evidence(s[1], s[0], self.rate) for s in seen])
        self.network = None
        if len(set(labels.tolist())) < 2:
            return
        xs, masks, ys = [], [], []
        for (words, grams, first), label in zip(texts, labels, strict=True):
            if not len(words):
                continue
            # A document's own counts are taken out, as they are for a text never seen.
            own = [_evidence(s[1][ids] - label, s[0][ids] - (1 - label), self.rate)
                   for s, ids in zip(seen, (words, grams), strict=True)]
            x = self._inputs(own[0], own[1], first)
            starts, _ = _windows(np.array([0, len(words)]))
            cut, mask = self._cut(x, starts, np.full(len(starts), len(words)))
            level = np.maximum(cut, 0).sum((1, 2))
            for best in np.argsort(-level, kind="stable")[:1 if label else 2]:
                xs.append(cut[best]), masks.append(mask[best]), ys.append(label)
        self.network = GatedNetwork(3)
        self.network.train(np.stack(xs), np.stack(masks), np.array(ys, np.float32))

    @staticmethod
    def _inputs(word: np.ndarray, gram: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Word evidence, and the strongest and the mean evidence of a word's character sequences."""
        counts = np.diff(np.append(first, len(gram)))
        return np.stack([word, np.maximum.reduceat(gram, first), np.add.reduceat(gram, first) / counts], 1)

    @staticmethod
    def _cut(x: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = starts[:, None] + np.arange(WINDOW)
        mask = at < ends[:, None]
        return np.where(mask[..., None], x[np.minimum(at, len(x) - 1)], 0).astype(np.float32), mask

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each text's most toxic window; an empty text has the share of toxic labels."""
        out = np.full(len(offsets) - 1, self.rate if self.network is None else 0.0)
        words, grams, first, rows = word_features(data, offsets)
        if self.network is None or not len(words):
            return out
        x = self._inputs(self.tables[0][words], self.tables[1][grams], first)
        starts, row = _windows(rows)
        for at in range(0, len(starts), 1024):
            part = slice(at, at + 1024)
            cut, mask = self._cut(x, starts[part], rows[row[part] + 1])
            np.maximum.at(out, row[part], _sigmoid(self.network.score(cut, mask)))
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> ToxicityModel:
    """Train on up to ``rows`` documents of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks."""
    texts, marks = labelled_texts(docs, labels, "toxic", rows)
    inputs = []
    for at in range(len(texts)):
        words, grams, first, _ = word_features(*column_bytes(texts[at:at + 1]))
        inputs.append((words, grams, first))
    return ToxicityModel(inputs, marks)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score``, the probability that a text's most toxic window is toxic.

    Every word of every text is read, in windows of ``WINDOW`` words that
    overlap by half. Null and blank texts score as a window without evidence.
    Repeated rows are scored each, an empty table gives an empty result, and
    no other column is read.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = rows.drop("_text").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(batch.num_columns - 1))
            scores = [model.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                      for a, b in pieces(offsets)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate([*scores, np.zeros(0)]))], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
