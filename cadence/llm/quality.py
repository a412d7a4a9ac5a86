"""Quality of whole texts by votes of their nearest labelled neighbours.

A text becomes a vector: counts of its word shapes and byte sequences, damped
and projected onto the main directions of the labelled sample (latent semantic
analysis). Every document is compared with all labelled vectors, in blocks of
exact cosine products, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.samples import fold, labelled_texts
from cadence.llm.texts import column_bytes

BITS = 12
CHUNK = 1 << 20
BLOCK = 512

# Shape of a byte: letters of either case, digits and blanks lose their identity, other signs keep it.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")


def term_counts(text: np.ndarray) -> np.ndarray:
    """Hashed counts of 1- to 4-byte shape sequences (first half) and of 4-byte sequences (second half)."""
    half = 1 << (BITS - 1)
    counts = np.zeros(2 * half, np.int64)
    for at in range(0, len(text), CHUNK):
        raw = text[at:at + CHUNK + 3]
        part = _SHAPE[raw].astype(np.uint32)
        code = np.zeros(len(part) + 1, np.uint32)
        for n in range(1, 5):
            code = (code[:-1] << np.uint32(8)) | part[n - 1:]
            ids = (code[:CHUNK] * np.uint32(0x9E3779B1) + np.uint32(n * 977)) >> np.uint32(33 - BITS)
            counts[:half] += np.bincount(ids, minlength=half)
        raw = raw.astype(np.uint32)
        code = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
        counts[half:] += np.bincount((code * np.uint32(0x85EBCA6B)) >> np.uint32(33 - BITS), minlength=half)
    return counts


class QualityModel:
    """Latent vectors of the labelled texts, ready to vote."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, directions: int = 48, neighbours: int = 15,
                 seed: int = 11):
        self.labels, self.neighbours = labels.astype(np.float32), min(neighbours, len(labels))
        self.rate = float(labels.mean()) if len(labels) else 0.5
        if not len(labels):
            return
        terms = self._damped(counts)
        self.centre = terms.mean(0)
        self.scale = 1 / (terms.std(0) + 0.02)
        terms = (terms - self.centre) * self.scale
        # Randomised singular value decomposition: a few passes of power iteration.
        rng = np.random.default_rng(seed)
        width = min(directions + 8, *terms.shape)
        base = np.linalg.qr(terms @ rng.normal(size=(terms.shape[1], width)).astype(np.float32))[0]
        for _ in range(4):
            base = np.linalg.qr(terms @ (terms.T @ base))[0]
        _, _, right = np.linalg.svd(base.T @ terms, full_matrices=False)
        self.directions = np.ascontiguousarray(right[:directions].T, np.float32) * self.scale[:, None]
        self.offset = self.centre @ self.directions
        self.vectors = self._latent(self._damped(counts))

    @staticmethod
    def _damped(counts: np.ndarray) -> np.ndarray:
        """Square roots of the terms' shares, which even out text length and frequent terms.

        Last come copies of one more column, how much a few byte sequences
        fill the text, so that repetitive texts stand apart.
        """
        counts = counts.astype(np.float32)
        terms = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * 8
        half = terms[:, terms.shape[1] // 2:]
        filled = np.log(np.maximum((half ** 4).sum(1, keepdims=True), 1e-3))
        return np.hstack([terms, np.repeat(filled, 64, 1)])

    def _latent(self, terms: np.ndarray) -> np.ndarray:
        vectors = terms @ self.directions - self.offset
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good neighbours of each text."""
        if not len(self.labels):
            return np.full(len(counts), self.rate)
        near = self._latent(self._damped(counts)) @ self.vectors.T
        top = np.argpartition(-near, self.neighbours - 1, 1)[:, :self.neighbours]
        weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 4 + 1e-6
        return np.clip((weight * self.labels[top]).sum(1) / weight.sum(1), 0, 1).astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Learn from up to ``rows`` documents of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks."""
    texts, marks = labelled_texts(docs, labels, "quality", rows)
    data, offsets = column_bytes(texts)
    counts = [term_counts(data[a:b]).astype(np.int32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return QualityModel(np.stack(counts) if counts else np.zeros((0, 1 << BITS)), marks)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score``: how far a text's nearest labelled neighbours are good ones.

    The whole text counts. A null or empty text gets the share of good labels.
    Repeated rows are scored each, an empty table gives an empty result, and
    no other column is read.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = rows.drop("_text").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(batch.num_columns - 1))
            scores = np.full(batch.num_rows, model.rate)
            for at in range(0, batch.num_rows, BLOCK):
                full = [r for r in range(at, min(at + BLOCK, batch.num_rows)) if offsets[r] < offsets[r + 1]]
                if full:
                    scores[full] = model.scores(np.stack(
                        [term_counts(data[offsets[r]:offsets[r + 1]]) for r in full]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_quality(docs, labels.filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
