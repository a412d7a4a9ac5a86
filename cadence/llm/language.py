"""Language of whole texts by error-correcting output codes.

Each language has a codeword. For every bit one binary classifier over byte
n-grams tells the languages with a 1 from those with a 0; the codeword with
the least weighted loss against the classifiers' outputs wins, so that a few
wrong bits do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.samples import fold
from cadence.llm.texts import column_bytes

BITS = 15
SHORTEST, LONGEST = 2, 4
CHUNK = 1 << 20
UNDETERMINED = "und"

# Bytes that are not part of a letter count as blanks.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = [*range(ord("a"), ord("z") + 1), *range(128, 256)]


def gram_counts(text: np.ndarray) -> np.ndarray:
    """Counts of the hashed 2- to 4-byte sequences of one lower-case text."""
    counts = np.zeros(1 << BITS, np.int64)
    for at in range(0, len(text), CHUNK):
        part = _LETTER[text[at:at + CHUNK + LONGEST - 1]].astype(np.uint32)
        code = part
        for n in range(SHORTEST, LONGEST + 1):
            code = (code[:-1] << np.uint32(8)) | part[n - 1:]
            ids = (code[:CHUNK] * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BITS)
            counts += np.bincount(ids, minlength=1 << BITS)
    return counts


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """One row of -1/1 per language: every way to divide up to 6 languages, else a spread random code."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 6:
        bits = np.arange(1, 1 << (languages - 1))
        return np.where((bits >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    width, best, spread = 10 * int(np.ceil(np.log2(languages))), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, width))
        code = code[:, np.abs(code.sum(0)) < languages]
        nearest = int(((code.shape[1] - code @ code.T) / 2 + np.eye(languages) * width).min())
        if nearest > spread:
            best, spread = code, nearest
    return best


class LanguageModel:
    """Codewords and one linear n-gram classifier per bit, from n-gram counts per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages))
        if not len(languages):
            return
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        ones = self.code > 0
        self.weights = np.stack([
            np.log(share[bit].mean(0)) - np.log(share[~bit].mean(0)) for bit in ones.T], 1
        ).astype(np.float32) if ones.shape[1] else np.zeros((counts.shape[1], 0), np.float32)
        # A bit counts by how far it sets apart its least clear language.
        margin = np.maximum((share @ self.weights * self.code).min(0), 1e-3) if ones.shape[1] else np.zeros(0)
        self.trust = margin / margin.sum() if len(margin) else margin

    def predict(self, text: np.ndarray) -> tuple[int, float, float]:
        """Index of the nearest codeword, its probability, and its lead over the next one."""
        if len(self.languages) == 1:
            return 0, 1.0, 1.0
        counts = gram_counts(text).astype(np.float32)
        total = counts.sum()
        # Evidence of a long text is worth that of 60 sequences, so no score runs away.
        output = counts @ self.weights * (min(total, 60.0) / max(total, 1.0))
        loss = np.logaddexp(0, -self.code * output) @ self.trust
        share = np.exp(3 * (loss.min() - loss))
        share /= share.sum()
        first, second = np.argsort(-share, kind="stable")[:2]
        return int(first), float(share[first]), float(share[first] - share[second])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` (``text``, ``lang``) with a language.

    Tasks add up their n-gram counts per language and Spark sums those, so the
    driver gets one row per language and n-gram bucket whatever the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for row, name in enumerate(batch.column(0).to_pylist()):
                counts = gram_counts(data[offsets[row]:offsets[row + 1]])
                if name in found:
                    found[name] += counts
                else:
                    found[name] = counts
        for name, counts in found.items():
            ids = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.string()), pa.array(ids.astype(np.int32)), pa.array(counts[ids])],
                names=["lang", "gram", "n"])

    rows = docs.filter("text is not null and lang is not null").select("lang", F.lower("text").alias("text"))
    sums = (rows.mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), 1 << BITS))
    counts[np.searchsorted(languages, sums["lang"]), sums["gram"]] = sums["n"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       lead: float = 0.1, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The whole text is read. A text that is null or has no letter is ``und``
    with score 0 and not ambiguous; so is every text when no language was
    learnt. ``ambiguous`` marks texts whose best codeword leads by less than
    ``lead``. Repeated rows are judged each, an empty table gives an empty
    result, and no other column is read.
    """
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.when(has_letter, F.lower(text)).alias("_text"))
    schema = (rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
              .add("ambiguous", "boolean"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            data, offsets = column_bytes(column)
            names, scores, unsure = [], [], []
            for row, known in enumerate(column.is_valid().to_pylist()):
                if known and model.languages:
                    best, score, gap = model.predict(data[offsets[row]:offsets[row + 1]])
                    names.append(model.languages[best]), scores.append(score), unsure.append(gap < lead)
                else:
                    names.append(UNDETERMINED), scores.append(0.0), unsure.append(False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(unsure, pa.bool_())], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of those with a known one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_languages(docs.filter(fold(F.col("doc_id"), 5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
