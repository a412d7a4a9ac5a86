"""Token counts of whole texts, computed in Arrow batches that return lengths only."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text given to the tokenizer at once, and distinct words whose lengths are kept.
BATCH_BYTES = 1 << 20
KEPT_WORDS = 500_000

_BEFORE_WORD = re.compile(r"(?<=\S)(?= [^\W\d_])")


class TokenLengths:
    """Lengths of texts under one tokenizer file (``tokenizers`` JSON or ``sentencepiece`` model).

    A tokenizer that drops white space treats every word alone, so each
    distinct word is encoded once and its length is added up. For others, long
    texts are cut in front of a space that follows a visible character and
    precedes a letter, where no token spans the cut.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self._by_word = False
        else:
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [len(x) for x in model.encode_batch_fast(
                texts, add_special_tokens=False)]
            self._by_word = self._encode(["a b"]) == self._encode(["a \n b"]) and not any(
                self._encode([" ", "\n \t"]))
        self._spaced = path.endswith(".model")
        self._known: dict[bytes, int] = {}

    def _batched(self, texts: list[str]) -> list[int]:
        """Encode in batches of about equal bytes."""
        out: list[int] = []
        batch: list[str] = []
        size = 0
        for text in texts:
            if batch and size + len(text) > BATCH_BYTES:
                out += self._encode(batch)
                batch, size = [], 0
            batch.append(text)
            size += len(text)
        return out + (self._encode(batch) if batch else [])

    def _cut(self, text: str) -> list[str]:
        if len(text) <= BATCH_BYTES:
            return [text]
        parts, start = [], 0
        while start < len(text):
            cut = _BEFORE_WORD.search(text, start + BATCH_BYTES)
            end = cut.start() if cut else len(text)
            parts.append(text[start:end])
            start = end + (1 if self._spaced and cut else 0)
        return parts

    def __call__(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each UTF-8 text."""
        if not self._by_word:
            cut = [self._cut(t.decode("utf-8", "replace")) for t in texts]
            lengths = iter(self._batched([p for parts in cut for p in parts]))
            return [sum(next(lengths) for _ in parts) for parts in cut]
        out = []
        for text in texts:
            words = text.split()
            new = set(words).difference(self._known)
            if new:
                if len(self._known) + len(new) > KEPT_WORDS:
                    self._known = {}
                    new = set(words)
                fresh = sorted(new)
                self._known.update(zip(fresh, self._batched(
                    [w.decode("utf-8", "replace") for w in fresh]), strict=True))
            out.append(sum(map(self._known.__getitem__, words)))
        return out


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    No special tokens are added and nothing is truncated; special strings
    inside a text count as the tokenizer counts them. A null text is empty, an
    empty table gives an empty result, repeated rows are counted each. Other
    columns of ``docs`` are not read. ``tokenizer`` is a path that every
    executor can read.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    schema = rows.drop("_text").schema.add("n_bytes", "long").add("n_tokens", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(tokenizer)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(map(len, texts), pa.int64()),
                 pa.array(lengths(texts), pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens.

    ``tokenizer`` is a file in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
