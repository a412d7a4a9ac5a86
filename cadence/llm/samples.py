"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of up to ``rows`` labelled documents, chosen by a hash of the id.

    Unlabelled rows and null texts are left out, texts of any length are taken
    whole; of several labels of one id the largest counts. The same rows come
    back in the same order in every run.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (docs.select("doc_id", "text").filter(F.col("text").isNotNull())
             .join(F.broadcast(chosen), "doc_id").toArrow()
             .sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return found["text"].combine_chunks(), found["_label"].to_numpy().astype(np.int64)
