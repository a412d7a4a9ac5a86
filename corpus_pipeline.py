"""Clean and mix a document collection into training text.

``run(spark, data_dir)`` applies the stages in order to ``documents``. Each
stage takes the stored result of the one before and returns a table of
documents; all but the last keep the columns of ``documents``, whatever else
the table holds. Every stage accepts empty tables, null values and repeated
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.decontaminate import find_benchmark_items
from cadence.llm.jaccard import similar_documents
from cadence.llm.language import UNDETERMINED, fit_languages, identify_languages
from cadence.llm.mixing import WORD, mixed_documents
from cadence.llm.storage import stored
from cadence.llm.substrings import remove_repeats


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, with what identifies a text, so that no other column can clash."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that no language fits better than the next.

    Languages are learnt from the documents whose ``lang`` is known; if none
    is, every text with a letter stays.
    """
    model = fit_languages(docs)
    judged = identify_languages(_rows(docs), model, keep=("row",))
    if model.languages:
        judged = judged.filter((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))
    else:
        judged = judged.filter(F.col("row.text").rlike(r"\p{L}"))
    return judged.select("row.*")


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones; texts without words all stay."""
    kept = (similar_documents(docs).filter("group is not null").groupBy("group")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*"))
    rows = _rows(docs).drop("text")
    chosen = (rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
              .dropDuplicates(["id", "hash"]).select("row.*"))
    return chosen.union(docs.filter(~F.coalesce(F.col("text").rlike(WORD), F.lit(False))))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which only blanks are left goes.

    Cuts are made between bytes, so a character that is cut in two goes whole.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    whole = F.col("n_removed") == 0
    cut = remove_repeats(docs.select(others, F.col("doc_id").alias("id"), "text"), order="id")
    cut = cut.withColumn("left", F.when(whole, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))))
    values = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("left")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(whole, values["n_chars"]).otherwise(
            F.char_length("left").cast(docs.schema["n_chars"].dataType))
    return cut.filter(whole | F.col("left").rlike(WORD)).select(*[values[c].alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, also with some words changed."""
    found = (find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
             .select("doc_id", "text_hash").distinct())
    return _rows(docs).drop("text").join(
        found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_anti"
    ).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares; ``copy`` numbers the repeats."""
    return mixed_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("one_per_group", one_per_group),
    ("without_repeats", without_repeats),
    ("without_benchmark", without_benchmark),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
