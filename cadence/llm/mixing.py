"""Mix sources to target shares of words by systematic sampling.

Every document of a source has the same expected number of copies (the
source's target over its size). Lining the documents up and adding the
expected copies gives a running sum; with one random offset per source, a
document is taken once for each whole number that its step of the sum crosses.
Documents of like size stand together in the line, so the words taken stay
close to the target. Of several offsets per source, the one that comes nearest
to it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 32  # tried per source


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``most`` times its
    source's size; what is left over is divided again by weight. In order of
    size over weight the sources at their limit come first, so one running sum
    finds the common level of the others. The table holds one short row per
    source and is ordered in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    level = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    limited = (sizes.withColumn("weight", weight)
               .withColumn("cap", F.col("source_size") * F.lit(float(most)))
               .withColumn("fill", F.col("cap") / F.col("weight"))
               .withColumn("goal", F.sum("source_size").over(everything) * F.lit(float(share)))
               .withColumn("capped", F.sum("cap").over(level) - F.col("cap"))
               .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(level)
                           + F.col("weight"))
               .withColumn("level", (F.col("goal") - F.col("capped")) / F.col("open")))
    common = F.max(F.when(F.col("level") < F.col("fill"), F.col("level"))).over(everything)
    return limited.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target"))


def _copies(last: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers that the running sum crosses at the document with number ``last`` of its source."""
    return F.least(F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset), F.ceil(rate))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17, blocks: int = 1024) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes it).

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a column of a result's
    name is replaced. Null texts count as empty, a null source is a source of
    its own, equal rows are separate documents, an empty table gives an empty
    one. The line of a source is cut into blocks by size class and by
    ``blocks`` hash ranges: documents are numbered within blocks and block
    starts come from the block counts, so no task holds a whole source. What
    each offset would take is summed up for all of them at once. The same rows
    and seed give the same copies.
    """
    wanted = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = (docs.select(*wanted, F.struct(word_count(F.col("text")).alias("size")).alias("_mix"))
             .withColumn("_mix", F.col("_mix").withField("place", place))
             .withColumn("_class", F.floor(F.log2(F.col("_mix.size") + 1) * 8))
             .withColumn("_block", F.pmod("_mix.place", F.lit(blocks))))
    own = Window.partitionBy("source", "_class", "_block").orderBy("_mix.place", "doc_id", "_mix.size")
    number = F.row_number().over(own)
    # All that the plan needs of a document; the texts are read once for this and once for the result.
    line_up = stored(sized.select("source", "_class", "_block", F.col("_mix.size").alias("size"), number.alias("number")),
                     "mix-sizes")
    counts = line_up.groupBy("source", "_class", "_block").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    line = Window.partitionBy("source").orderBy("_class", "_block")
    starts = counts.select("source", "_class", "_block",
                           (F.sum("n").over(line) - F.col("n")).alias("start"))
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    random = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 40)) / float(1 << 40)
    starts = stored(starts.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select(
        F.col("b.source").alias("_source"), F.col("b._class").alias("_class_b"), F.col("b._block").alias("_block_b"),
        F.struct("start", "t.source_size", "t.target", rate.alias("rate")).alias("_plan")), "mix-plan")

    def planned(rows: DataFrame) -> DataFrame:
        return rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_class_b"))
                         & (F.col("_block") == F.col("_block_b")))

    offsets = [F.pmod(random + k / OFFSETS, F.lit(1.0)) for k in range(OFFSETS)]
    last = F.col("_plan.start") + F.col("number")
    tried = planned(line_up).groupBy("source").agg(F.max("_plan.target").alias("target"), *[
        F.sum(F.col("size") * _copies(last, F.col("_plan.rate"), offset)).alias(f"taken_{k}")
        for k, offset in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), offset.alias("offset"))
                                    for k, offset in enumerate(offsets)]))
    chosen = tried.select(F.col("source").alias("_of"), nearest["offset"].alias("_offset"))
    starts = starts.join(chosen, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    last = F.col("_plan.start") + F.col("_number")
    return planned(sized.withColumn("_number", number)).select(
        *wanted, F.col("_mix.size").alias("size"), "_plan.source_size", "_plan.target",
        _copies(last, F.col("_plan.rate"), F.col("_offset")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, ``copy`` numbering the repeats from 1."""
    mixed = mix_sources(docs, **options).filter("copies > 0")
    return (mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .drop("copies", "size", "source_size", "target"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when its source is mixed to its target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
