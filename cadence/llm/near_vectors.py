"""Near-duplicate vectors by cross-polytope hashing.

A fast Hadamard rotation with random signs turns every vector; the axis it
then lies closest to is its hash. Three such hashes make a bucket, a table has
buckets of its own, and in each table a vector enters its eight most likely
buckets. Two vectors meet if they share one. At a cosine of 0.9 that happens in
a table with a chance of 0.71, so four tables miss 0.7% of such pairs; closer
pairs are missed less (0.95: 0.01%). Pairs that meet are verified on the original vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.storage import stored
from cadence.llm.texts import mix

TABLES, HASHES, PROBES = 4, 3, 8
#: Rotated coordinates that a hash looks at; longer vectors are looked at through as many random directions.
AXES = 64
#: Vectors of one bucket that a task compares with each other, or with another block of the bucket.
BLOCK = 1024
PAIRS = 1 << 16

# Ranks of the nearest axes that may be combined into a probe: the likeliest ones.
_RANKS = np.array([r for r in product(range(PROBES), repeat=HASHES) if np.prod(np.add(r, 1)) <= PROBES * 2])


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` after three rounds of random signs and a fast Hadamard transform."""
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            step *= 2
        x = x / np.sqrt(width)
    return x[:, :AXES]


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets of every unit vector, ``PROBES`` for each table in turn."""
    width = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    found = []
    for table in range(TABLES):
        axes, costs = [], []
        for k in range(HASHES):
            x = rotated(padded, table * HASHES + k)
            size = np.abs(x)
            near = np.argsort(-size, axis=1, kind="stable")[:, :PROBES]
            size = np.take_along_axis(size, near, 1)
            axes.append(near * 2 + (np.take_along_axis(x, near, 1) < 0))
            costs.append((size[:, :1] - size) ** 2)
        cost = sum(costs[k][:, _RANKS[:, k]] for k in range(HASHES))
        best = _RANKS[np.argsort(cost, axis=1, kind="stable")[:, :PROBES]]
        name = np.full(best.shape[:2], vectors.shape[1] * TABLES + table, np.uint64)
        for k in range(HASHES):
            name = mix(name * np.uint64(2 * AXES + 1) + np.take_along_axis(axes[k], best[:, :, k], 1).astype(np.uint64))
        found.append(name)
    return np.concatenate(found, 1).view(np.int64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row's id with a digest of its components and the unit vector, both null if it can't be compared."""
    for batch in batches:
        names, units = [], []
        for value in batch.column(1).to_pylist():
            x = np.array([np.nan if v is None else v for v in value or ()], np.float64)
            top = np.abs(x).max(initial=0)
            if not (np.isfinite(x).all() and top > 0):
                names.append(None), units.append(None)
                continue
            names.append(hashlib.blake2b((x + 0.0).tobytes(), digest_size=16).digest())
            x = x / top
            units.append((x / np.sqrt(x @ x)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.binary()), pa.array(units, pa.binary())],
                                         names=["vec_id", "vector", "unit"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [np.frombuffer(x) for x in batch.column(1).to_pylist()]
        sizes = np.array([len(x) for x in units])
        found = np.zeros((len(units), TABLES * PROBES), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            found[rows] = buckets(np.stack([units[i] for i in rows]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))],
                                         names=[*batch.schema.names, "buckets"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that end where a cell ends; a cell has two blocks at most."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = [batch.column(k).to_numpy() for k in range(3)]
        same = np.logical_and.reduce([c == c[-1] for c in cell])
        cut = batch.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut or (rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in range(3))):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _owned(left: np.ndarray, right: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the smallest one that both vectors of a pair are in, so that each pair counts once."""
    least = np.full(len(bucket), np.iinfo(np.int64).max)
    for table in range(0, TABLES * PROBES, PROBES):
        a, b = left[:, table:table + PROBES], right[:, table:table + PROBES]
        shared = (a[:, :, None] == b[:, None, :]).any(2)
        least = np.minimum(least, np.where(shared, a, np.iinfo(np.int64).max).min(1))
    return least == bucket


def _compare(cosine: float):
    """Task function: per vector of a cell the number of vectors linked with it and one of its group there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            bucket, low, high, block, n = (table.column(k).to_numpy() for k in range(5))
            units = [np.frombuffer(x) for x in table.column("unit").to_pylist()]
            sizes = np.array([len(x) for x in units])
            vectors = np.zeros((len(units), sizes.max(initial=0)))
            for i, x in enumerate(units):
                vectors[i, :len(x)] = x
            homes = np.array(table.column("buckets").combine_chunks().flatten()).reshape(len(units), -1)
            new = np.flatnonzero(np.concatenate(
                [[True], (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), [True]]))
            later = np.repeat(new[1:], np.diff(new)) - np.arange(len(units)) - 1
            links, root = np.zeros(len(units), np.int64), np.arange(len(units))
            edges, row = [], 0
            starts = np.concatenate([[0], np.cumsum(later)])
            while row < len(units):
                end = max(int(np.searchsorted(starts, starts[row] + PAIRS, side="right")) - 1, row + 1)
                a = np.repeat(np.arange(row, end), later[row:end])
                b = a + 1 + np.arange(len(a)) - np.repeat(starts[row:end] - starts[row], later[row:end])
                # In a cell of two blocks only pairs across them count, the others have cells of their own.
                meet = ((low[a] == high[a]) | (block[a] != block[b])) & (sizes[a] == sizes[b])
                a, b = a[meet], b[meet]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
                a, b = a[near], b[near]
                mine = _owned(homes[a], homes[b], bucket[a])
                a, b = a[mine], b[mine]
                np.add.at(links, a, n[b])
                np.add.at(links, b, n[a])
                edges.append((a, b))
                row = end
            a, b = (np.concatenate(x) for x in zip(*edges, strict=True))
            while (root[a] != root[b]).any():
                least = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], least)
                np.minimum.at(root, root[b], least)
                root = root[root]
            linked = np.flatnonzero(links)
            names = table.column("vector")
            yield pa.RecordBatch.from_arrays(
                [names.take(linked).combine_chunks(), names.take(root[linked]).combine_chunks(), pa.array(links[linked])],
                names=["vector", "other", "links"])

    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, block: int = BLOCK) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers);
    other columns are not read. One row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id reached
    by links, its own included) and ``kept``, true where both ids are equal.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, and only vectors of one length link. Repeated rows are
    vectors of their own. Rows without an id count as links but never name a
    group. An empty table gives an empty result.

    Equal vectors are hashed and compared once. A bucket with more than
    ``block`` vectors is compared in blocks by several tasks, and tasks return
    counts and one link per vector, never the pairs themselves.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.mapInArrow(_digests, "vec_id long, vector binary, unit binary")
    different = stored(rows.filter("vector is not null").groupBy("vector").agg(
        F.first("unit").alias("unit"), F.count("*").alias("n"), F.min("vec_id").alias("least"))
        .mapInArrow(_hashed, "vector binary, unit binary, n long, least long, buckets array<long>"), "vector-buckets")

    members = different.select("vector", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block)
    cells = (members.join(shared, "bucket")
             .select("bucket", "vector", F.pmod(F.xxhash64("vector"), blocks).cast("int").alias("block"),
                     F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("with"))
             .select("bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "block", "vector"))
    found = stored(
        cells.join(different, "vector").select("bucket", "low", "high", "block", "n", "vector", "unit", "buckets")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_compare(cosine), "vector binary, other binary, links long"), "vector-links")

    roots = connected_components(found.select(F.col("vector").alias("a"), F.col("other").alias("b")))
    grouped = (different.select("vector", "n", "least")
               .join(found.groupBy("vector").agg(F.sum("links").alias("links")), "vector", "left")
               .join(roots.select(F.col("node").alias("vector"), "root"), "vector", "left")
               .withColumn("root", F.coalesce("root", "vector")))
    names = grouped.groupBy("root").agg(F.min("least").alias("component"))
    known = grouped.join(names, "root").select(
        "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "vector").join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every stored embedding."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
