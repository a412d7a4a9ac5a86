"""Join documents whose word shingles overlap, by parity sketches.

If two sets differ in at most d elements and all elements are dealt into d + 1
segments, some segment is the same in both. The XOR of the element hashes in a
segment stands for the segment, so equal keys find all similar pairs. Sizes of
similar sets are alike, so every size band has its own d. A 512-bit parity
sketch, whose Hamming distance is at most the number of differing elements,
drops pairs that only share a common passage. What is left is verified on the
full sets, which are built for these pairs alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.components import connected_components
from cadence.llm.storage import stored
from cadence.llm.texts import column_bytes, lowered, mix, pieces, word_hashes, word_spans

SHINGLE = 5
#: Segment keys per set and band. Of sets just similar enough a segment agrees
#: with a chance of 0.35 to 0.45, so all 32 miss with a chance below 1e-6;
#: closer sets agree more often. Sets of few elements are dealt out repeatedly.
KEYS = 32
SKETCH_BITS = 512
#: Pairs of a set that are verified before the full comparison, to join near copies cheaply.
FIRST_LINKS = 8
#: Sets under one key that a task compares with each other, or with another block of the key.
BLOCK = 1024
#: Elements of the sets that a task holds to verify their pairs, or to verify them against another such block.
HELD = 1 << 20
FILTER_BITS = 1 << 25
#: Sets of up to so many elements enter their sketch whole; beyond, most of its bits would be random.
WHOLE = 600
SAMPLED = 256

_ODD = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
# Band i holds sizes from (4/3)^i up to (4/3)^(i + 1); similar sets lie in one band or in neighbouring ones.
_BANDS = np.unique(np.ceil((4 / 3) ** np.arange(150)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles; fewer words make one shingle."""
    data = lowered(data)
    starts, ends, rows = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        runs += words[k:k + len(runs)] * _ODD[k]
    runs = mix(runs)
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= SHINGLE:
            yield np.unique(runs[a:b - SHINGLE + 1])
        elif b > a:
            yield mix((words[a:b] * _ODD[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def set_name(items: np.ndarray) -> int:
    """A hash of the whole set."""
    return int((mix(items).sum() + np.uint64(len(items))).view(np.int64))


def segment_keys(items: np.ndarray, band: int) -> np.ndarray:
    """Keys of the set's segments in a size band."""
    segments = int(2 * (_BANDS[band + 1] - 1) // 7) + 1
    if segments == 1:
        return np.zeros(0, np.uint64)  # only equal sets are similar
    repeats = -(-KEYS // segments)
    if repeats == 1:
        items = items[:np.searchsorted(items, np.uint64(min(KEYS / segments, 1) * (2.0 ** 64 - 2048)))]
        dealt = items
    else:
        salts = np.arange(repeats, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        dealt = mix(items + salts[:, None] + np.uint64(1)).ravel()
        items = np.tile(items, repeats)
    if not len(items):
        return np.zeros(0, np.uint64)
    place = ((dealt >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    if repeats > 1:
        place = place + np.repeat(np.arange(repeats, dtype=np.uint64) * np.uint64(segments), len(items) // repeats)
        order = np.argsort(place, kind="stable")
        place, items = place[order], items[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return mix(np.bitwise_xor.reduceat(items, first) + mix(place[first] + np.uint64(band << 32) + np.uint64(1)))


def parity_sketch(items: np.ndarray, band: int) -> np.ndarray:
    """512 parity bits over the set's elements, or over a hash sample of up to 256 for sets beyond ``WHOLE``."""
    thin = sampling(band)
    items = items[(items & np.uint64((1 << thin) - 1)) == 0] if thin else items
    bits = np.bincount(((items >> np.uint64(30)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def sampling(band: int) -> int:
    """Elements enter the sketch of a band with a chance of 2 to minus this."""
    largest = _BANDS[band + 1]
    return int(np.ceil(np.log2(largest / SAMPLED))) if largest > WHOLE else 0


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and name of every text's set; keys and sketches only where the set is new to the batch."""
    for batch in batches:
        data, offsets = column_bytes(batch.column(2))
        sizes, names, bands, keys, sketches = [], [], [], [], []
        met = set()
        for a, b in pieces(offsets):
            for items in shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]):
                sizes.append(len(items))
                names.append(set_name(items) if len(items) else None)
                if names[-1] is None or names[-1] in met:
                    bands.append(None), keys.append(None), sketches.append(None)
                    continue
                met.add(names[-1])
                band = int(np.searchsorted(_BANDS, len(items), side="right")) - 1
                bands.append(band)
                keys.append([segment_keys(items, k).view(np.int64) for k in (band, band + 1)])
                sketches.append([parity_sketch(items, k) for k in (band, band + 1)])
        lists = pa.list_(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(bands, pa.int32()),
             pa.array(keys, lists), pa.array(sketches, lists)],
            names=["doc_id", "text_hash", "n_shingles", "set", "band", "keys", "sketches"])


def _items(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """``set`` and ``items``, all its shingle hashes, for the texts in ``samples`` (``doc_id``, ``text_hash``).

    A bit table of fixed size, made from the samples, spares most other texts;
    the few that it lets through come along.
    """
    place = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(FILTER_BITS)).alias("place")
    words = (samples.select(place).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((table[place >> 6] >> (place & 63)) & 1 == 1))
            data, offsets = column_bytes(batch.column(1))
            for a, b in pieces(offsets):
                found = {set_name(x): x.view(np.int64) for x in
                         shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))],
                    names=["set", "items"])

    return rows.select(place, "text").mapInArrow(run, "set long, items array<long>")


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the keys that hold more than one group so far, with their group's ``root``.

    A key with many members is dealt into blocks (``own``). Every pair of
    blocks, ``low`` and ``high``, is compared apart, so a member comes once for each.
    """
    placed = members.join(roots, F.col("set") == F.col("node"), "left").select(
        "key", "set", F.coalesce("root", "set").alias("root"))
    several = placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"),
                                        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("x <> y")
    dealt = placed.join(several.select("key", "blocks"), "key").withColumn(
        "own", F.pmod(F.xxhash64("key", "set"), F.col("blocks")).cast("int"))
    return (dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "own", "set", "root"))


def _similar(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that keeps those of its pairs whose sets, given beside them, are similar."""
    def run(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        place = {name: k for k, name in enumerate(sets["set"].to_pylist())}
        lists = sets["items"].combine_chunks()
        items, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        kept = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            i, j = place[a], place[b]
            both = np.sort(np.concatenate([items[ends[i]:ends[i + 1]], items[ends[j]:ends[j + 1]]]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            kept.append(shared * 100 >= (len(both) - shared) * percent)
        return pairs.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _verified(pairs: DataFrame, candidates: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets are similar.

    Only sets that occur in a pair are built. All pairs of a family, sets
    connected by pairs, meet in one task, so a set moves once and not with
    each of its pairs. Large families are dealt into blocks; every two blocks
    with pairs between them meet apart.
    """
    pairs = stored(pairs, "close-pairs")
    family = connected_components(pairs).withColumnRenamed("node", "set").join(candidates.select("set", "sample", "n"), "set")
    blocks = family.groupBy("root").agg(F.ceil(F.sum("n") / HELD).cast("int").alias("blocks"))
    family = stored(family.join(blocks, "root").select(
        "set", "sample", "root", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("block")), "families")

    cell = ["root", "low", "high"]
    pairs = (pairs.join(family.select(F.col("set").alias("a"), "root", F.col("block").alias("block_a")), "a")
             .join(family.select(F.col("set").alias("b"), F.col("block").alias("block_b")), "b")
             .select("root", F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high"),
                     "a", "b"))
    homes = pairs.select(*[F.col(c).alias(c) for c in cell], F.explode(F.array("a", "b")).alias("set")).distinct()
    sets = _items(rows, family.select("sample.*")).join(homes, "set")
    return pairs.groupBy(*cell).cogroup(sets.groupBy(*cell)).applyInArrow(_similar(percent), "a long, b long")


def _close(percent: int) -> Column:
    """Whether the sketches of both sides (``_a``, ``_b``) are as close as those of similar sets must be.

    They are compared in the larger band of the two, for which the smaller set
    has its second sketch. Without sampling the bound is exact; in a sample,
    the differing elements stay within six standard deviations of their share.
    """
    band = F.greatest("band_a", "band_b")
    left, right = (F.get(f"sketches_{x}", band - F.col(f"band_{x}")) for x in "ab")
    distance = sum((F.bit_count(F.get(left, F.lit(k)).bitwiseXOR(F.get(right, F.lit(k))))
                    for k in range(SKETCH_BITS // 64)), start=F.lit(0))
    thin = F.get(F.array(*[F.lit(2.0 ** sampling(k)) for k in range(len(_BANDS) - 1)]), band)
    differing = (F.col("n_a") + F.col("n_b")) * ((100 - percent) / (100 + percent)) / thin
    return distance <= differing + F.when(thin > 1, 6 * F.sqrt(differing) + 6).otherwise(1e-6)


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` (75 or more).

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. One row
    per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``set`` (equal for
    equal shingle sets), ``group`` and ``component_id``, the smallest doc_id in
    the group. A text without words has no shingles, a null ``set`` and is its
    own group. Null ids join groups but never name one unless nothing else is
    there; repeated rows are documents of their own. An empty table gives an
    empty result.

    Equal sets count once. The members of a key are first linked to single
    members; only keys that still hold several groups are then joined within
    themselves, and only pairs with close sketches leave that join. So
    a large group of copies costs its size, not its square, and no link
    between different sets is lost.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    features = stored(rows.mapInArrow(
        _features, "doc_id long, text_hash long, n_shingles long, set long, band int, "
        "keys array<array<long>>, sketches array<array<long>>"), "shingle-features")
    named = features.filter("keys is not null")
    keys = named.select("set", F.explode(F.flatten("keys")).alias("key")).repartition("key")
    shared = (keys.groupBy("key").agg(F.min("set").alias("least"), F.max("set").alias("most"))
              .filter("least <> most").select("key"))
    members = stored(keys.join(shared, "key").distinct(), "shared-segments")

    candidates = stored(
        named.join(members.select("set").distinct(), "set", "left_semi").groupBy("set").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("n_shingles").alias("n"),
            F.first("band").alias("band"), F.first("sketches").alias("sketches")), "candidate-sets")

    # Near copies of one text are first linked through one member of theirs, chosen anew for every key.
    traits = candidates.select("set", "n", "band", "sketches")
    cell = ["key", "low", "high"]
    side = lambda table, x: table.select(*[
        F.col(c) if c in cell else F.col(c).alias(f"{c}_{x}") for c in table.columns])
    chosen = members.groupBy("key").agg(F.min_by("set", F.xxhash64("key", "set")).alias("set_b"))
    pairs = (members.join(chosen, "key").filter("set <> set_b").select(F.col("set").alias("set_a"), "set_b").distinct()
             .join(side(traits, "a"), "set_a").join(side(traits, "b"), "set_b")
             .filter(_close(percent)))
    some = Window.partitionBy("a").orderBy(F.xxhash64("a", "b"), "b")
    pairs = (pairs.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))
             .withColumn("number", F.row_number().over(some)).filter(F.col("number") <= FIRST_LINKS).select("a", "b"))
    links = stored(_verified(pairs, candidates, rows, percent), "similar-pairs")

    # Keys that still hold several groups are compared in full; a pair counts at the first of them it shares.
    inside = stored(_open_members(members, connected_components(links)), "open-segments")
    keys = inside.groupBy("set").agg(F.collect_set("key").alias("keys"))
    inside = inside.join(traits.join(keys, "set"), "set")
    pairs = side(inside, "a").join(side(inside, "b"), cell).filter(
        (F.col("set_a") > F.col("set_b")) & (F.col("root_a") != F.col("root_b"))
        & ((F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b")))
        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & _close(percent)
        & (F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b"))))
    rest = _verified(pairs.select(F.col("set_a").alias("a"), F.col("set_b").alias("b")), candidates, rows, percent)
    roots = connected_components(links.union(rest))

    grouped = features.select("doc_id", "text_hash", "n_shingles", "set").join(
        roots, F.col("set") == F.col("node"), "left").select(
        "doc_id", "text_hash", "n_shingles", "set", F.coalesce("root", "set").alias("group"))
    names = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(names, "group", "left")
            .select("doc_id", "text_hash", "n_shingles", "set", "group",
                    F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set and the smallest document it is linked with."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs).select("doc_id", "n_shingles", "component_id")
