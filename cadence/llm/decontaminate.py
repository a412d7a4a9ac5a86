"""Find benchmark items inside documents, also when some words were changed.

Texts are sequences of words in lower case without punctuation. A random walk
over a sequence (the CGK embedding) repeats each word once or more, steered by
hash bits of the words, and thereby turns a small edit distance into a small
Hamming distance. Hashes of a few sampled places of the embedding put similar
item-sized windows into one bucket; many such tables together reach the wanted
recall. Every pair from a bucket is then aligned exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.texts import column_bytes, mix, pieces, word_hashes, word_spans

TABLES, SAMPLES = 16, 2
WINDOWS = 1 << 14
#: Items searched for in one pass; a larger benchmark takes several.
ITEMS_PER_PASS = 50_000

_PLAIN = np.full(256, 32, np.uint8)
_KEPT = [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]
_PLAIN[_KEPT] = _KEPT


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, first byte and end of every word, and each row's first word. Expects lower case."""
    data = _PLAIN[data]
    starts, ends, rows = word_spans(data, offsets)
    return word_hashes(data, starts, ends), starts, ends, rows


def embedded(words: np.ndarray, start: np.ndarray, size: np.ndarray, table: int) -> np.ndarray:
    """Bucket of every window ``words[start:start + size]`` in one table.

    Twice as many steps as words are walked; each step notes the current word
    and moves on if the word's hash bit for this step is set. Sampled steps lie
    at the same shares of the walk for windows of one size.
    """
    share = mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(table * SAMPLES + 1)) / 2.0 ** 64
    noted = (share[:, None] * (2 * size)).astype(np.int64)
    at, end = start.astype(np.int64), start + size
    seen = np.empty((int(noted.max(initial=0)) + 1, len(start)), np.uint64)
    turns = mix(np.arange(len(seen), dtype=np.uint64) + np.uint64(table * 1_000_003 + 1)) | np.uint64(1)
    for now, turn in zip(seen, turns, strict=True):
        np.take(words, at, out=now, mode="clip")
        now[at >= end] = 0
        at += ((now * turn) >> np.uint64(63)).astype(np.int64)
    bucket = mix(size.astype(np.uint64) + np.uint64(table << 32))
    for step in noted:
        bucket = mix(bucket ^ seen[step, np.arange(len(start))])
    return bucket


def aligned(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest word edits that turn a part of each row of ``texts`` into ``item``, and that part's bounds.

    One row of the edit table is filled at a time for all texts; cost and
    start share a number, so the best start comes along. Of equal parts the
    shortest, first one is taken.
    """
    width = texts.shape[1]
    unit, columns = np.int64(1 << 32), np.arange(width + 1, dtype=np.int64)
    cost = np.tile(width - columns, (len(texts), 1))
    for word in item:
        new = cost + unit
        new[:, 1:] = np.minimum(new[:, 1:], cost[:, :-1] + unit * (texts != word))
        cost = np.minimum.accumulate(new - columns * unit, 1) + columns * unit
    end = cost.argmin(1)
    best = cost[np.arange(len(texts)), end]
    return best >> 32, width - (best & (unit - 1)), end


class Benchmark:
    """Word sequences of benchmark items, their buckets, and the words that lead to windows."""

    def __init__(self, ids: list, texts: pa.Array, edits: float, least_words: int):
        words, _, _, rows = plain_words(*column_bytes(texts))
        chosen = [(i, words[a:b]) for i, a, b in zip(ids, rows[:-1], rows[1:], strict=True) if b - a >= least_words]
        self.ids, self.items = [i for i, _ in chosen], [w for _, w in chosen]
        self.edits = np.array([int(len(w) * edits) for w in self.items], np.int64)
        self.sizes = np.array([len(w) for w in self.items], np.int64)
        guides = []
        known, counts = np.unique(words, return_counts=True)
        for k, item in enumerate(self.items):
            # Of edits + 2 places at least two survive; words that few items share make the fewest windows.
            for place in np.argsort(counts[np.searchsorted(known, item)], kind="stable")[:self.edits[k] + 2]:
                guides.append((item[place], k, place))
        guides.sort(key=lambda g: (int(g[0]), g[1], g[2]))
        self.word = np.array([g[0] for g in guides], np.uint64)
        self.item = np.array([g[1] for g in guides], np.int64)
        self.place = np.array([g[2] for g in guides], np.int64)
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.word >> np.uint64(44)] = True
        flat = np.concatenate([*self.items, np.zeros(1, np.uint64)])
        start = np.cumsum(self.sizes) - self.sizes
        self.buckets = []
        for table in range(TABLES):
            bucket = embedded(flat, start, self.sizes, table)
            order = np.argsort(bucket, kind="stable")
            self.buckets.append((bucket[order], order))

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the windows that two guiding words of an item line up with it.

        Between two words that stay, edits shift the text by no more than their number.
        """
        at = np.flatnonzero(self.hint[words >> np.uint64(44)])
        low = np.searchsorted(self.word, words[at])
        count = np.searchsorted(self.word, words[at], side="right") - low
        at = np.repeat(at, count)
        guide = np.arange(len(at)) + np.repeat(low - np.cumsum(count) + count, count)
        item, start = self.item[guide], at - self.place[guide]
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        near = (item[1:] == item[:-1]) & (start[1:] - start[:-1] <= self.edits[item[1:]])
        lined = np.append(near, False) | np.insert(near, 0, False) if len(item) else np.zeros(0, bool)
        pairs = np.unique(np.stack([start[lined], self.sizes[item[lined]]]), axis=1)
        return pairs[0], pairs[1]

    def find(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, edits, first word and end of every match in the texts."""
        start, size = self.windows(words)
        pairs = set()
        # Room around the texts keeps windows at their ends whole.
        room = int(self.sizes.max(initial=0))
        padded = np.concatenate([np.zeros(room, np.uint64), words, np.zeros(room, np.uint64)])
        for at in range(0, len(start), WINDOWS):
            part = slice(at, at + WINDOWS)
            for table, (buckets, order) in enumerate(self.buckets):
                key = embedded(padded, start[part] + room, size[part], table)
                low, high = np.searchsorted(buckets, key), np.searchsorted(buckets, key, side="right")
                for hit in np.flatnonzero(high > low):
                    pairs.update((int(start[at + hit]), int(k)) for k in order[low[hit]:high[hit]])
        by_item: dict[int, list[int]] = {}
        for first, item in sorted(pairs):
            by_item.setdefault(item, []).append(first)
        found = set()
        for item, starts in by_item.items():
            edits, size = int(self.edits[item]), int(self.sizes[item])
            base = np.array(starts) - edits
            reach = base[:, None] + np.arange(size + 2 * edits)
            # A window belongs to the text that holds its middle; words of other texts match nothing.
            row = np.clip(np.searchsorted(rows, np.array(starts) + size // 2, side="right") - 1, 0, len(rows) - 2)
            inside = (reach >= rows[row][:, None]) & (reach < rows[row + 1][:, None])
            texts = np.where(inside, words[np.clip(reach, 0, len(words) - 1)], np.uint64(0))
            cost, begin, end = aligned(self.items[item], texts)
            for k in np.flatnonzero(cost <= edits):
                found.add((int(row[k]), item, int(cost[k]), int(base[k] + begin[k]), int(base[k] + end[k])))
        yield from sorted(found)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2,
                         least_words: int = 5) -> DataFrame:
    """Matches of ``benchmark`` (``item_id``, ``text``) inside ``docs`` (``doc_id``, ``text``).

    One row per match: ``doc_id``, ``text_hash``, ``item_id``, ``edits`` (words
    inserted, left out or replaced, up to the share ``edits`` of the item's
    words), ``start`` and ``end`` (bytes in the lower-case text). Documents
    without a match have no row. Null and empty texts match nothing, and items
    under ``least_words`` words are too short to tell and are not searched for.
    Repeated documents and items are reported each; other columns are not read.
    """
    spark = docs.sparkSession
    lower = benchmark.select("item_id", F.lower("text").alias("text"))
    passes = max(-(-lower.count() // ITEMS_PER_PASS), 1)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    names = ["doc_id", "text_hash", "item_id", "edits", "start", "end"]
    schema = (docs.select("doc_id").schema.add("text_hash", "long").add("item_id", lower.schema["item_id"].dataType)
              .add("edits", "integer").add("start", "long").add("end", "long"))
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        items = lower.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        searched = Benchmark(items["item_id"].to_pylist(), items["text"].combine_chunks(), edits, least_words)
        if not searched.items:
            continue

        def search(batches: Iterator[pa.RecordBatch], searched=searched,
                   kind=items.schema.field("item_id").type) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = column_bytes(batch.column(2))
                for a, b in pieces(offsets):
                    words, starts, ends, first = plain_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    matches = list(searched.find(words, first)) if len(words) else []
                    if matches:
                        row, item, cost, begin, end = map(np.array, zip(*matches, strict=True))
                        own = offsets[a + row] - offsets[a]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(a + row)), batch.column(1).take(pa.array(a + row)),
                             pa.array([searched.ids[k] for k in item], kind), pa.array(cost.astype(np.int32)),
                             pa.array(starts[begin] - own), pa.array(ends[end - 1] - own)], names=names)

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its edits and its place."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_hash")
