"""Remove text that repeats an earlier document, wherever the two share 50 bytes or more.

The decision is that of a longest-previous-factor array: in suffix order, the
nearest positions before and after that belong to an earlier document hold the
longest earlier match of a position. One suffix array over a corpus fits no
machine, so equal strings are brought together first. Every 50-byte window has
an anchor, its 16-byte sequence of smallest hash. Windows in a row with one
anchor form a stretch, and only stretches with a common anchor can share a
window. Copies of a whole stretch count once. A window has at least 17 bytes
before or after its anchor, so stretches that share one also share those bytes
there; the suffix arrays are built over the different stretches that do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.storage import stored
from cadence.llm.texts import column_bytes, mix, pieces
from cadence.session import new_work_dir

WIDTH, GRAM = 50, 16
SIDE = (WIDTH - GRAM) // 2  # bytes that every window has before its anchor or after it
CHUNK = 1 << 18
BLOCK_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max

_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(77))
_ODD = mix(np.arange(1, 8, dtype=np.uint64)) | np.uint64(1)


def _doubled(x: np.ndarray, width: int, join) -> np.ndarray:
    """Combine every ``width`` neighbours by doubling the reach of ``join``, which may count some twice."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x = join(x[:-step], x[step:], step)
        reach += step
    return x


def stretches(data: np.ndarray, offsets: np.ndarray, with_sides: bool = False) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash, content hash and side hashes of every stretch in the texts.

    The two side hashes are those of the anchor with ``SIDE`` bytes before and
    after it, 0 where the stretch has fewer, and all 0 unless ``with_sides``.
    Long texts are read in chunks; a stretch that a chunk border cuts is two stretches.
    """
    out = []
    ends = np.unique(offsets[1:])
    for at in range(0, max(len(data) - WIDTH + 1, 0), CHUNK):
        part = data[at:at + CHUNK + WIDTH - 1]
        code = _doubled(_VALUE[part], GRAM, lambda a, b, step: a * np.uint64(
            pow(0x9E3779B97F4A7C15, step, 1 << 64)) + b)
        code = code * np.uint64(0xBF58476D1CE4E5B9)
        code ^= code >> np.uint64(32)
        placed = (code & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(code), dtype=np.uint64)
        anchor = (_doubled(placed, WIDTH - GRAM + 1, lambda a, b, _: np.minimum(a, b))
                  & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Windows that would run over the end of their text.
        near = ends[np.searchsorted(ends, at):np.searchsorted(ends, at + len(part), side="right") + 1]
        over = (near[:, None] - at - np.arange(1, WIDTH)).ravel()
        anchor[over[(over >= 0) & (over < len(anchor))]] = -1
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, len(anchor)))
        real = anchor[first] >= 0
        first, count = first[real], count[real]
        length = count + WIDTH - 1
        content = length.astype(np.uint64)
        for k in range(7):
            content = content + code[first + k * (length - GRAM) // 6] * _ODD[k]
        place = anchor[first]
        sides = np.zeros((len(first), 2), np.uint32)
        for k, begin in enumerate((place - SIDE, place) if with_sides else ()):  # three grams cover anchor and side
            inside = (begin >= first) & (begin + SIDE + GRAM <= first + length)
            begin = begin[inside]
            side = sum(code[begin + step] * odd for step, odd in zip((0, GRAM, SIDE), _ODD))
            sides[inside, k] = np.maximum(mix(side) >> np.uint64(32), np.uint64(1))
        out.append((first + at, count, mix(code[place]), mix(content), sides))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64),
        np.zeros((0, 2), np.uint32))


class Block:
    """Texts of one stored block with their distinct stretches, in an order that depends on the content alone."""

    def __init__(self, payload: bytes, ranges: int, text: str, order: str, with_sides: bool = False):
        self.rows = pa.ipc.open_stream(payload).read_next_batch()
        self.data, self.offsets = column_bytes(self.rows.column(self.rows.schema.get_field_index(text)))
        ids = self.rows.column(self.rows.schema.get_field_index(order)).fill_null(LAST).to_numpy()
        self.first, self.count, anchor, content, sides = stretches(self.data, self.offsets, with_sides)
        doc = ids[np.searchsorted(self.offsets, self.first, side="right") - 1]
        group = (anchor % np.uint64(ranges) << np.uint64(32)) | (anchor >> np.uint64(32))
        place = np.lexsort((doc, content, group))
        group, content, doc = group[place], content[place], doc[place]
        new = np.ones(len(place), bool)
        new[1:] = (group[1:] != group[:-1]) | (content[1:] != content[:-1]) | (doc[1:] != doc[:-1])
        self.item = np.empty(len(place), np.int64)
        self.item[place] = np.cumsum(new) - 1
        self.sample = place[new]
        self.anchor = (group[new] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        self.content, self.doc, self.sides = content[new], doc[new], sides[self.sample]
        self.range = (group[new] >> np.uint64(32)).astype(np.int64)
        self.parts = np.flatnonzero(np.diff(self.range, prepend=-1, append=-1))

    def slices(self) -> Iterator[tuple[int, slice]]:
        """Anchor ranges that occur in the block and their items."""
        for a, b in zip(self.parts[:-1], self.parts[1:], strict=True):
            yield int(self.range[a]), slice(int(a), int(b))


#: What is known of a stretch: nothing earlier, covered by an earlier copy, or to be compared.
FREE, COPIED, COMPARED = 0, 1, 2


def _repeated(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which of the different stretches have a side in common with another one of their anchor."""
    key = anchor.astype(np.uint64) << np.uint64(32) | side
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    return (side > 0) & (count[which] > 1)


def _judge(group: pd.DataFrame) -> pd.DataFrame:
    """State of every stretch of an anchor range, for each block it came from."""
    anchor, content, doc, sides = (np.concatenate([np.frombuffer(x, t) for x in group[c]]) for c, t in (
        ("anchor", np.uint32), ("content", np.uint64), ("doc", np.int64), ("sides", np.uint32)))
    order = np.lexsort((doc, content, anchor))
    anchor, content, doc = anchor[order], content[order], doc[order]
    other = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = np.concatenate([[True], content[1:] != content[:-1]]) | other
    first = np.flatnonzero(new)
    earliest = doc[first][np.cumsum(new) - 1]
    before, after = sides.reshape(-1, 2)[order[first]].T
    alike = _repeated(anchor[first], before) | _repeated(anchor[first], after)
    state = np.empty(len(order), np.uint8)
    state[order] = np.where(earliest < doc, COPIED, np.where(alike[np.cumsum(new) - 1], COMPARED, FREE))
    cuts = np.cumsum([len(x) // 4 for x in group["anchor"]])
    return pd.DataFrame({"block": group["block"], "range": group["range"],
                         "state": [x.tobytes() for x in np.split(state, cuts[:-1])]})


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier element with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    todo = np.arange(len(values))
    while len(todo := todo[(found[todo] >= 0) & (values[found[todo]] >= values[todo])]):
        found[todo] = found[found[todo]]
    return found


def window_ranks(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rank of the window at every ``start`` among all windows; equal windows have one rank.

    The first eight bytes are one number. Ranks of a width joined in pairs give
    those of up to twice the width, as in building a suffix array, and take a
    few bytes per position where the windows themselves would take fifty.
    """
    code = np.append(data, np.zeros(WIDTH, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        code = code[:-step] << np.uint64(8 * step) | code[step:]
    width = 8
    while True:
        order = np.argsort(code)
        code = code[order]
        rank = np.empty(len(code), np.uint32)
        rank[order] = np.cumsum(np.concatenate([[False], code[1:] != code[:-1]]), dtype=np.uint32)
        if width == WIDTH:
            return rank
        step = min(width, WIDTH - width)
        width += step
        left, right = (rank[:-step], rank[step:]) if width < WIDTH else (rank[start], rank[start + step])
        code = left.astype(np.uint64) << np.uint64(32) | right


def earlier_matches(data: np.ndarray, offsets: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For every window of the texts, whether a text of a smaller ``doc`` has the same window.

    Suffixes are sorted to a depth of one window. The previous and the next
    position of a smaller ``doc`` in that order hold the longest earlier
    match; it spans a window if both have the same rank.
    """
    counts = np.diff(offsets) - WIDTH + 1
    start = np.arange(int(counts.sum())) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    rank = window_ranks(data, start)
    order = np.argsort(rank, kind="stable")
    owner, run = np.repeat(doc, counts)[order], rank[order].astype(np.int64)
    before = previous_smaller(owner)
    after = len(owner) - 1 - previous_smaller(owner[::-1])[::-1]
    padded = np.append(run, -1)
    matched = np.empty(len(order), bool)
    matched[order] = (padded[before] == run) | (padded[np.minimum(after, len(run))] == run)
    return matched


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Matched windows of the compared stretches of an anchor range, as packed bits for each block."""
    data = np.concatenate([np.frombuffer(x, np.uint8) for x in group["bytes"]])
    sizes = [np.frombuffer(x, np.int32) for x in group["sizes"]]
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
    matched = earlier_matches(data, offsets, np.concatenate([np.frombuffer(x, np.int64) for x in group["doc"]]))
    cuts = np.cumsum([int((x - WIDTH + 1).sum()) for x in sizes])
    return pd.DataFrame({"block": group["block"], "range": group["range"],
                         "matched": [np.packbits(x).tobytes() for x in np.split(matched, cuts[:-1])]})


def _flat(table: DataFrame, column: str) -> DataFrame:
    """One row per block with its ranges' values."""
    return table.groupBy("block").agg(F.collect_list(F.struct("range", column)).alias(column))


def remove_repeats(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller ``order`` (an integer column). All strings are those of the input, and none runs over
    the end of a text. A null text is empty. A null ``order`` comes last, rows
    of equal ``order`` do not remove each other, shorter texts stay whole, and
    an empty table gives an empty result. Columns of a result's name are
    replaced.

    Texts are written once, in blocks bucketed by block number, so that the
    three passes over them move only hashes, stretches and verdicts.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    docs = docs.select(names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            _, offsets = column_bytes(batch.column(names.index(text)))
            for a, b in pieces(offsets, BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    names=["block", "payload"])
                number += 1

    table = f"text_blocks_{uuid.uuid4().hex}"
    (docs.mapInArrow(pack, "block long, payload binary").write.format("parquet")
     .option("compression", "uncompressed").option("path", new_work_dir(spark, "text-blocks"))
     .bucketBy(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), "block").saveAsTable(table))
    blocks = spark.table(table)
    ranges = max(blocks.count() // 4, 16)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(*batch.columns, strict=True):
                block = Block(payload.as_py(), ranges, text, order, with_sides=True)
                rows = [(r, number.as_py(), *(x[s].tobytes() for x in (block.anchor, block.content, block.doc, block.sides)))
                        for r, s in block.slices()]
                if rows:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("range", "block", "anchor", "content", "doc", "sides"), x, strict=True)) for x in rows])

    states = _flat(stored(
        blocks.mapInArrow(describe, "range long, block long, anchor binary, content binary, doc binary, sides binary")
        .groupBy("range").applyInPandas(_judge, "block long, range long, state binary"), "stretch-states"), "state")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, state in zip(*batch.columns, strict=True):
                block, known, rows = Block(payload.as_py(), ranges, text, order), _by_range(state), []
                for r, s in block.slices():
                    items = np.flatnonzero(np.frombuffer(known[r], np.uint8) == COMPARED) + s.start
                    if len(items):
                        first, size = block.first[block.sample[items]], block.count[block.sample[items]] + WIDTH - 1
                        at = np.arange(int(size.sum())) + np.repeat(first - np.cumsum(size) + size, size)
                        rows.append({"range": r, "block": number.as_py(), "bytes": block.data[at].tobytes(),
                                     "sizes": size.astype(np.int32).tobytes(), "doc": block.doc[items].tobytes()})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    matches = _flat(stored(
        blocks.join(states, "block").select("block", "payload", "state")
        .mapInArrow(extract, "range long, block long, bytes binary, sizes binary, doc binary")
        .groupBy("range").applyInPandas(_compare, "block long, range long, matched binary"),
        "stretch-matches"), "matched")

    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, state, matched in zip(*batch.columns, strict=True):
                block = Block(payload.as_py(), ranges, text, order)
                yield _without_repeats(block, _by_range(state), _by_range(matched), schema.names)

    result = (blocks.join(states, "block", "left").join(matches, "block", "left")
              .select("payload", "state", "matched").mapInArrow(cut, schema))
    spark.sql(f"DROP TABLE {table}")  # the name only: the files belong to the result
    return result


def _by_range(column: pa.Scalar) -> dict[int, bytes]:
    return {x["range"]: next(v for k, v in x.items() if k != "range") for x in column.as_py() or []}


def _without_repeats(block: Block, states: dict[int, bytes], matches: dict[int, bytes],
                     names: list[str]) -> pa.RecordBatch:
    """The block's rows with the bytes that no earlier document has."""
    change = np.zeros(len(block.data) + 1, np.int32)
    state = np.zeros(len(block.sample), np.uint8)
    bits, begin = [np.zeros(0, np.uint8)], np.zeros(len(block.sample), np.int64)
    reached = 0
    for r, s in block.slices():
        state[s] = np.frombuffer(states[r], np.uint8)
        items = np.flatnonzero(state[s] == COMPARED) + s.start
        if len(items):
            count = block.count[block.sample[items]]
            begin[items] = reached + np.cumsum(count) - count
            bits.append(np.unpackbits(np.frombuffer(matches[r], np.uint8), count=int(count.sum())))
            reached += len(bits[-1])
    known = state[block.item]
    copied = known == COPIED
    np.add.at(change, block.first[copied], 1)
    np.add.at(change, block.first[copied] + block.count[copied] + WIDTH - 1, -1)
    compared = np.flatnonzero(known == COMPARED)
    count = block.count[compared]
    step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    hit = np.concatenate(bits)[np.repeat(begin[block.item[compared]], count) + step] == 1
    start = (np.repeat(block.first[compared], count) + step)[hit]
    np.add.at(change, start, 1)
    np.add.at(change, start + WIDTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    borders = block.offsets[:-1][block.offsets[:-1] < len(gone)]
    opens[borders] = gone[borders]
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets])
    removed, spans, size = total(gone), total(opens), np.diff(block.offsets)
    left = np.concatenate([[0], np.cumsum(size - removed)])
    kept = block.data[~gone].tobytes()
    return pa.RecordBatch.from_arrays(
        [*block.rows.columns, pa.array(size), pa.array(removed), pa.array(spans),
         pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:], strict=True)], pa.binary())], names=names)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
