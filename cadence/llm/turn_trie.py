"""Prefix trie of conversations: how many begin alike, and what storing shared openings once would save.

Built as a burst trie. All conversations first hang under the root in one
container of suffixes. A container with too many of them is burst: its head
becomes a node, and the suffixes move on to one container per next turn. What
is left are containers of a bounded size, which tasks sort and sweep into
nodes, each container on its own. The nodes of burst heads are then summed up
from the tops of what hangs below them.

Turns are told apart by a 128-bit digest of role and text, so texts are read
once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored

#: Suffixes a container holds before it is burst.
CONTAINER = 1 << 14
#: Conversation ids written as one text; equal conversations are stored once per such span of ids.
SPAN = 1 << 14
ROWS = 8192

_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_SWEPT = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                    ("above", pa.list_(pa.string())), ("ended", pa.bool_())])
_NO_END = hashlib.sha256().hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (turn digests in order) and ``sizes`` (text bytes)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), digest.alias("id"), F.octet_length(text).alias("size")).alias("step"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"),
                                               F.lit(None).cast(rows.schema["step"].dataType)))
    return (rows.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("conv_id", F.col("steps.id").alias("path"), F.col("steps.size").alias("sizes")))


def _burst(suffixes: DataFrame, container: int) -> tuple[DataFrame, DataFrame | None]:
    """Suffixes in containers that are small enough, and the heads of those that had to be burst.

    One round per level at which some container is still too large; only its
    suffixes take part in the next round.
    """
    settled, heads = None, None
    while True:
        crowded = stored(
            suffixes.groupBy("head").agg(
                F.count("*").alias("n"), F.max(F.size("path") > F.col("depth")).alias("open"),
                F.max("depth").alias("at"), F.max("size").alias("bytes"), F.max("above").alias("heads"))
            .filter((F.col("n") > container) & F.col("open")).drop("n", "open"), "trie-heads")
        if crowded.isEmpty():
            return suffixes if settled is None else settled.union(suffixes), heads
        heads = crowded if heads is None else heads.union(crowded)
        calm = suffixes.join(crowded, "head", "left_anti").select(suffixes.columns)
        settled = calm if settled is None else settled.union(calm)
        # A suffix that ends at the head keeps its place in a container of its own.
        ends = F.size("path") == F.col("depth")
        turn = F.get("path", F.col("depth"))
        suffixes = stored(suffixes.join(crowded.select("head"), "head").select(
            F.when(ends, F.concat("head", F.lit("."))).otherwise(F.md5(F.concat("head", turn).cast("binary"))).alias("head"),
            F.when(ends, F.col("depth")).otherwise(F.col("depth") + 1).alias("depth"),
            F.when(ends, F.col("size")).otherwise(F.get("sizes", F.col("depth"))).alias("size"),
            F.concat("above", F.array("head")).alias("above"), ends.alias("ended"),
            "path", "sizes", "span", "n", "least", "ids"), "trie-suffixes")


class _Node:
    """An open node of the sweep: what is known of it so far and its finished children."""

    __slots__ = ("children", "depth", "ends", "least", "leaves", "n", "saved", "size")

    def __init__(self, depth: int, size: int):
        self.depth, self.size = depth, size
        self.n = self.leaves = self.saved = 0
        self.least, self.ends, self.children = None, None, []

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def end(self, ids: str) -> None:
        """Conversations that end here, in the order of their ids."""
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())

    def row(self) -> list:
        return [self.least, self.depth, None, self.n, len(self.children), self.leaves or 1,
                self.saved + (self.n - 1) * self.size, self.ends.hexdigest() if self.ends else _NO_END, None, False]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers. The top node of each also names the heads ``above`` it."""
    done: list[list] = []
    stack: list[_Node] = []
    steps: list[str] = []
    head = above = ended = None

    def close(depth: int) -> None:
        """Finish the nodes below ``depth``; a node's children are told its id, now that it is known."""
        while len(stack) > depth:
            node = stack.pop()
            row = node.row()
            for child in node.children:
                child[2] = node.least
            done.extend(node.children)
            if stack:
                up = stack[-1]
                up.add(node.n, node.least)
                up.leaves += row[5]
                up.saved += row[6]
                up.children.append(row)
            else:
                row[8], row[9] = above, ended
                done.append(row)

    def full(limit: int) -> Iterator[pa.RecordBatch]:
        while len(done) > limit:
            rows = done[-ROWS:]
            del done[-ROWS:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SWEPT, strict=True)], schema=_SWEPT)

    for batch in batches:
        for row in batch.to_pylist():
            path, sizes = row["path"], row["sizes"]
            if row["head"] != head:
                close(0)
                head, above, ended, steps = row["head"], row["above"], row["ended"], []
                stack.append(_Node(row["depth"], row["size"]))
            same = 0
            while same < len(steps) and same < len(path) and steps[same] == path[same]:
                same += 1
            close(same + 1)
            steps = path
            for size in sizes[same:]:
                stack.append(_Node(stack[-1].depth + 1, size))
            stack[-1].add(row["n"], row["least"])
            stack[-1].end(row["ids"])
        yield from full(ROWS)
    close(0)
    yield from full(0)


def _heads(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes of the burst heads, summed up from the top nodes below them."""
    last = F.try_element_at("above", F.lit(-1))
    child = ~F.col("ended")
    below = (tops.select(F.explode("above").alias("head"), last.alias("last"), "*").groupBy("head").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.sum(F.when(child, F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(child, F.col("saved_tokens")).otherwise(0)).alias("saved"),
        F.sum((child & (F.col("head") == F.col("last"))).cast("long")).alias("tops"),
        F.max(F.when(F.col("ended") & (F.col("head") == F.col("last")), F.col("ends_sha256"))).alias("ends")))
    known = heads.join(below, "head").withColumn("own", (F.col("n_convs") - 1) * F.col("bytes"))
    inner = (known.select(F.explode(F.concat("heads", F.array("head"))).alias("head"), "own",
                          F.try_element_at("heads", F.lit(-1)).alias("up")).groupBy("head")
             .agg(F.sum("own").alias("own"), F.sum(F.coalesce(F.col("head") == F.col("up"), F.lit(False)).cast("long")).alias("inner")))
    return stored(known.drop("own").join(inner, "head").select(
        "head", F.try_element_at("heads", F.lit(-1)).alias("up"), "conv_id", F.col("at").alias("depth"), "n_convs",
        (F.col("tops") + F.col("inner")).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(_NO_END)).alias("ends_sha256")), "trie-head-nodes")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      container: int = CONTAINER) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node at depth d is a distinct sequence of the first d turns; the root is
    the empty one. ``conv_id`` is the smallest conversation that begins so and
    ``parent_conv_id`` that of the node above; ``n_convs``, ``n_children`` and
    ``n_leaves`` (in the subtree) are counts. ``saved_tokens`` is the number of
    text bytes saved in the subtree when equal openings are stored once.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids, in ascending order,
    of the conversations that end at the node.

    Turns are ordered by ``turn``, null first; rows with the same number stand
    next to each other in an order of their own that depends on role and text.
    A null role or text is empty. Rows without ``conv_id`` are left out and
    other columns are not read. ``conversations`` names conversations that may
    have no turn at all. Without conversations there is no node. Very long
    texts are only hashed; a task holds the turn digests of one conversation.
    ``container`` bounds the suffixes that one task must sweep together and
    does not change the result; many equal conversations are never collected.
    """
    span = F.floor(F.col("conv_id") / F.lit(SPAN))
    equal = (turn_paths(turns, conversations).groupBy("path", "sizes", span.alias("span"))
             .agg(F.count("*").alias("n"), F.min("conv_id").alias("least"),
                  F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    suffixes = stored(equal.select(
        F.lit("").alias("head"), F.lit(0).alias("depth"), F.lit(0).alias("size"),
        F.array().cast("array<string>").alias("above"), F.lit(False).alias("ended"), "path", "sizes", "span", "n", "least",
        "ids"), "trie-suffixes")
    settled, heads = _burst(suffixes, container)
    rest = lambda c: F.slice(c, F.col("depth") + 1, F.greatest(F.size(c) - F.col("depth"), F.lit(0))).alias(c)
    swept = (settled.select("head", "depth", "size", "above", "ended", rest("path"), rest("sizes"), "span", "n", "least", "ids")
             .repartition("head").sortWithinPartitions("head", "path", "span")
             .mapInArrow(_sweep, _NODE + ", above array<string>, ended boolean"))
    if heads is None:
        return swept.drop("above", "ended")
    swept = stored(swept, "trie-nodes")
    tops = swept.filter("above is not null")
    burst = _heads(heads, tops)
    parents = burst.select(F.col("head").alias("up"), F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    joined = lambda table: table.join(parents, "up", "left").withColumn("parent_conv_id", F.col("parent")).select(columns)
    return (swept.filter("above is null").select(columns)
            .union(joined(tops.filter("not ended").withColumn("up", F.try_element_at("above", F.lit(-1)))))
            .union(joined(burst)))
