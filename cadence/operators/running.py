"""Running totals per key in a fixed order, computed without one task per key.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(...))`` sends every
row of a key to one task; with a key holding a third of a 100 TB log that is
one task sorting tens of terabytes. Instead the order is cut into blocks
(for example ``(partition, offset div block_size)``):

1. a window over ``(key, block)`` gives each row its total within its block,
   so no window partition is larger than one block;
2. a map-side-combined aggregate gives each ``(key, block)`` its block total,
   and a window over the small block table (one row per key and block) turns
   those into the total of all earlier blocks;
3. an equi-join on ``(key, block)`` adds the two.

The result is exact for any block size; the block size only bounds task size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_OFFSET_BLOCK = 1 << 20       # offsets per block when ordering by log position
DEFAULT_TIME_BLOCK_SECONDS = 60      # seconds per block when ordering by broker time


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[list[Column], list[str]]:
    """Join-ready key columns: a null flag plus the value with nulls replaced.

    The pair is never null and is distinct for distinct keys, so null keys form
    one group and the same columns serve as window partition and join keys
    (the join reuses the window's hash partitioning instead of re-shuffling).
    """
    types = dict(df.dtypes)
    cols, names = [], []
    for i, k in enumerate(keys):
        filler = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        cols.append(F.col(k).isNull().alias(f"_kn{i}"))
        cols.append(F.coalesce(F.col(k), filler).alias(f"_kv{i}"))
        names += [f"_kn{i}", f"_kv{i}"]
    return cols, names


def running_total(df: DataFrame, keys: list[str], order: list[str], blocks: list[Column],
                  value: Column | None = None, out: str = "running_total") -> DataFrame:
    """Adds ``out``: the sum of ``value`` (default 1 per row) over rows of the same
    ``keys`` at or before each row in ``order``.

    ``blocks`` are columns that are non-decreasing in ``order`` (a coarser
    version of it); they bound the size of every window partition. ``order``
    must be unique within a key for the total to be well defined.
    """
    value = F.lit(1).cast("long") if value is None else value.cast("long")
    key_cols, key_names = _null_safe_keys(df, keys)
    block_names = [f"_b{i}" for i in range(len(blocks))]
    base = df.select("*", *key_cols, *[b.alias(n) for b, n in zip(blocks, block_names)],
                     value.alias("_v"))
    group = key_names + block_names

    in_block = Window.partitionBy(*group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local", F.sum("_v").over(in_block))

    earlier = Window.partitionBy(*key_names).orderBy(*block_names).rowsBetween(
        Window.unboundedPreceding, -1)
    block_totals = (base.groupBy(*group).agg(F.sum("_v").alias("_bt"))
                    .withColumn("_before", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)))
                    .drop("_bt"))

    joined = local.join(block_totals, group, "inner")
    result = joined.withColumn(out, (F.col("_local") + F.col("_before")).cast("long"))
    return result.drop(*group, "_v", "_local", "_before")


def log_position_blocks(block_size: int = DEFAULT_OFFSET_BLOCK) -> list[Column]:
    """Blocks for the order ``(partition, offset)``."""
    return [F.col("partition"), F.floor(F.col("offset") / F.lit(block_size))]


def broker_time_blocks(seconds: int = DEFAULT_TIME_BLOCK_SECONDS) -> list[Column]:
    """Blocks for the order ``(timestamp, partition, offset)``."""
    return [F.floor(F.unix_micros(F.col("timestamp")) / F.lit(seconds * 1_000_000))]


def running_user_count(listens: DataFrame, block_size: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """At every listen event, the events its user has sent so far in log order."""
    out = running_total(listens.select("partition", "offset", "userId"), ["userId"],
                        ["partition", "offset"], log_position_blocks(block_size),
                        out="running_count")
    return out.select("partition", "offset", "userId", "running_count")


def running_artist_count(listens_with_time: DataFrame,
                         block_seconds: int = DEFAULT_TIME_BLOCK_SECONDS) -> DataFrame:
    """At every listen event, plays of its artist so far across all partitions.

    The order is broker time, then partition and offset, so counts are global
    rather than per partition. Input needs ``timestamp`` (broker time).
    """
    out = running_total(listens_with_time.select("partition", "offset", "artist", "timestamp"),
                        ["artist"], ["timestamp", "partition", "offset"],
                        broker_time_blocks(block_seconds), out="running_count")
    return out.select("partition", "offset", "artist", "running_count")


def running_artist_score(scored_events: DataFrame,
                         block_size: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """At every player event, the user's cumulative score for the event's artist."""
    ev = scored_events.where(F.col("user_id").isNotNull() & F.col("artist_name").isNotNull())
    out = running_total(ev.select("partition", "offset", "user_id", "artist_name", "action_score"),
                        ["user_id", "artist_name"], ["partition", "offset"],
                        log_position_blocks(block_size), value=F.col("action_score"),
                        out="running_score")
    return out.select("partition", "offset", "user_id", "artist_name", "running_score")
