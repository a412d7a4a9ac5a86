"""Streaming jobs over record logs.

Every job reads a log as a stream (a folder of landed log files, or a
broker topic), keeps its progress and state under ``work_dir`` so a restart
neither loses nor repeats records, and writes its result to a table there.
``run_*`` helpers start the query and, for bounded replays, process what is
available and stop (``trigger(availableNow=True)``).

Copies of a record landed twice share ``(topic, partition, offset)``. A broker
topic delivers each offset once (the checkpoint tracks offsets), so streams
read from a broker keep no de-duplication state. Streams over landed log
files drop copies by the offsets they have seen, one bit per offset in the
state store; with ``dedupe_within`` set (for example ``"3 days"`` of broker
time) the state is bounded by a watermark instead, for logs where copies are
known to land close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from cadence.operators import events as ev
from cadence.operators import metrics as m
from cadence.operators import windows as win
from cadence.operators.callbacks import apply_per_record
from cadence.functions.timefields import event_time
from cadence.session import ship_package
from cadence.sources.logs import LOG_COLUMNS, LOG_SCHEMA, RECORD_ID, read_log_stream
from cadence.streaming.sinks import BatchTable

SEEN_BLOCK = 1 << 15  # offsets whose seen bits share one state row of 4 KB
LOCATION_TRIGGER = "3 seconds"  # re-emit interval of the whole location table


@dataclass
class LogSource:
    """Where a stream reads a record log from.

    ``source`` is a folder of landed log files (``fmt`` their format and
    ``table`` a name or glob of files or folders in it) or, with ``fmt="kafka"``, the broker endpoint
    with ``table`` the topic and ``options`` the client settings.
    """
    source: str
    table: str | None = None
    fmt: str = "parquet"
    starting: str = "earliest"
    options: dict | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_log_stream(spark, self.source, self.table, fmt=self.fmt, starting=self.starting,
                               options=self.options, max_files_per_trigger=self.max_files_per_trigger)

    @property
    def unique_records(self) -> bool:
        """True when the source itself delivers every record once (a broker topic)."""
        return self.fmt == "kafka"

    def distinct(self, rows: DataFrame, dedupe_within: str | None = None, **options) -> DataFrame:
        """``rows`` of this log (:func:`distinct_stream`) with copies of records dropped, if there can be any."""
        return rows if self.unique_records else distinct_stream(rows, dedupe_within, **options)

    def records(self, spark: SparkSession, dedupe_within: str | None = None) -> DataFrame:
        """The log as a stream with one row per record, payloads unread."""
        return self.distinct(self.read(spark), dedupe_within)

    def events(self, spark: SparkSession, schema: StructType, fields: list[str], dedupe_within: str | None = None,
               **options) -> DataFrame:
        """The named payload fields as a stream with one row per record.

        Payloads are parsed where they are read; only the fields go through
        the state that drops copies.
        """
        keep = RECORD_ID + (["timestamp"] if dedupe_within else [])
        return self.distinct(ev.payload_fields(self.read(spark), schema, fields, keep), dedupe_within, **options)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB with changelog checkpoints; others are not affected."""
    settings = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _unseen(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one block of offsets that no earlier row or trigger had; marks them as seen."""
    bits = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(SEEN_BLOCK // 8, np.uint8)
    seen = np.unpackbits(bits).astype(bool)
    for rows in chunks:
        place = rows["offset"].fillna(0).to_numpy(np.int64) % SEEN_BLOCK
        new = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
        seen[place] = True
        yield rows[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def distinct_stream(log: DataFrame, dedupe_within: str | None = None, mode: str = "append") -> DataFrame:
    """Drop rows of records already seen by the stream; ``log`` needs the columns that name a record.

    ``mode`` is the query's output mode if no aggregate follows. The state holds one bit per offset, in one row per block of
    ``SEEN_BLOCK`` offsets of a topic partition.
    """
    if dedupe_within:
        return (log.withWatermark("timestamp", dedupe_within)
                .dropDuplicatesWithinWatermark(RECORD_ID))
    ship_package(log.sparkSession)
    blocks = log.select("*", F.expr(f"offset div {SEEN_BLOCK}").alias("block"))
    return blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, log.schema, "seen binary", mode, GroupStateTimeout.NoTimeout)


def finish(query: StreamingQuery, bounded: bool) -> StreamingQuery:
    """Wait for an ``availableNow`` query; for a timed trigger, drain what is there and stop."""
    if bounded:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------------ landing

def land_listen_events(spark: SparkSession, src: LogSource, work_dir: str, *,
                       once: bool = True, dedupe_within: str | None = None) -> DataFrame:
    """Append every listen record, parsed with the 18-field schema, to ``<work_dir>/table``.

    The file sink's commit log plus the checkpoint make each record land
    exactly once across stops and restarts. Returns the landed table.
    """
    stream = src.records(spark, dedupe_within)
    parsed = ev.parse_listen_events(stream, distinct=False)
    writer = (parsed.writeStream.format("parquet").outputMode("append")
              .option("path", f"{work_dir}/table")
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    finish((writer.trigger(availableNow=True) if once else writer).start(), once)
    return spark.read.schema(parsed.schema).parquet(f"{work_dir}/table")


def land_player_events(spark: SparkSession, src: LogSource, work_dir: str, *,
                       once: bool = True, dedupe_within: str | None = None) -> DataFrame:
    """Append every player record, parsed and scored, to ``<work_dir>/table``."""
    stream = src.records(spark, dedupe_within)
    scored = ev.score_events(ev.parse_player_events(stream, distinct=False))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", f"{work_dir}/table")
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    finish((writer.trigger(availableNow=True) if once else writer).start(), once)
    return spark.read.schema(scored.schema).parquet(f"{work_dir}/table")


def read_records(spark: SparkSession, src: LogSource, work_dir: str, *, once: bool = True,
                 dedupe_within: str | None = None) -> DataFrame:
    """Deliver the log's records unchanged (null and invalid bytes kept) to ``<work_dir>/table``."""
    return run_records(spark, src.records(spark, dedupe_within), work_dir, once=once)


def run_records(spark: SparkSession, records: DataFrame, work_dir: str, *, once: bool = True) -> DataFrame:
    """Append a stream of log records to ``<work_dir>/table``; returns the table."""
    stream = records.select(*LOG_COLUMNS)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", f"{work_dir}/table")
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    finish((writer.trigger(availableNow=True) if once else writer).start(), once)
    return spark.read.schema(stream.schema).parquet(f"{work_dir}/table")


def call_per_record(spark: SparkSession, src: LogSource, fn: Callable[[dict], object], work_dir: str, *,
                    once: bool = True, dedupe_within: str | None = None) -> DataFrame:
    """Call ``fn`` on every record's decoded payload; ``partition, offset, result`` of the calls that succeeded.

    A record that is not JSON, or on which ``fn`` raises, is skipped. Run again
    with the same ``work_dir``, the reader goes on after the last batch it finished.
    """
    called = apply_per_record(src.records(spark, dedupe_within), fn, distinct=False)
    results = called.where(F.col("error").isNull()).select("partition", "offset", "result")
    writer = (results.writeStream.format("parquet").outputMode("append")
              .option("path", f"{work_dir}/table")
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    finish((writer.trigger(availableNow=True) if once else writer).start(), once)
    return spark.read.schema(results.schema).parquet(f"{work_dir}/table")


# ------------------------------------------------------------------ aggregates

def _listens(spark: SparkSession, src: LogSource, dedupe_within: str | None, fields: list[str], **options) -> DataFrame:
    rows = src.events(spark, ev.LISTEN_EVENT_SCHEMA, fields, dedupe_within, **options)
    return rows.withColumn("event_time", event_time(F.col("ts"))) if "ts" in fields else rows


def start_aggregate(agg: DataFrame, work_dir: str, mode: str, *, once: bool = True,
                    trigger: str | None = None, name: str | None = None,
                    views: dict[str, Callable[[BatchTable], DataFrame]] | None = None,
                    keys: list[str] | None = None) -> tuple[BatchTable, StreamingQuery]:
    """Start a streaming aggregate writing into a :class:`BatchTable`; do not wait.

    ``views`` can be queried by name while the stream runs; every committed
    batch renews them. A table of which only the newest row per ``keys``
    matters is compacted from time to time.
    """
    table = BatchTable(agg.sparkSession, f"{work_dir}/table", agg.schema)
    writer = (agg.writeStream.outputMode(mode).foreachBatch(table.writer(views, keys))
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    if name:
        writer = writer.queryName(name)
    if trigger and not once:
        writer = writer.trigger(processingTime=trigger)
    elif once:
        writer = writer.trigger(availableNow=True)
    return table, writer.start()


def run_aggregate(agg: DataFrame, work_dir: str, mode: str, *, once: bool = True,
                  trigger: str | None = None, name: str | None = None, keys: list[str] | None = None) -> BatchTable:
    """Run a streaming aggregate into a :class:`BatchTable` under ``work_dir`` until the input is used up."""
    table, query = start_aggregate(agg, work_dir, mode, once=once, trigger=trigger, name=name, keys=keys)
    finish(query, once)
    return table


def location_counts(spark: SparkSession, src: LogSource, work_dir: str, *,
                    trigger: str = LOCATION_TRIGGER, dedupe_within: str | None = None) -> DataFrame:
    """Listen events per location, the whole table re-emitted every ``trigger`` (complete mode)."""
    agg = m.location_counts(_listens(spark, src, dedupe_within, ["location"]))
    return run_aggregate(agg, work_dir, "complete", once=False, trigger=trigger,
                         name="location_counts").latest_batch()


def location_count_updates(spark: SparkSession, src: LogSource, work_dir: str, *,
                           dedupe_within: str | None = None) -> DataFrame:
    """Per trigger, only the location counts that changed (update mode), with ``batch_id``."""
    agg = m.location_counts(_listens(spark, src, dedupe_within, ["location"]))
    return run_aggregate(agg, work_dir, "update").appended()


def level_counts(spark: SparkSession, src: LogSource, work_dir: str, *, sliding: bool = False,
                 dedupe_within: str | None = None) -> DataFrame:
    """Window counts per level in update mode; the table holds each window's latest count."""
    lis = _listens(spark, src, dedupe_within, ["ts", "level"])
    agg = win.sliding_level_counts(lis) if sliding else win.tumbling_level_counts(lis)
    keys = ["window_start", "window_end", "level"]
    return run_aggregate(agg, work_dir, "update", keys=keys).latest_per_key(keys)


def watermarked_level_counts(spark: SparkSession, src: LogSource, work_dir: str, *,
                             delay: str = win.WATERMARK_DELAY,
                             dedupe_within: str | None = None) -> DataFrame:
    """Closed one-minute windows per level, each emitted once (append mode, watermark ``delay``)."""
    agg = win.watermarked_level_counts(_listens(spark, src, dedupe_within, ["ts", "level"]), delay)
    return run_aggregate(agg, work_dir, "append").appended().drop("batch_id")


def _counter(counter: str, key: str) -> Callable[[BatchTable], DataFrame]:
    """Reads one counter from the table that holds both."""
    return lambda table: (table.latest_per_key(["counter", "key"]).where(F.col("counter") == counter)
                          .select(F.col("key").alias(key), "songplays"))


PLAY_COUNTERS = {"user_play_counts": _counter("user", "userId"), "artist_play_counts": _counter("artist", "artist")}


def start_play_counters(spark: SparkSession, src: LogSource, work_dir: str, *, once: bool = False,
                        trigger: str | None = None, dedupe_within: str | None = None
                        ) -> tuple[BatchTable, StreamingQuery]:
    """Start the song-play counters per user and per artist and leave them running.

    One query reads and parses every record once and feeds both counters, so
    they always stand at the same record. They can be queried as
    ``user_play_counts`` and ``artist_play_counts`` while the query runs; stop
    it to end them.
    """
    lis = _listens(spark, src, dedupe_within, ["userId", "artist"])
    entries = lis.select(F.explode(F.array(
        F.struct(F.lit("user").alias("counter"), F.col("userId").alias("key")),
        F.struct(F.lit("artist").alias("counter"), F.col("artist").alias("key")))).alias("e")).select("e.*")
    counts = entries.groupBy("counter", "key").agg(F.count("*").alias("songplays"))
    return start_aggregate(counts, f"{work_dir}/counters", "update", once=once, trigger=trigger, name="play_counters",
                           views=PLAY_COUNTERS, keys=["counter", "key"])


def play_counters(spark: SparkSession, src: LogSource, work_dir: str, *,
                  dedupe_within: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both song-play counters after the records that are available now."""
    table, query = start_play_counters(spark, src, work_dir, once=True, dedupe_within=dedupe_within)
    finish(query, True)
    return tuple(read(table) for read in PLAY_COUNTERS.values())


def start_user_song_counts(spark: SparkSession, src: LogSource, work_dir: str, *, once: bool = False,
                           trigger: str | None = None, view: str = "user_song_counts",
                           dedupe_within: str | None = None) -> tuple[BatchTable, StreamingQuery]:
    """Start counting records per payload ``userId``; the counts stay current as ``view``."""
    keep = RECORD_ID + (["timestamp"] if dedupe_within else [])
    users = src.distinct(ev.payload_users(src.read(spark), keep), dedupe_within)
    agg = m.count_by(users, "user_id", count_name="total_songs")
    return start_aggregate(agg, work_dir, "update", once=once, trigger=trigger, name=view, keys=["user_id"],
                           views={view: lambda table: table.latest_per_key(["user_id"])})


def user_song_counts_view(spark: SparkSession, src: LogSource, work_dir: str, *,
                          view: str = "user_song_counts", dedupe_within: str | None = None) -> DataFrame:
    """Records per payload ``userId`` after the records available now, also queryable as ``view``."""
    _, query = start_user_song_counts(spark, src, work_dir, once=True, view=view, dedupe_within=dedupe_within)
    finish(query, True)
    return spark.table(view)


def update_passthrough(spark: SparkSession, src: LogSource, work_dir: str, *,
                       dedupe_within: str | None = None) -> DataFrame:
    """Every parsed, timestamped listen event emitted once in update mode (no aggregate)."""
    rows = _listens(spark, src, dedupe_within, ["ts", "level", "userId"], mode="update").select(
        "partition", "offset", "event_time", "level", "userId")
    return run_aggregate(rows, work_dir, "update").appended().drop("batch_id")


def console(df: DataFrame, mode: str = "append", *, name: str | None = None, truncate: bool = True,
            num_rows: int = 20, checkpoint: str | None = None, trigger: str | None = None,
            once: bool = True) -> StreamingQuery:
    """Print each trigger's rows to the driver's output, optionally untruncated and named."""
    writer = (df.writeStream.format("console").outputMode(mode)
              .option("truncate", str(truncate).lower()).option("numRows", str(num_rows)))
    if name:
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return finish(writer.start(), once)


def deliver(spark: SparkSession, src: LogSource, readers_dir: str, reader: str, *,
            dedupe_within: str | None = None) -> DataFrame:
    """Run reader ``reader`` over what is available now and return what this run delivered.

    Each reader name has its own checkpoint under ``readers_dir``: a known
    reader resumes after the last record it delivered, a new name starts from
    the earliest record. Delivered records are kept per micro-batch, so a run's
    delivery is the batches it committed.
    """
    table = BatchTable(spark, f"{readers_dir}/{reader}/delivered", LOG_SCHEMA)
    before = table.newest_id()
    stream = src.records(spark, dedupe_within).select(*LOG_COLUMNS)
    query = (stream.writeStream.outputMode("append").foreachBatch(table.writer())
             .option("checkpointLocation", f"{readers_dir}/{reader}/checkpoint")
             .trigger(availableNow=True).start())
    finish(query, True)
    delivered = table.appended()
    if before is not None:
        delivered = delivered.where(F.col("batch_id") > before)
    return delivered.drop("batch_id")


# ------------------------------------------------------------------ player metrics and profiles

#: The recommender's metric tables and the payload fields that each needs.
METRICS = {
    "user_interactions": (m.user_interactions, ["user_id", "action_type"]),
    "artist_preferences": (m.artist_preferences, ["user_id", "artist_name", "unit_price", "action_type"]),
    "track_popularity": (m.track_popularity, [*m.TRACK_KEY, "unit_price", "action_type"]),
}


def player_events(spark: SparkSession, src: LogSource, fields: list[str], dedupe_within: str | None = None,
                  **options) -> DataFrame:
    """The named fields of every player action with its score, as a stream."""
    return ev.score_events(src.events(spark, ev.PLAYER_EVENT_SCHEMA, fields, dedupe_within, **options))


def player_metric(spark: SparkSession, src: LogSource, work_dir: str, metric: str, *,
                  dedupe_within: str | None = None) -> DataFrame:
    """``user_interactions``, ``artist_preferences`` or ``track_popularity`` kept in complete mode.

    Each trigger re-publishes the whole filtered, sorted table, so a group whose
    score falls to 0 or below disappears instead of leaving a stale row.
    """
    build, fields = METRICS[metric]
    agg = build(player_events(spark, src, fields, dedupe_within))
    rows = run_aggregate(agg, work_dir, "complete", name=metric).latest_batch()
    order = {"artist_preferences": m.by_artist_score, "track_popularity": m.by_revenue}.get(metric)
    return order(rows) if order else rows


def user_profiles(spark: SparkSession, src: LogSource, work_dir: str, *,
                  dedupe_within: str | None = None) -> DataFrame:
    """Per-user profile (count, score per artist, tracks touched) kept across batches and restarts.

    The state holds totals per user, artist and track, so a very active user is
    spread over many tasks; profiles are put together when the table is read.
    """
    fields = ["user_id", "artist_name", "track_id", "action_type"]
    totals = m.profile_totals(player_events(spark, src, fields, dedupe_within))
    keys = ["user_id", "artist_name", "track_id"]
    return m.profiles(run_aggregate(totals, work_dir, "update", name="user_profiles", keys=keys).latest_per_key(keys))


def quarantine_malformed(spark: SparkSession, sources: list[LogSource], work_dir: str, *,
                         dedupe_within: str | None = None) -> DataFrame:
    """Append unreadable records (with the reason) of each log to its quarantine table.

    Each log has its own table ``<work_dir>/table-<i>`` (a file sink owns its
    folder); the result is their union.
    """
    out = spark.createDataFrame([], "topic string, partition int, offset bigint, reason string, value binary")
    for i, src in enumerate(sources):
        if dedupe_within:
            bad = ev.malformed_records(src.records(spark, dedupe_within), distinct=False)
        else:  # only the few unreadable records have to be remembered
            bad = src.distinct(ev.malformed_records(src.read(spark), distinct=False))
        finish(bad.writeStream.format("parquet").outputMode("append")
               .option("path", f"{work_dir}/table-{i}")
               .option("checkpointLocation", f"{work_dir}/checkpoint-{i}")
               .trigger(availableNow=True).start(), True)
        out = out.unionByName(spark.read.schema(bad.schema).parquet(f"{work_dir}/table-{i}"))
    return out
