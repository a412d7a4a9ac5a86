"""The recommender application on a stream of player actions.

Four queries read the player log from its earliest record:

* the recommender: per-user state updated event by event in arrival order;
  after every event from the 10th on the rule picks a track, and the user's
  last pick of the micro-batch is upserted into the recommendation store (a
  :class:`BatchTable`, idempotent per batch);
* ``user_interactions``, ``artist_preferences`` and ``track_popularity`` in
  complete mode, re-published on every trigger.

A user's state has one entry per artist (score, first position and a pointer
into the artist's price-ranked tracks), one per track touched and one per
block of log offsets, so a micro-batch writes only what its events change.

The store starts from the earlier run's stored recommendations (written
once as batch -1). All state is checkpointed under ``work_dir``, so stops
and restarts neither re-count nor lose events, and the final store does not
depend on how records are split into micro-batches.

The price-ranked catalog is written once per start and read by every Python
worker; a catalog larger than ``max_catalog_tracks`` is refused.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cadence.functions.prices import price_or_zero
from cadence.functions.timefields import iso_utc
from cadence.operators import events as ev
from cadence.operators import metrics as m
from cadence.operators.recommend import ranked_catalog
from cadence.session import new_work_dir, ship_package
from cadence.sources.logs import RECORD_ID
from cadence.streaming.jobs import (METRICS, SEEN_BLOCK, LogSource, finish, player_events, start_aggregate,
                                    rocksdb_state)
from cadence.streaming.sinks import BatchTable

MAX_CATALOG_TRACKS = 5_000_000  # largest catalog that every Python worker holds

_PICK = "user_id string, n bigint, track_id bigint, artist_name string, score bigint"


def write_offers(catalog: DataFrame, folder: str) -> None:
    """Write every artist's track ids in offer order to ``folder``."""
    (ranked_catalog(catalog).where(F.col("artist_name").isNotNull()).groupBy("artist_name")
     .agg(F.sort_array(F.collect_list(F.struct("price_rank", F.col("track_id").cast("long").alias("track_id")))).alias("t"))
     .select("artist_name", F.col("t.track_id").alias("tracks")).write.parquet(folder))


@lru_cache(maxsize=1)
def read_offers(folder: str) -> dict[str, np.ndarray]:
    """``artist name → track ids in offer order``, read once per Python worker."""
    system, root = fs.FileSystem.from_uri(folder)
    table = pq.read_table(root, filesystem=system)
    offers = {}
    for batch in table.to_batches():
        lists = batch.column("tracks")
        tracks, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        offers.update((name, tracks[a:b]) for name, a, b in
                      zip(batch.column("artist_name").to_pylist(), ends[:-1], ends[1:], strict=True))
    return offers


class UserPicks(StatefulProcessor):
    """Keeps one user's scores and touched tracks; emits the last pick of each micro-batch.

    The user's artists with a positive score and an unseen track left sit in a
    heap ordered by (score desc, first position) whose outdated entries are
    skipped, and each artist's offer is a pointer into its price-ranked tracks
    that only moves forward; an event costs O(log artists).

    With ``drop_copies`` records that the user's state already holds are
    ignored; it keeps two bytes for each.
    """

    def __init__(self, offers: str, drop_copies: bool, min_count: int = m.MIN_INTERACTIONS):
        self.offers, self.drop_copies, self.min_count = offers, drop_copies, min_count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "count long")
        self.artists = handle.getMapState("artists", "artist string", "score long, first long, pointer long")
        self.tracks = handle.getMapState("tracks", "track_id long", "touched boolean")
        self.records = handle.getMapState("records", "topic string, partition int, block long", "places binary")

    def close(self) -> None:
        pass

    def _new_records(self, rows: pd.DataFrame) -> pd.DataFrame:
        """``rows`` without copies of each other or of records in the state, which then holds them all."""
        rows = rows.drop_duplicates(RECORD_ID)
        new = []
        for (topic, partition, block), part in rows.groupby(
                ["topic", "partition", rows["offset"] // SEEN_BLOCK], dropna=False, sort=False):
            key = (None if pd.isna(topic) else topic, None if pd.isna(partition) else int(partition), int(block))
            held = self.records.getValue(key)
            seen = np.frombuffer(held[0], np.uint16) if held else np.zeros(0, np.uint16)
            place = (part["offset"].to_numpy(np.int64) % SEEN_BLOCK).astype(np.uint16)
            fresh = ~np.isin(place, seen)
            if fresh.any():
                self.records.updateValue(key, (np.concatenate([seen, place[fresh]]).tobytes(),))
                new.append(part[fresh])
        return pd.concat(new) if new else rows.iloc[:0]

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows), ignore_index=True)
        if self.drop_copies:
            events = self._new_records(events)
        if events.empty:
            return
        events = events.sort_values(["partition", "offset"])
        offers = read_offers(self.offers)
        count = self.count.get()[0] if self.count.exists() else 0
        artists = {name[0]: list(entry) for name, entry in self.artists.iterator()}
        touched: dict[int, bool] = {}  # tracks whose state is known by now
        version = dict.fromkeys(artists, 0)
        offered_by: dict[int, list[str]] = {}
        heap: list[tuple] = []
        changed = set()

        def is_touched(track: int) -> bool:
            if track not in touched:
                touched[track] = self.tracks.containsKey((track,))
            return touched[track]

        def queue(artist: str) -> None:
            score, first, pointer = artists[artist]
            version[artist] += 1
            given = offers.get(artist, ())
            if pointer < len(given):
                offered_by.setdefault(int(given[pointer]), []).append(artist)
                if score > 0:
                    heapq.heappush(heap, (-score, first, artist, version[artist]))

        def move_on(artist: str) -> None:
            """Move the artist's offer past touched tracks and queue it anew."""
            given, entry = offers.get(artist, ()), artists[artist]
            while entry[2] < len(given) and is_touched(int(given[entry[2]])):
                entry[2] += 1
            changed.add(artist)
            queue(artist)

        def best() -> str | None:
            while heap:
                artist = heap[0][2]
                if heap[0][3] != version[artist]:
                    heapq.heappop(heap)
                elif is_touched(int(offers[artist][artists[artist][2]])):  # the catalog changed since the last run
                    move_on(artist)
                else:
                    return artist
            return None

        for artist in artists:
            queue(artist)
        new_tracks, last = set(), None
        for artist, track, score in zip(*(events[c].to_numpy(dtype=object) for c in
                                          ("artist_name", "track_id", "action_score")), strict=True):
            count += 1
            moved = set()
            if not pd.isna(artist):
                if artist not in artists:
                    artists[artist], version[artist] = [0, count, 0], 0
                artists[artist][0] += int(score)
                moved.add(artist)
            if not pd.isna(track) and int(track) not in new_tracks:
                new_tracks.add(int(track))
                touched[int(track)] = True
                moved.update(offered_by.pop(int(track), []))
            for name in moved:
                move_on(name)
            chosen = best() if count >= self.min_count else None
            if chosen is not None:
                last = count, int(offers[chosen][artists[chosen][2]]), chosen, artists[chosen][0]

        self.count.update((count,))
        for artist in changed:
            self.artists.updateValue((artist,), tuple(artists[artist]))
        for track in new_tracks:
            self.tracks.updateValue((track,), (True,))
        if last is not None:
            yield pd.DataFrame([(key[0], *last)], columns=["user_id", "n", "track_id", "artist_name", "score"])


def _store_rows(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    details = catalog.select("track_id", "track_name", "album_title", F.col("unit_price").alias("_p"))
    return (picks.join(details, "track_id", "inner")
            .select("user_id", F.col("track_id").cast("int").alias("track_id"), "track_name",
                    "artist_name", "album_title", price_or_zero(F.col("_p")).alias("unit_price"),
                    F.col("score").cast("double").alias("score"),
                    iso_utc(F.current_timestamp()).alias("generated_at")))


def start_recommender(spark: SparkSession, player: LogSource, catalog: DataFrame,
                      stored: DataFrame, work_dir: str, *, once: bool = False,
                      dedupe_within: str | None = None,
                      max_catalog_tracks: int = MAX_CATALOG_TRACKS,
                      compact_every: int = 100) -> tuple[dict[str, BatchTable], list[StreamingQuery]]:
    """Start the four queries and leave them running; returns their tables and the queries.

    While they run, the views ``recommendations``, ``user_interactions``,
    ``artist_preferences`` and ``track_popularity`` hold the current tables;
    ``spark.streams.awaitAnyTermination()`` waits until a query ends.
    Micro-batch ``b`` is stored as store batch ``2b``; every ``compact_every``
    micro-batches the store is compacted into batch ``2b + 1``.
    """
    ship_package(spark)
    store = BatchTable(spark, f"{work_dir}/store")
    if not store.is_committed(-1):
        store.write(stored, -1)

    fields = ["user_id", "artist_name", "track_id", "action_type"]
    if dedupe_within:
        actions = player_events(spark, player, fields, dedupe_within)
    else:  # the state of each user drops copies
        actions = ev.score_events(ev.payload_fields(player.read(spark), ev.PLAYER_EVENT_SCHEMA, fields, RECORD_ID))
    known = actions.where(F.col("user_id").isNotNull()).select(
        "user_id", *RECORD_ID, "artist_name", F.col("track_id").cast("long").alias("track_id"), "action_score")

    tracks = catalog.count()
    if tracks > max_catalog_tracks:
        raise ValueError(f"the catalog has {tracks} tracks; at most {max_catalog_tracks} can be sent to every executor")
    offers = new_work_dir(spark, "offers")
    write_offers(catalog, offers)
    picks = known.groupBy("user_id").transformWithStateInPandas(
        UserPicks(offers, not (dedupe_within or player.unique_records)), _PICK, "append", "None")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write(_store_rows(batch, catalog), 2 * batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            store.compact(["user_id"], 2 * batch_id + 1)
        store.latest_per_key(["user_id"]).createOrReplaceTempView("recommendations")

    store.latest_per_key(["user_id"]).createOrReplaceTempView("recommendations")
    writer = (picks.writeStream.outputMode("append")
              .foreachBatch(upsert)
              .queryName("recommender").option("checkpointLocation", f"{work_dir}/checkpoint"))
    with rocksdb_state(spark):
        queries = [(writer.trigger(availableNow=True) if once else writer).start()]

    # The three metric tables are separate queries over the same log, started
    # together with the recommender and re-published in complete mode.
    tables = {"store": store}
    for name, (build, fields) in METRICS.items():
        table = build(player_events(spark, player, fields, dedupe_within))
        tables[name], query = start_aggregate(table, f"{work_dir}/{name}", "complete", once=once, name=name,
                                              views={name: _PUBLISHED[name]})
        queries.append(query)
    return tables, queries


_PUBLISHED = {
    "store": lambda table: table.latest_per_key(["user_id"]),
    "user_interactions": lambda table: table.latest_batch(),
    "artist_preferences": lambda table: m.by_artist_score(table.latest_batch()),
    "track_popularity": lambda table: m.by_revenue(table.latest_batch()),
}


def run_recommender(spark: SparkSession, player: LogSource, catalog: DataFrame,
                    stored: DataFrame, work_dir: str, **options) -> dict[str, DataFrame]:
    """The store and the three published tables after the records available now.

    ``options`` are those of :func:`start_recommender`.
    """
    tables, queries = start_recommender(spark, player, catalog, stored, work_dir, once=True, **options)
    for query in queries:
        finish(query, True)
    return {name: _PUBLISHED[name](table) for name, table in tables.items()}
