import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.operators import events as ev
from cadence.operators import recommend as rec
from cadence.operators.store import compact_change_log
from cadence.plans import batch, streams
from cadence.sources.catalog import load_catalog
from cadence.sources.logs import read_log
from cadence.streaming import jobs, recommender
from cadence.streaming.recommender import run_recommender


def _split(path, folder, parts, repeat_first=0):
    """Write the log as ``parts`` files in offset order; the last file repeats some early rows."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(path).sort_by([("partition", "ascending"), ("offset", "ascending")])
    n = table.num_rows
    step = (n + parts - 1) // parts
    names = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1 and repeat_first:
            chunk = pa.concat_tables([chunk, table.slice(0, repeat_first)])
        name = f"{folder}/part-{i:03d}.parquet"
        names.append((name, chunk))
    return names


def _rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_landing_survives_restarts(spark, sf01, scratch):
    src_dir, work = f"{scratch}/src", f"{scratch}/land"
    files = _split(f"{sf01}/listen_log.parquet", src_dir, 3, repeat_first=25)
    src = jobs.LogSource(source=src_dir)
    for name, chunk in files:
        pq.write_table(chunk, name)
        landed = jobs.land_listen_events(spark, src, work)
    want = ev.parse_listen_events(read_log(spark, sf01, "listen_log"))
    cols = ["partition", "offset", "userId", "ts", "artist", "status"]
    assert _rows(landed, cols) == _rows(want, cols)


def test_logs_stored_as_folders_are_read_whole(spark, sf001, scratch):
    for log in ("listen_log", "player_log"):
        for name, chunk in _split(f"{sf001}/{log}.parquet", f"{scratch}/{log}.parquet", 3, repeat_first=5):
            pq.write_table(chunk, name)
    place = ["partition", "offset"]
    for job in (streams.topic_read, streams.listen_event_landing, streams.player_event_landing,
                streams.malformed_quarantine, streams.location_counts):
        cols = ["location", "count"] if job is streams.location_counts else place
        found, want = (_rows(job(spark, folder), cols) for folder in (scratch, sf001))
        assert found == want and found, job.__name__
    assert streams.topic_read(spark, scratch, start="latest").count() == 0


def test_an_empty_log_lands_as_an_empty_table(spark, scratch):
    os.makedirs(f"{scratch}/listen_log.parquet")
    assert streams.listen_event_landing(spark, scratch).count() == 0


def test_copies_are_dropped_across_triggers_and_restarts(spark, scratch):
    edge = jobs.SEEN_BLOCK
    # Record ids made up for the test: copies in one file, in later files and on both sides of a block's edge.
    files = [[("a", 0, 0), ("a", 0, 0), ("a", 0, edge - 1), ("a", 1, 0), (None, None, None)],
             [("a", 0, edge), ("a", 0, edge - 1), ("b", 0, 0), (None, None, None), ("a", None, 5)],
             [("a", 0, edge), ("a", 0, 3 * edge), ("a", 0, 0), ("a", None, 5), ("a", 0, None), ("a", 0, None)]]
    src = jobs.LogSource(source=f"{scratch}/src", max_files_per_trigger=1)
    for rows in files:
        log = spark.createDataFrame([(None, b"x", *r, None) for r in rows], jobs.LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        landed = jobs.read_records(spark, src, f"{scratch}/reader")
    got = [tuple(r) for r in landed.select("topic", "partition", "offset").collect()]
    assert len(got) == len(set(got)) and set(got) == {r for rows in files for r in rows}
    assert landed.filter("value = X'78' and key is null").count() == len(got)


def test_streaming_recommender_matches_batch(spark, sf01, scratch):
    src_dir, work = f"{scratch}/src", f"{scratch}/app"
    files = _split(f"{sf01}/player_log.parquet", src_dir, 4, repeat_first=10)
    src = jobs.LogSource(source=src_dir, max_files_per_trigger=1)
    catalog = load_catalog(spark, sf01)
    stored = compact_change_log(read_log(spark, sf01, "pick_log"))
    for name, chunk in files[:2]:
        pq.write_table(chunk, name)
    run_recommender(spark, src, catalog, stored, work, compact_every=2)  # first run, then a restart
    for name, chunk in files[2:]:
        pq.write_table(chunk, name)
    out = run_recommender(spark, src, catalog, stored, work, compact_every=2)
    want = batch.recommendation_store_upsert(spark, sf01)
    cols = ["user_id", "track_id", "track_name", "artist_name", "album_title", "unit_price", "score"]
    assert _rows(out["store"], cols) == _rows(want, cols)
    latest = {r["user_id"] for r in batch.recommend_latest(spark, sf01).collect()}
    kept = {r["user_id"]: r["generated_at"] for r in stored.collect() if r["user_id"] not in latest}
    got = {r["user_id"]: r["generated_at"] for r in out["store"].collect()}
    assert all(got[u] == g for u, g in kept.items())
    ui = out["user_interactions"]
    assert _rows(ui, ["user_id", "interaction_count"]) == _rows(batch.user_interactions(spark, sf01),
                                                                ["user_id", "interaction_count"])


def _listen_file(path, rows, first_offset):
    # Listen payloads made up for the watermark trace.
    values = [json.dumps({"ts": int(t.timestamp()), "level": lvl}).encode() for t, lvl in rows]
    n = len(values)
    table = pa.table({"key": pa.array([b"u"] * n, pa.binary()), "value": pa.array(values, pa.binary()),
                      "topic": pa.array(["l"] * n), "partition": pa.array([0] * n, pa.int32()),
                      "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
                      "timestamp": pa.array([dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)] * n,
                                            pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, path)


def test_watermark_trace(spark, scratch):
    src_dir, work = f"{scratch}/src", f"{scratch}/wm"
    os.makedirs(src_dir)
    def t(h, m, s):
        return dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)
    batches = [[(t(0, 0, 10), "free"), (t(0, 0, 40), "free"), (t(0, 1, 10), "paid")],
               [(t(0, 4, 0), "free")],
               [(t(0, 0, 50), "free"), (t(0, 4, 10), "paid")],
               [(t(0, 0, 55), "free"), (t(0, 10, 0), "free")]]
    offset = 0
    for i, rows in enumerate(batches):
        _listen_file(f"{src_dir}/b{i}.parquet", rows, offset)
        offset += len(rows)
    # One query taking one file per trigger: late rows are filtered with the
    # previous trigger's watermark, windows close with the current one.
    src = jobs.LogSource(source=src_dir, max_files_per_trigger=1)
    out = jobs.watermarked_level_counts(spark, src, work)
    emitted = sorted((r["window_start"].strftime("%H:%M"), r["level"], r["count"]) for r in out.collect())
    assert emitted == [("00:00", "free", 3), ("00:01", "paid", 1), ("00:04", "free", 1), ("00:04", "paid", 1)]


def test_counters_and_views(spark, sf001, scratch):
    src = jobs.LogSource(source=sf001, table="listen_log.parquet")
    users, artists = jobs.play_counters(spark, src, f"{scratch}/counters")
    lis = ev.parse_listen_events(read_log(spark, sf001, "listen_log"))
    assert _rows(users, ["userId", "songplays"]) == _rows(
        lis.groupBy("userId").agg(F.count("*").alias("songplays")), ["userId", "songplays"])
    assert spark.table("artist_play_counts").count() == lis.select("artist").distinct().count()
    loc = jobs.location_counts(spark, src, f"{scratch}/loc")
    assert _rows(loc, ["location", "count"]) == _rows(
        lis.groupBy("location").agg(F.count("*").alias("count")), ["location", "count"])


def test_running_counters_can_be_queried(spark, sf001, scratch):
    src_dir = f"{scratch}/src"
    files = _split(f"{sf001}/listen_log.parquet", src_dir, 2)
    _, counters = jobs.start_play_counters(spark, jobs.LogSource(source=src_dir), f"{scratch}/counters")
    songs, songs_query = jobs.start_user_song_counts(spark, jobs.LogSource(source=src_dir), f"{scratch}/songs")
    queries = [songs_query, counters]
    try:
        for name, chunk in files:
            pq.write_table(chunk, f"{scratch}/arriving")
            os.rename(f"{scratch}/arriving", name)  # a file lands whole
            for query in queries:
                query.processAllAvailable()
            assert all(query.isActive for query in queries)
            lis = ev.parse_listen_events(spark.read.parquet(src_dir))
            assert _rows(spark.table("user_play_counts"), ["userId", "songplays"]) == _rows(
                lis.groupBy("userId").agg(F.count("*").alias("songplays")), ["userId", "songplays"])
            assert spark.table("artist_play_counts").agg(F.sum("songplays")).first()[0] == lis.count()
            assert spark.table("user_song_counts").agg(F.sum("total_songs")).first()[0] == ev.drop_malformed(
                spark.read.parquet(src_dir)).count()
    finally:
        for query in queries:
            query.stop()


def test_profiles_keep_no_python_state(spark, sf001, scratch):
    from cadence.operators import metrics as m

    totals = m.profile_totals(ev.parse_player_events(read_log(spark, sf001, "player_log")))
    assert "Python" not in m.profiles(totals)._jdf.queryExecution().toString()


def test_stream_tables_equal_batch(spark, odd_dir, scratch):
    from cadence.plans import streams

    for name, cols in [("user_interactions", ["user_id", "interaction_count", "total_preference_score"]),
                       ("artist_preferences", ["user_id", "artist_name", "artist_score", "avg_price"]),
                       ("track_popularity", ["track_id", "track_name", "popularity_score", "revenue_score"]),
                       ("malformed_quarantine", ["topic", "partition", "offset", "reason"]),
                       ("user_profiles", ["user_id", "interaction_count", "seen_track_ids"])]:
        got = getattr(streams, name)(spark, odd_dir, work_dir=f"{scratch}/{name}")
        want = getattr(batch, name)(spark, odd_dir)
        assert _rows(got, cols) == _rows(want, cols), name


def test_topic_read_from_latest(spark, sf001, scratch):
    from cadence.plans import streams

    src_dir = f"{scratch}/src"
    files = _split(f"{sf001}/player_log.parquet", src_dir, 2)
    pq.write_table(files[0][1], f"{src_dir}/player_log-0.parquet")
    work = f"{scratch}/reader"
    first = streams.topic_read(spark, src_dir, table="player_log-*", start="latest", work_dir=work)
    assert first.count() == 0
    pq.write_table(files[1][1], f"{src_dir}/player_log-1.parquet")
    second = streams.topic_read(spark, src_dir, table="player_log-*", start="latest", work_dir=work)
    got = {(r["partition"], r["offset"]) for r in second.collect()}
    early = files[0][1].to_pylist()
    end = {}
    for r in early:
        end[r["partition"]] = max(end.get(r["partition"], -1), r["offset"])
    want = {(r["partition"], r["offset"]) for r in files[1][1].to_pylist()
            if r["offset"] > end.get(r["partition"], -1)}
    assert got == want


def test_oversized_catalog_is_refused(spark, sf001, scratch):
    src = jobs.LogSource(source=f"{sf001}/player_log.parquet")
    stored = compact_change_log(read_log(spark, sf001, "pick_log"))
    with pytest.raises(ValueError, match="at most 1 can be sent"):
        run_recommender(spark, src, load_catalog(spark, sf001), stored, f"{scratch}/app", max_catalog_tracks=1)


def test_failed_read_of_a_store_surfaces(spark, scratch):
    from cadence.streaming.sinks import BatchTable

    table = BatchTable(spark, f"{scratch}/store", spark.createDataFrame([], "user_id string, track_id int").schema)
    assert table.appended().count() == 0
    # A committed batch whose rows cannot be read.
    spark.createDataFrame([(0,)], "batch_id long").write.parquet(f"{scratch}/store/_commits")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.compact(["user_id"], 1)
    assert [r[0] for r in table.committed_ids().collect()] == [0]


def test_leaderboards_stay_sorted(spark, sf001, scratch):
    src = jobs.LogSource(source=sf001, table="player_log.parquet")
    for metric, column in (("artist_preferences", "artist_score"), ("track_popularity", "revenue_score")):
        rows = [r[column] for r in jobs.player_metric(spark, src, f"{scratch}/{metric}", metric).collect()]
        known = [x for x in rows if x is not None]
        assert known == sorted(known, reverse=True) and rows[:len(known)] == known


def test_batch_table_commits_retries_and_compaction(spark, scratch):
    from cadence.streaming.sinks import BatchTable

    table = BatchTable(spark, f"{scratch}/store")
    schema = "user_id string, track_id int"
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), -1)
    table.write(spark.createDataFrame([("a", 3)], schema), 0)
    table.write(spark.createDataFrame([("a", 99)], schema), 0)  # retry of a committed batch: skipped
    assert sorted(map(tuple, table.latest_per_key(["user_id"]).collect())) == [("a", 3), ("b", 2)]
    table.compact(["user_id"], 1)
    table.write(spark.createDataFrame([("c", 4)], schema), 2)
    assert table.appended().agg(F.min("batch_id")).first()[0] == 1
    assert sorted(map(tuple, table.latest_per_key(["user_id"]).collect())) == [("a", 3), ("b", 2), ("c", 4)]


class _Entries(dict):
    """State of one user in memory, noting which entries are written."""

    def __init__(self):
        super().__init__()
        self.written = []

    def exists(self):
        return () in self

    def update(self, value):
        self[()] = value

    def get(self, key=()):
        return self[key]

    def updateValue(self, key, value):
        self.written.append(key)
        self[key] = value

    def getValue(self, key):
        return self[key] if key in self else None

    def containsKey(self, key):
        return key in self

    def iterator(self):
        return iter(list(self.items()))


def test_picks_write_only_changed_entries(monkeypatch):
    kept = {}

    class Handle:
        def getMapState(self, name, *schemas):
            return kept.setdefault(name, _Entries())

        getValueState = getMapState

    # Actions made up for the test: (offset, artist, track, score).
    def send(*actions):
        rows = pd.DataFrame([("t", 0, *a) for a in actions],
                            columns=["topic", "partition", "offset", "artist_name", "track_id", "action_score"])
        for entries in kept.values():
            entries.written.clear()
        return [tuple(r) for out in picks.handleInputRows(("u",), iter([rows]), None) for r in out.to_numpy()]

    offers = {"a": np.array([1, 2, 3]), "b": np.array([7, 8])}
    monkeypatch.setattr(recommender, "read_offers", lambda folder: offers)
    picks = recommender.UserPicks("offers", drop_copies=True, min_count=2)
    picks.init(Handle())
    assert send((0, "a", 1, 2), (1, "b", None, 1)) == [("u", 2, 2, "a", 2)]
    assert send((1, "b", None, 1), (0, "a", 1, 2)) == []  # copies
    assert send((40_000, "b", 7, 3), (40_000, "b", 7, 3)) == [("u", 3, 8, "b", 4)]
    assert kept["artists"].written == [("b",)] and kept["tracks"].written == [(7,)]
    assert kept["records"].written == [("t", 0, 1)]
    offers["b"] = np.array([7])  # the catalog no longer has track 8
    assert send((40_001, None, None, 0)) == [("u", 4, 2, "a", 2)]
