import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.operators import events as ev
from cadence.operators import metrics as m
from cadence.operators import running as run
from cadence.operators import windows as win
from cadence.operators.store import compact_change_log, merge_recommendations
from cadence.plans import batch
from cadence.sources.logs import LOG_SCHEMA, read_log
from tests.rule_statements import PLAYER_FIELDS, WEIGHTS, cents_mean, decode, load_strict, read_object, _INVALID


def _records(path):
    rows = {}
    for r in pq.read_table(path).to_pylist():
        rows[(r["topic"], r["partition"], r["offset"])] = r
    return [rows[k] for k in sorted(rows)]


@pytest.fixture(scope="module")
def player_rows(sf01):
    out = []
    for r in _records(f"{sf01}/player_log.parquet"):
        e = read_object(r["value"], PLAYER_FIELDS)
        e.update(partition=r["partition"], offset=r["offset"], score=WEIGHTS.get(e["action_type"], 0))
        out.append(e)
    return out


def test_user_artist_track_metrics(spark, sf01, player_rows):
    events = ev.score_events(ev.parse_player_events(read_log(spark, sf01, "player_log")))
    users = collections.defaultdict(lambda: [0, 0])
    pairs = collections.defaultdict(lambda: [0, 0, []])
    tracks = collections.defaultdict(lambda: [0, 0, []])
    for e in player_rows:
        users[e["user_id"]][0] += 1
        users[e["user_id"]][1] += e["score"]
        p = pairs[(e["user_id"], e["artist_name"])]
        p[0] += 1
        p[1] += e["score"]
        p[2].append(e["unit_price"])
        t = tracks[(e["track_id"], e["track_name"], e["artist_name"], e["album_title"])]
        t[0] += 1
        t[1] += e["score"]
        t[2].append(e["unit_price"])
    got = {r["user_id"]: (r["interaction_count"], r["total_preference_score"])
           for r in m.user_interactions(events).collect()}
    assert got == {u: tuple(v) for u, v in users.items() if v[0] >= 10}
    got = {(r["user_id"], r["artist_name"]): (r["artist_interactions"], r["artist_score"], r["avg_price"])
           for r in m.artist_preferences(events).collect()}
    assert got == {k: (v[0], v[1], cents_mean(v[2])) for k, v in pairs.items() if v[1] > 0}
    rows = m.track_popularity(events).collect()
    got = {(r["track_id"], r["track_name"], r["artist_name"], r["album_title"]):
           (r["total_interactions"], r["popularity_score"], r["avg_price"]) for r in rows}
    assert got == {k: (v[0], v[1], cents_mean(v[2])) for k, v in tracks.items() if v[1] > 0}
    revenue = [r["revenue_score"] for r in rows]
    assert revenue == sorted(revenue, key=lambda x: (x is None, -(x or 0)))


def test_user_profiles(spark, sf01, player_rows):
    events = ev.parse_player_events(read_log(spark, sf01, "player_log"))
    want = {}
    for e in player_rows:
        if e["user_id"] is None:
            continue
        p = want.setdefault(e["user_id"], [0, {}, set()])
        p[0] += 1
        if e["artist_name"] is not None:
            p[1][e["artist_name"]] = p[1].get(e["artist_name"], 0) + e["score"]
        if e["track_id"] is not None:
            p[2].add(e["track_id"])
    got = {r["user_id"]: [r["interaction_count"], dict(r["artist_scores"]), r["seen_track_ids"]]
           for r in m.user_profiles(events).collect()}
    assert got == {u: [c, a, sorted(s)] for u, (c, a, s) in want.items()}


@pytest.mark.parametrize("block", [run.DEFAULT_OFFSET_BLOCK, 3])
def test_running_counts(spark, sf01, block):
    lis = ev.parse_listen_events(read_log(spark, sf01, "listen_log"), keep=["timestamp"])
    rows = sorted(lis.select("partition", "offset", "userId", "artist", "timestamp").collect(),
                  key=lambda r: (r["partition"], r["offset"]))
    seen = collections.Counter()
    want = {}
    for r in rows:
        seen[r["userId"]] += 1
        want[(r["partition"], r["offset"])] = seen[r["userId"]]
    got = {(r["partition"], r["offset"]): r["running_count"]
           for r in run.running_user_count(lis, block_size=block).collect()}
    assert got == want
    seen = collections.Counter()
    want = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        seen[r["artist"]] += 1
        want[(r["partition"], r["offset"])] = seen[r["artist"]]
    got = {(r["partition"], r["offset"]): r["running_count"]
           for r in run.running_artist_count(lis, block_seconds=1 if block == 3 else 60).collect()}
    assert got == want
    plays = {r["artist"]: r["songplays"] for r in m.artist_play_counts(lis).collect()}
    assert max(want.values()) == max(plays.values())


def test_window_counts(spark, sf001):
    lis = ev.parse_listen_events(read_log(spark, sf001, "listen_log"))
    n = lis.where(F.col("event_time").isNotNull()).count()
    tumbling = win.tumbling_level_counts(lis)
    sliding = win.sliding_level_counts(lis)
    assert tumbling.agg(F.sum("count")).first()[0] == n
    assert sliding.agg(F.sum("count")).first()[0] == 2 * n
    for r in tumbling.collect():
        assert r["window_start"].timestamp() % 60 == 0
        assert (r["window_end"] - r["window_start"]).total_seconds() == 60
    for r in sliding.collect():
        assert r["window_start"].timestamp() % 30 == 0


def test_json_user_counts(spark, sf01):
    raw = _records(f"{sf01}/listen_log.parquet")
    want_known = collections.Counter()
    want_any = collections.Counter()
    for r in raw:
        obj = load_strict(decode(r["value"]))
        if obj is _INVALID:
            continue
        u = obj.get("userId") if isinstance(obj, dict) else None
        if isinstance(u, str):
            text = u
        elif u is None:
            text = None
        else:
            text = json.dumps(u)
        want_any[text] += 1
        if isinstance(u, (str, int)) and not isinstance(u, bool) and text != "":
            want_known[text] += 1
    from cadence.plans import batch
    got = {r["userId"]: r["songplays"] for r in batch.known_user_play_counts(spark, sf01).collect()}
    assert got == dict(want_known)
    got = {r["user_id"]: r["total_songs"] for r in batch.user_song_counts(spark, sf01).collect()}
    assert got == dict(want_any)


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_compaction_and_merge(spark):
    # Change-log records made up for this test.
    def rec(u, t):
        return json.dumps({"user_id": u, "track_id": t, "track_name": "x", "artist_name": "a",
                           "album_title": "b", "unit_price": 0.99, "score": 4.0,
                           "generated_at": "2025-01-01T00:00:00+00:00"}).encode()
    rows = [(b"u1", rec("u1", 1), "recs", 0, 0, None), (b"u1", rec("u1", 2), "recs", 0, 1, None),
            (b"u2", rec("u2", 3), "recs", 1, 0, None), (b"u2", None, "recs", 1, 1, None),
            (b"u3", b"{'bad'", "recs", 1, 2, None), (b"u1", rec("u1", 2), "recs", 0, 1, None)]
    store = compact_change_log(_log(spark, rows))
    got = {r["user_id"]: r["track_id"] for r in store.collect()}
    assert got == {"u1": 2, "u3": None}
    changes = spark.createDataFrame([("u3", 7, "t", "a", "b", 1.29, 5.0), ("u4", 8, "t", "a", "b", 0.0, 3.0)],
                                    "user_id string, track_id int, track_name string, artist_name string, "
                                    "album_title string, unit_price double, score double")
    stamp = F.lit("2025-03-20T00:00:00+00:00")
    once = merge_recommendations(store, changes, stamp)
    twice = merge_recommendations(once, changes, stamp)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["user_id"]: (r["track_id"], r["generated_at"]) for r in once.collect()}
    assert got == {"u1": (2, "2025-01-01T00:00:00+00:00"), "u3": (7, "2025-03-20T00:00:00+00:00"),
                   "u4": (8, "2025-03-20T00:00:00+00:00")}


def test_published_events_are_one_per_catalog_action_in_key_order(spark, sf001, scratch):
    got = batch.published_player_events(spark, sf001, work_dir=scratch)
    actions = batch.enrich_player_events(spark, sf001).where("user_id is not null")
    want = {(r["partition"], r["offset"]): r for r in actions.collect()}
    rows = got.withColumn("file", F.input_file_name()).collect()
    assert {(r["partition"], r["offset"]) for r in rows} == set(want) and len(rows) == len(want)
    files, last = {}, {}
    for r in rows:
        key, event = bytes(r["key"]).decode(), json.loads(bytes(r["value"]))
        action = want[r["partition"], r["offset"]]
        assert key == event["user_id"] == action["user_id"]
        assert list(event)[:8] == ["user_id", "track_id", "track_name", "artist_name", "album_title",
                                   "track_length_ms", "unit_price", "action_type"]
        assert (event["track_id"], event["track_name"]) == (action["track_id"], action["track_name"])
        assert files.setdefault(key, r["file"]) == r["file"]
        assert last.get(key, (-1, -1)) < (r["partition"], r["offset"])
        last[key] = (r["partition"], r["offset"])
