"""Hand-built cases of listener histories and user callbacks. All payloads are made up for the tests."""

import json

from cadence.operators import listeners
from cadence.operators.callbacks import song_line
from cadence.operators.health import stream_health
from cadence.sources.logs import LOG_SCHEMA
from cadence.streaming import jobs

MIDNIGHT = 1741046400  # 2025-03-04 00:00 UTC


def log_of(spark, *payloads):
    """A log with one payload per offset; bytes are taken as they are."""
    return spark.createDataFrame([(None, p if isinstance(p, bytes) else json.dumps(p).encode(), "t", 0, at, None)
                                  for at, p in enumerate(payloads)], LOG_SCHEMA)


def event(page="NextSong", item=0, **more):
    return {"ts": MIDNIGHT, "page": page, "userId": "1", "sessionId": 5, "itemInSession": item, **more}


def test_feedback_belongs_to_the_song_that_was_playing(spark):
    log = log_of(spark, event("Thumbs Up", 0), event(item=1, song="x", artist="A"), event("Thumbs Up", 1, ts=1),
                 event("Thumbs Down", 2), event("Thumbs Down", 2), event(item=3, song="y"), event("Add to Playlist", 4),
                 event(item=5, song="z", artist="A"), event(item=5, song="x", artist="A"), event("Add to Playlist", 9))
    got = {r.song: tuple(r)[2:] for r in listeners.song_feedback(log).collect()}
    assert got == {"x": (2, 0, 1, 1), "z": (1, 0, 0, 0)}


def test_spell_goes_on_over_midnight_and_takes_late_records(spark):
    level = lambda at, name, **more: event(ts=MIDNIGHT + at, level=name, **more)
    log = log_of(spark, level(90_000, "free"), level(-5, "paid"), level(7, "paid", page="Home"), level(-9, "free"))
    spells = listeners.subscription_history(log).orderBy("spell").collect()
    assert [tuple(r)[1:3] + tuple(r)[5:] for r in spells] == [(1, "free", 1, 1), (2, "paid", 2, 1), (3, "free", 1, 1)]
    assert [r.valid_to for r in spells] == [spells[1].valid_from, spells[2].valid_from, None]


def test_sessions_open_at_once(spark):
    spans = [("a", -100, 100), ("a", 50, 200_000), ("a", 100, 150), ("a", 190_000, 190_000),
             ("b", 0, 10), ("b", 10, 20), ("c", 0, 10), ("c", 11, 20), ("d", None, None)]
    sessions = spark.createDataFrame(spans, "userId string, s long, e long").selectExpr(
        "userId", f"timestamp_seconds(s + {MIDNIGHT}) started_at", f"timestamp_seconds(e + {MIDNIGHT}) ended_at")
    got = {r[0]: tuple(r)[1:] for r in listeners.account_sharing(sessions).selectExpr(
        "userId", "session_count", "peak_sessions", f"unix_seconds(peak_at) - {MIDNIGHT}", "shared_seconds").collect()}
    assert got == {"a": (4, 3, 100, 100), "b": (2, 2, 10, 0)}


def test_health_of_an_empty_log(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert stream_health(empty, empty).count() == 0


def test_callback_resumes_and_skips_failures(spark, scratch):
    song = lambda name, artist="A": {"song": name, "artist": artist}
    first = log_of(spark, song("x"), b"{bad", song(""), song("y", None), [1], b'{"song": "a", "song": "b", "artist": "A"}')
    more = log_of(spark, song("x"), b'{"song": "n", "artist": "A", "v": NaN}', *[b"\xff"] * 5,
                  b'{"song": "\\ud800", "artist": "A"}', song("late"))
    run = lambda: {r.offset: r.result for r in jobs.call_per_record(
        spark, jobs.LogSource(f"{scratch}/log"), song_line, f"{scratch}/reader").collect()}
    first.union(first.limit(1)).write.parquet(f"{scratch}/log")
    assert run() == {0: "x by A", 2: " by A", 5: "b by A"}
    more.where("offset > 5 or offset = 0").write.mode("append").parquet(f"{scratch}/log")
    assert run() == {0: "x by A", 2: " by A", 5: "b by A", 8: "late by A"}
    assert spark.read.parquet(f"{scratch}/reader/table").count() == 4
