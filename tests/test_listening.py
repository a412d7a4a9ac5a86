"""Warehouse, learnt recommendations and the splitting of very active users. Payloads are made up for the tests."""

import json
import os
from collections import Counter, defaultdict

import duckdb

from cadence.operators import listening, taste
from cadence.operators import recommend as rec
from cadence.plans import batch, warehouse
from cadence.session import materialize
from cadence.sources.catalog import load_catalog, read_catalog_tables
from cadence.sources.logs import LOG_SCHEMA


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def log_of(spark, *records):
    """A log of ``(partition, offset, payload)``."""
    return spark.createDataFrame([(None, json.dumps(p).encode(), "t", part, at, None) for part, at, p in records],
                                 LOG_SCHEMA)


def play(song, ts=1741000000, **more):
    return {"ts": ts, "page": "NextSong", "song": song, "artist": "A", "userId": "1", "sessionId": 5, **more}


def test_warehouse_equals_sql_and_reruns_add_nothing(spark, odd_dir, scratch):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("listen_log", "tracks", "albums", "artists"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    want = con.execute(f"SELECT count(*), sum(hash(p.\"partition\", p.\"offset\", album_id, artist_id)) "
                       f"FROM ({listening.SONG_PLAYS_SQL}) p").fetchone()
    first = warehouse.songplay_warehouse(spark, odd_dir, f"{scratch}/w")
    plays = first.toPandas()
    got = con.execute("SELECT count(*), sum(hash(CAST(\"partition\" AS INTEGER), CAST(\"offset\" AS BIGINT), "
                      "CAST(album_id AS BIGINT), CAST(artist_id AS BIGINT))) FROM plays").fetchone()
    assert got == want
    again = warehouse.songplay_warehouse(spark, odd_dir, f"{scratch}/w")
    assert again.count() == len(plays)
    assert any("play_date=2025-03-0" in d for d, _, _ in os.walk(f"{scratch}/w/songplays"))


def test_play_delivered_again_is_not_added(spark, sf001, scratch):
    catalog = read_catalog_tables(spark, sf001)
    load = lambda *records: warehouse.load_plays(listening.song_plays(log_of(spark, *records), *catalog), f"{scratch}/plays")
    assert load((1, 5, play("x")), (1, 6, play("y", ts=None))).count() == 2
    later = load((1, 5, play("x")), (0, 9, play("x")), (1, 6, play("y", ts=None)), (1, 8, play("z")))
    assert sorted((r.song, r.partition, r.offset) for r in later.collect()) == [("x", 1, 5), ("y", 1, 6), ("z", 1, 8)]


def test_latest_user_details(spark):
    log = log_of(spark, (0, 1, play("x", ts=9, level="paid")), (0, 2, play("x", ts=5, level="free")),
                 (0, 3, play("x", userId="", ts=99)))
    assert [(r.userId, r.level) for r in listening.latest_user_details(log).collect()] == [("1", "paid")]


def test_position_of_the_first_delivery(spark):
    from cadence.operators.events import first_deliveries

    far = (1 << 62) + 1
    log = log_of(spark, (7, far, play("x")), (7, far, play("x")), (9, 0, play("x")), (2, 3, play("y")))
    got = first_deliveries(log, ["song"]).select("partition", "offset", "song")
    assert rows(got) == [(2, 3, "y"), (7, far, "x")]


def test_fans_of_many_artists_are_split(spark, sf01):
    events = batch.player_events(spark, sf01)
    assert rows(taste.similar_artists(events, block=3)) == rows(taste.similar_artists(events))


def test_backtest_does_not_depend_on_chunks(spark, sf01):
    events = batch.user_history(spark, sf01, keep=("action_type",))
    picks = materialize(rec.recommend_history(events, load_catalog(spark, sf01)))
    assert rows(taste.recommendation_backtest(picks, events, chunk=7)) == rows(taste.recommendation_backtest(picks, events))


def test_playlist_is_the_same_for_any_part_size(spark, sf001, capsys):
    history, catalog = batch.user_history(spark, sf001, keep=("album_title",)), load_catalog(spark, sf001)
    want = taste.revenue_playlist(history, catalog)
    assert rows(want) and rows(taste.revenue_playlist(history, catalog, part=2)) == rows(want)
    capsys.readouterr()
    want.explain()
    assert "LeftAnti" not in capsys.readouterr().out  # offers are not moved to be compared with what a user has met
