"""Jobs compared with plain SQL statements of the same results, run on DuckDB."""

import math
import os

import duckdb
import pytest

from cadence.operators import health, listeners, listening, taste
from cadence.operators import metrics as m
from cadence.operators import recommend as rec
from cadence.operators import store
from cadence.operators import windows as win
from cadence.operators.recommend import DEAREST_TRACK_SQL
from cadence.plans import batch
from cadence.sources.catalog import CATALOG_SNAPSHOT_SQL

STATEMENTS = {
    "catalog_snapshot": CATALOG_SNAPSHOT_SQL,
    "artist_tracks_by_price": DEAREST_TRACK_SQL,
    "user_interactions": m.USER_INTERACTIONS_SQL,
    "artist_preferences": m.ARTIST_PREFERENCES_SQL,
    "track_popularity": m.TRACK_POPULARITY_SQL,
    "seen_tracks": m.SEEN_TRACKS_SQL,
    "location_counts": m.LOCATION_COUNTS_SQL,
    "user_play_counts": m.USER_PLAY_COUNTS_SQL,
    "artist_play_counts": m.ARTIST_PLAY_COUNTS_SQL,
    "tumbling_level_counts": win.TUMBLING_LEVEL_COUNTS_SQL,
    "sliding_level_counts": win.SLIDING_LEVEL_COUNTS_SQL,
    "recommend_history": rec.RECOMMEND_HISTORY_SQL,
    "recommend_latest": rec.RECOMMEND_LATEST_SQL,
    "recommend_current": rec.RECOMMEND_CURRENT_SQL,
    "parse_listen_events": m.PARSE_LISTEN_EVENTS_SQL,
    "known_user_filter": m.KNOWN_USER_FILTER_SQL,
    "parse_player_events": m.PARSE_PLAYER_EVENTS_SQL,
    "score_actions": m.SCORE_ACTIONS_SQL,
    "running_user_count": m.RUNNING_USER_COUNT_SQL,
    "running_artist_count": m.RUNNING_ARTIST_COUNT_SQL,
    "counter_messages": m.COUNTER_MESSAGES_SQL,
    "running_artist_score": m.RUNNING_ARTIST_SCORE_SQL,
    "play_count_lookup": m.PLAY_COUNT_LOOKUP_SQL,
    "known_user_play_counts": m.KNOWN_USER_PLAY_COUNTS_SQL,
    "user_song_counts": m.USER_SONG_COUNTS_SQL,
    "artist_rank": rec.ARTIST_RANK_SQL,
    "candidate_tracks": rec.CANDIDATE_TRACKS_SQL,
    "unseen_tracks": rec.UNSEEN_TRACKS_SQL,
    "stale_recommendations": rec.STALE_RECOMMENDATIONS_SQL,
    "recommendation_messages": rec.RECOMMENDATION_MESSAGES_SQL,
    "pick_store_compaction": store.PICK_STORE_COMPACTION_SQL,
    "listening_sessions": listening.LISTENING_SESSIONS_SQL,
    "weekly_song_chart": listening.WEEKLY_SONG_CHART_SQL,
    "song_feedback": listeners.SONG_FEEDBACK_SQL,
    "subscription_history": listeners.SUBSCRIPTION_HISTORY_SQL,
    "account_sharing": listeners.ACCOUNT_SHARING_SQL,
    "listener_retention": listeners.LISTENER_RETENTION_SQL,
    "stream_health": health.STREAM_HEALTH_SQL,
    "similar_artists": taste.SIMILAR_ARTISTS_SQL,
    "revenue_playlist": taste.REVENUE_PLAYLIST_SQL,
    "recommendation_backtest": taste.RECOMMENDATION_BACKTEST_SQL,
}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 6)
        elif hasattr(v, "timestamp"):
            v = int(v.timestamp())
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    con.execute("SET TimeZone = 'UTC'")
    want = sorted((_norm(r) for r in con.execute(STATEMENTS[name]).fetchall()), key=str)
    df = getattr(batch, name)(spark, data_dir)
    got = sorted((_norm(tuple(r[c] for c in df.columns)) for r in df.collect()), key=str)
    assert got == want
