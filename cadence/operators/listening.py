"""What people listened to: sessions, the weekly chart and the warehouse of song plays.

All three count an event once however often its payload was delivered
(see :func:`cadence.operators.events.first_deliveries`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timefields import event_time
from cadence.operators.events import first_deliveries, known_user_filter
from cadence.operators.metrics import LISTEN_FIELDS_SQL
from cadence.session import materialize

SONG_PAGE = "NextSong"  # page of an event that is a song play
CHART_LENGTH = 100

PLAY_COLUMNS = ["partition", "offset", "start_time", "play_date", "userId", "level", "location", "sessionId",
                "itemInSession", "song", "artist", "track_id", "album_id", "artist_id", "track_length_ms"]


def utc_date(epoch: Column) -> Column:
    """UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch / 86400).cast("int"))


def week_start(epoch: Column) -> Column:
    """The Monday (UTC) of the week of epoch seconds."""
    day = F.floor(epoch / 86400)
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def listening_sessions(log: DataFrame) -> DataFrame:
    """One row per user and session: span, events, songs, artists, and where the user left.

    Events are first combined per session and artist, so a long session is
    spread over the tasks that read it and distinct artists need no extra pass.
    """
    fields = ["ts", "page", "level", "artist", "userId", "sessionId", "itemInSession"]
    events = known_user_filter(first_deliveries(log, fields)).where(F.col("sessionId").isNotNull())
    song = F.coalesce(F.col("page") == SONG_PAGE, F.lit(False))
    last = F.struct("itemInSession", "ts", "partition", "offset", "page", "level")
    parts = (events.withColumn("artist", F.when(song, F.col("artist")))
             .groupBy("userId", "sessionId", "artist").agg(
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("events"),
                 F.sum(song.cast("long")).alias("songs"), F.max(last).alias("last")))
    return parts.groupBy("userId", "sessionId").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("event_count"),
        F.sum("songs").alias("song_count"), F.count("artist").alias("artist_count"), F.max("last").alias("last")
    ).select("userId", "sessionId", event_time(F.col("first_ts")).alias("started_at"),
             event_time(F.col("last_ts")).alias("ended_at"), "event_count", "song_count", "artist_count",
             F.col("last.page").alias("last_page"), F.col("last.level").alias("last_level"))


def weekly_song_chart(log: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """Songs with rank ``length`` or better in their week, and their rank in the week before.

    A rank depends only on how many songs had how many plays, so it comes from
    a histogram per week and no task has to sort a week's songs. The songs'
    plays are kept once counted, as the log would otherwise be parsed for every
    use of them.
    """
    plays = first_deliveries(log, ["ts", "page", "song", "artist", "userId"]).where(
        (F.col("page") == SONG_PAGE) & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    key = ["week_start", "song", "artist"]
    songs = materialize(
        plays.groupBy(week_start(F.col("ts")).alias("week_start"), "song", "artist", "userId")
        .agg(F.count("*").alias("plays")).groupBy(*key)
        .agg(F.sum("plays").alias("plays"), F.count(F.when(F.col("userId") != "", 1)).alias("listeners")))
    more = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (songs.groupBy("week_start", "plays").agg(F.count("*").alias("songs"))
             .select("week_start", "plays", (F.coalesce(F.sum("songs").over(more), F.lit(0)) + 1).cast("int").alias("rank")))
    chart = songs.join(ranks.where(F.col("rank") <= length), ["week_start", "plays"])
    before = (chart.select(F.date_sub("week_start", 7).alias("week_start"), "song", "artist")
              .join(songs, key).join(ranks, ["week_start", "plays"])
              .select(F.date_add("week_start", 7).alias("week_start"), "song", "artist",
                      F.col("rank").alias("previous_rank")))
    return chart.join(before, key, "left").select(*key, "rank", "plays", "listeners", "previous_rank")


def song_plays(log: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Every song play with its catalog ids, and ``payload``, which names the play in any delivery."""
    fields = ["ts", "page", "song", "level", "artist", "userId", "location", "track_id", "sessionId", "itemInSession"]
    plays = first_deliveries(log, fields).where(F.col("page") == SONG_PAGE)
    known = (tracks.select(F.col("id").alias("track_id"), "album_id", F.col("milliseconds").cast("int").alias("track_length_ms"))
             .join(albums.select(F.col("id").alias("album_id"), "artist_id"), "album_id")
             .join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi"))
    return (plays.withColumn("start_time", event_time(F.col("ts"))).withColumn("play_date", utc_date(F.col("ts")))
            .join(known, "track_id", "left").select(*PLAY_COLUMNS, "payload"))


def latest_user_details(log: DataFrame) -> DataFrame:
    """Each known user's details as of their latest event."""
    details = ["firstName", "lastName", "gender", "level", "location", "registration"]
    events = known_user_filter(first_deliveries(log, ["ts", "userId", *details]))
    latest = events.groupBy("userId").agg(F.max(F.struct("ts", "partition", "offset", *details)).alias("last"))
    return latest.select("userId", *[F.col(f"last.{c}").alias(c) for c in details],
                         event_time(F.col("last.ts")).alias("as_of"))


# ------------------------------------------------------------------ the same results in DuckDB SQL

# Listen events counted once however often they were delivered.
ONCE_SQL = LISTEN_FIELDS_SQL + """,
firsts AS (SELECT min({'p': "partition", 'o': "offset"}) AS f FROM listen_log WHERE value IS NOT NULL GROUP BY value),
once AS (SELECT ev.* FROM ev JOIN firsts ON ev."partition" = f.p AND ev."offset" = f.o)
"""

LISTENING_SESSIONS_SQL = ONCE_SQL + """,
known AS (SELECT *, page = 'NextSong' AS song_page,
                 row_number() OVER (PARTITION BY userId, sessionId
                                    ORDER BY itemInSession DESC NULLS LAST, event_time DESC NULLS LAST,
                                             "partition" DESC, "offset" DESC) AS back
          FROM once WHERE userId <> '' AND sessionId IS NOT NULL)
SELECT userId, sessionId, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(*) FILTER (song_page) AS song_count, count(DISTINCT artist) FILTER (song_page) AS artist_count,
       max(page) FILTER (back = 1) AS last_page, max(level) FILTER (back = 1) AS last_level
FROM known GROUP BY userId, sessionId
"""

WEEKLY_SONG_CHART_SQL = ONCE_SQL + """,
songs AS (SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, song, artist, count(*) AS plays,
                 count(DISTINCT nullif(userId, '')) AS listeners
          FROM once WHERE page = 'NextSong' AND event_time IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
          GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank FROM songs)
SELECT r.week_start, r.song, r.artist, r.rank, r.plays, r.listeners, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.week_start = r.week_start - 7 AND p.song = r.song AND p.artist = r.artist
WHERE r.rank <= 100
"""

SONG_PLAYS_SQL = ONCE_SQL + """,
known AS (SELECT t.id, t.album_id, al.artist_id, t.milliseconds
          FROM tracks t JOIN albums al ON t.album_id = al.id JOIN artists a ON al.artist_id = a.id)
SELECT "partition", "offset", event_time AS start_time, CAST(event_time AS DATE) AS play_date, userId, level, location,
       sessionId, itemInSession, song, artist, track_id, k.album_id, k.artist_id, k.milliseconds AS track_length_ms
FROM once LEFT JOIN known k ON k.id = track_id WHERE page = 'NextSong'
"""
