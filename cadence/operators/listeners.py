"""What listeners do over time: feedback on songs, subscriptions, shared accounts and retention.

No job sorts a listener's whole history in one task. Events are first reduced
per session or day, and only these summaries meet per listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timefields import event_time
from cadence.operators.events import (LISTEN_EVENT_SCHEMA, first_deliveries, known_user_filter,
                                      payload_fields)
from cadence.operators.listening import LISTENING_SESSIONS_SQL, ONCE_SQL, SONG_PAGE, utc_date
from cadence.operators.metrics import LISTEN_FIELDS_SQL
from cadence.session import materialize

#: Feedback pages and the column that counts each.
FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
DAY = 86400


def song_feedback(log: DataFrame) -> DataFrame:
    """Plays of every song, and the thumbs and playlist additions given while it was the last one played.

    Feedback events do not name a song; they belong to the session's latest
    play with a smaller ``itemInSession``. Feedback before the first play, or
    on a play without song or artist, counts for no song.
    """
    fields = ["page", "song", "artist", "userId", "sessionId", "itemInSession"]
    events = known_user_filter(first_deliveries(log, fields)).where(
        F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
        & F.col("page").isin(SONG_PAGE, *FEEDBACK))
    play = F.col("page") == SONG_PAGE
    # Feedback sorts before a play at the same item, so that it belongs to an earlier one.
    so_far = (Window.partitionBy("userId", "sessionId").orderBy("itemInSession", play, "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    playing = F.last(F.when(play, F.struct("song", "artist")), ignorenulls=True).over(so_far)
    return (events.select("page", playing.alias("playing")).select("page", "playing.song", "playing.artist")
            .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
            .groupBy("song", "artist")
            .agg(*[F.count_if(F.col("page") == page).alias(name) for page, name in {SONG_PAGE: "plays", **FEEDBACK}.items()]))


def _level_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key in order of ``at``, with consecutive ones of the same level combined and numbered in ``run``."""
    order = Window.partitionBy(*keys).orderBy("at")
    starts = rows.withColumn("starts", (~F.lag("level").over(order).eqNullSafe(F.col("level"))).cast("int"))
    return (starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*keys, "run").agg(F.first("level").alias("level"), F.min("at").alias("at"),
                                       F.sum("events").alias("events"), F.sum("songs").alias("songs")))


def subscription_history(log: DataFrame) -> DataFrame:
    """Every unbroken spell of a listener on one level, with its span, events and songs.

    Spells are found within each day first; a listener's days are then joined
    where the level goes on.
    """
    events = known_user_filter(first_deliveries(log, ["ts", "page", "level", "userId"])).where(
        F.col("ts").isNotNull() & F.col("level").isNotNull())
    events = events.select("userId", "level", F.struct("ts", "partition", "offset").alias("at"),
                           F.floor(F.col("ts") / DAY).alias("day"), F.lit(1).cast("long").alias("events"),
                           F.coalesce(F.col("page") == SONG_PAGE, F.lit(False)).cast("long").alias("songs"))
    spells = _level_runs(_level_runs(events, ["userId", "day"]), ["userId"])
    since = event_time(F.col("at.ts"))
    return spells.select(
        "userId", F.col("run").cast("int").alias("spell"), "level", since.alias("valid_from"),
        F.lead(since).over(Window.partitionBy("userId").orderBy("run")).alias("valid_to"),
        F.col("events").alias("event_count"), F.col("songs").alias("song_count"))


def account_sharing(sessions: DataFrame) -> DataFrame:
    """Listeners with several sessions open at once: how many, when first, and for how long in total.

    ``sessions`` is the result of :func:`~cadence.operators.listening.listening_sessions`.
    Starts and ends are swept day by day; a day begins with the number of
    sessions that earlier days left open.
    """
    ends = sessions.where(F.col("started_at").isNotNull()).select("userId", F.explode(F.array(
        F.struct(F.unix_seconds("started_at").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.unix_seconds("ended_at").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("end"))
    moments = materialize(ends.groupBy("userId", F.col("end.at").alias("at")).agg(
        F.sum("end.opened").alias("opened"), F.sum("end.closed").alias("closed"))
        .withColumn("day", F.floor(F.col("at") / DAY)))

    days = Window.partitionBy("userId").orderBy("day")
    change = F.col("opened") - F.col("closed")
    carried = moments.groupBy("userId", "day").agg(F.sum(change).alias("change"), F.min("at").alias("first")).select(
        "userId", "day", F.lead("first").over(days).alias("next_day"),
        F.coalesce(F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    within = Window.partitionBy("userId", "day").orderBy("at")
    after = F.col("before") + F.sum(change).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = moments.join(carried, ["userId", "day"]).select(
        "userId", "at", "opened", after.alias("after"), (after + F.col("closed")).alias("open"),
        F.coalesce(F.lead("at").over(within), F.col("next_day")).alias("until"))
    peak = F.max(F.struct("open", (-F.col("at")).alias("back")))
    return (swept.groupBy("userId").agg(
        F.sum("opened").alias("session_count"), peak.alias("peak"),
        F.coalesce(F.sum(F.when(F.col("after") >= 2, F.col("until") - F.col("at"))), F.lit(0)).alias("shared_seconds"))
        .where(F.col("peak.open") >= 2)
        .select("userId", "session_count", F.col("peak.open").alias("peak_sessions"),
                event_time(-F.col("peak.back")).alias("peak_at"), "shared_seconds"))


def listener_retention(log: DataFrame) -> DataFrame:
    """Of the listeners first seen on a day, how many were active on each later day.

    A listener counts once a day, so copies and resent payloads need no extra step.
    """
    events = known_user_filter(payload_fields(log, LISTEN_EVENT_SCHEMA, ["ts", "userId"], [])).where(F.col("ts").isNotNull())
    active = events.select("userId", utc_date(F.col("ts")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("userId"))
    cohorts = (active.select("day", first.alias("cohort_day"))
               .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number"))
               .agg(F.count("*").alias("active_listeners")))
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_listeners"))).over(Window.partitionBy("cohort_day"))
    return cohorts.select("cohort_day", "day_number", size.alias("new_listeners"), "active_listeners")


# ------------------------------------------------------------------ the same results in DuckDB SQL

SONG_FEEDBACK_SQL = ONCE_SQL + """,
known AS (SELECT * FROM once WHERE userId <> '' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
plays AS (SELECT * FROM known WHERE page = 'NextSong'),
given AS (SELECT f.page, arg_max({'s': p.song, 'a': p.artist}, {'i': p.itemInSession, 'p': p."partition", 'o': p."offset"}) AS play
          FROM known f JOIN plays p ON p.userId = f.userId AND p.sessionId = f.sessionId AND p.itemInSession < f.itemInSession
          WHERE f.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist') GROUP BY f."partition", f."offset", f.page),
marks AS (SELECT page, song, artist FROM plays UNION ALL SELECT page, play.s, play.a FROM given)
SELECT song, artist, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM marks WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist
"""

SUBSCRIPTION_HISTORY_SQL = ONCE_SQL + """,
known AS (SELECT *, lag(level) OVER w IS DISTINCT FROM level AS starts
          FROM once WHERE userId <> '' AND event_time IS NOT NULL AND level IS NOT NULL
          WINDOW w AS (PARTITION BY userId ORDER BY event_time, "partition", "offset")),
numbered AS (SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY userId ORDER BY event_time, "partition", "offset"
                                                         ROWS UNBOUNDED PRECEDING) AS INTEGER) AS spell FROM known),
spells AS (SELECT userId, spell, min(level) AS level, min(event_time) AS valid_from, count(*) AS event_count,
                  count(*) FILTER (page = 'NextSong') AS song_count FROM numbered GROUP BY userId, spell)
SELECT userId, spell, level, valid_from, lead(valid_from) OVER (PARTITION BY userId ORDER BY spell) AS valid_to,
       event_count, song_count FROM spells
"""

# Every start is a moment at which a listener's open sessions may peak; shared time lies between neighbouring moments.
ACCOUNT_SHARING_SQL = "WITH s AS (SELECT * FROM (" + LISTENING_SESSIONS_SQL + """) WHERE started_at IS NOT NULL),
open_at AS (SELECT a.userId, a.started_at AS moment, count(*) AS n
            FROM (SELECT DISTINCT userId, started_at FROM s) a
            JOIN s b ON a.userId = b.userId AND a.started_at BETWEEN b.started_at AND b.ended_at GROUP BY 1, 2),
peaks AS (SELECT userId, max(n) AS n, arg_min(moment, {'n': -n, 'm': moment}) AS moment FROM open_at GROUP BY userId),
moments AS (SELECT userId, started_at AS m FROM s UNION SELECT userId, ended_at FROM s),
gaps AS (SELECT userId, m, lead(m) OVER (PARTITION BY userId ORDER BY m) AS until FROM moments),
shared AS (SELECT g.userId, g.m, g.until FROM gaps g JOIN s ON s.userId = g.userId AND s.started_at <= g.m AND s.ended_at >= g.until
           GROUP BY ALL HAVING count(*) >= 2),
spent AS (SELECT userId, CAST(sum(epoch(until) - epoch(m)) AS BIGINT) AS seconds FROM shared GROUP BY userId)
SELECT p.userId, (SELECT count(*) FROM s WHERE s.userId = p.userId) AS session_count, p.n AS peak_sessions,
       p.moment AS peak_at, coalesce(t.seconds, 0) AS shared_seconds
FROM peaks p LEFT JOIN spent t ON t.userId = p.userId WHERE p.n >= 2
"""

LISTENER_RETENTION_SQL = LISTEN_FIELDS_SQL + """,
active AS (SELECT DISTINCT userId, CAST(event_time AS DATE) AS day FROM ev WHERE userId <> '' AND event_time IS NOT NULL),
firsts AS (SELECT userId, min(day) AS cohort_day FROM active GROUP BY userId),
sizes AS (SELECT cohort_day, count(*) AS new_listeners FROM firsts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, new_listeners, count(*) AS active_listeners
FROM active JOIN firsts USING (userId) JOIN sizes USING (cohort_day) GROUP BY ALL
"""
