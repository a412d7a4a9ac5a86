"""Keyed aggregates over parsed events.

All are hash aggregates with partial (map-side) and final phases, so a hot
key such as one very active user, or the null group of unparseable payloads,
is combined inside each map task before the shuffle and never becomes one
huge task. Thresholds are applied after aggregation; sorting is left to the
caller's final ``orderBy`` so the aggregate also works on a stream in update
mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.prices import mean_price
from cadence.functions.scoring import action_score

MIN_INTERACTIONS = 10  # actions a user needs before a recommendation is attempted


def _scored(events: DataFrame) -> DataFrame:
    if "action_score" in events.columns:
        return events
    return events.withColumn("action_score", action_score(F.col("action_type")))


def user_interaction_totals(events: DataFrame) -> DataFrame:
    """Per user: ``interaction_count`` and ``total_preference_score``, no threshold."""
    return (_scored(events).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("interaction_count"),
                 F.sum("action_score").cast("long").alias("total_preference_score")))


def user_interactions(events: DataFrame, min_count: int = MIN_INTERACTIONS) -> DataFrame:
    """Users with at least ``min_count`` actions, with their total score."""
    return user_interaction_totals(events).where(F.col("interaction_count") >= min_count)


def artist_preference_totals(events: DataFrame) -> DataFrame:
    """Per (user, artist): interactions, summed score and mean paid price (cents, half up)."""
    return (_scored(events).groupBy("user_id", "artist_name")
            .agg(F.count(F.lit(1)).alias("artist_interactions"),
                 F.sum("action_score").cast("long").alias("artist_score"),
                 mean_price(F.col("unit_price")).alias("avg_price")))


def artist_preferences(events: DataFrame) -> DataFrame:
    """Positively scored (user, artist) pairs, highest score first."""
    return by_artist_score(artist_preference_totals(events).where(F.col("artist_score") > 0))


def by_artist_score(preferences: DataFrame) -> DataFrame:
    """Artist preferences, highest score first; a table read back from storage has lost its order."""
    return preferences.orderBy(F.desc("artist_score"), "user_id", "artist_name")


TRACK_KEY = ["track_id", "track_name", "artist_name", "album_title"]


def track_popularity_totals(events: DataFrame) -> DataFrame:
    """Per track as sent in events: interactions, popularity, mean price, revenue score.

    ``revenue_score`` is the popularity times the already rounded mean price,
    not rounded again.
    """
    agg = (_scored(events).groupBy(*TRACK_KEY)
           .agg(F.count(F.lit(1)).alias("total_interactions"),
                F.sum("action_score").cast("long").alias("popularity_score"),
                mean_price(F.col("unit_price")).alias("avg_price")))
    return agg.withColumn("revenue_score", F.col("popularity_score") * F.col("avg_price"))


def track_popularity(events: DataFrame) -> DataFrame:
    """Positively scored tracks, highest revenue score first."""
    return by_revenue(track_popularity_totals(events).where(F.col("popularity_score") > 0))


def by_revenue(tracks: DataFrame) -> DataFrame:
    """Track popularity, highest revenue score first; a table read back from storage has lost its order."""
    return tracks.orderBy(F.desc_nulls_last("revenue_score"), F.desc("popularity_score"), *TRACK_KEY)


def count_by(df: DataFrame, key: str, alias: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per distinct value of ``key`` (null is one group), as ``key, count``."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return out.withColumnRenamed(key, alias) if alias and alias != key else out


def location_counts(listens: DataFrame) -> DataFrame:
    """Listen events per location."""
    return count_by(listens, "location")


def user_play_counts(listens: DataFrame) -> DataFrame:
    """Song plays per user id (every event counts; null and empty ids are groups)."""
    return count_by(listens, "userId", count_name="songplays")


def artist_play_counts(listens: DataFrame) -> DataFrame:
    """Song plays per artist (null artist is one group)."""
    return count_by(listens, "artist", count_name="songplays")


def seen_tracks(events: DataFrame) -> DataFrame:
    """Distinct (user, track) pairs, whatever the action."""
    return (events.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
            .select("user_id", "track_id").distinct())


def profile_totals(events: DataFrame) -> DataFrame:
    """Actions and summed score per user, artist and track; works on streams too."""
    return (_scored(events.where(F.col("user_id").isNotNull()))
            .groupBy("user_id", "artist_name", "track_id")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("action_score").cast("long").alias("score")))


def profiles(totals: DataFrame) -> DataFrame:
    """User profiles from :func:`profile_totals`.

    Each user's map and array are bounded by the tracks that exist, not by the
    number of events.
    """
    met = totals.groupBy("user_id", "artist_name").agg(
        F.sum("events").alias("events"), F.sum("score").alias("score"), F.collect_set("track_id").alias("tracks"))
    artist = F.when(F.col("artist_name").isNotNull(), F.struct("artist_name", "score"))
    return met.groupBy("user_id").agg(
        F.sum("events").alias("interaction_count"),
        F.map_from_entries(F.collect_list(artist)).alias("artist_scores"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tracks")))).alias("seen_track_ids"))


def user_profiles(events: DataFrame) -> DataFrame:
    """Per user: action count, score per artist met, ascending distinct tracks touched."""
    return profiles(profile_totals(events))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (change log → current value).

    ``max_by`` is a partial aggregate, so a key with very many versions is
    reduced map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_r"))
    return latest.select(*keys, *[F.col("_r." + c).alias(c) for c in others])


# ------------------------------------------------------------------ the same metrics in DuckDB SQL
# Over the stored logs registered as views named after them. A payload counts
# as an event when it is valid UTF-8 holding a JSON object; text fields take
# strings as they are and numbers as their text, numeric fields take only JSON
# numbers (integers within range for int fields).

def _text_field(name: str, source: str = "j") -> str:
    return (f"CASE WHEN json_type({source}, '$.{name}') = 'VARCHAR' THEN json_extract_string({source}, '$.{name}') "
            f"WHEN json_type({source}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract({source}, '$.{name}')::VARCHAR END AS {name}")


def _int_field(name: str, source: str = "j") -> str:
    return (f"CASE WHEN json_type({source}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({source}, '$.{name}')::VARCHAR AS INTEGER) END AS {name}")


def _double_field(name: str, source: str = "j") -> str:
    return (f"CASE WHEN json_type({source}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract({source}, '$.{name}')::DOUBLE END AS {name}")


def _bigint_field(name: str, source: str = "j") -> str:
    return (f"CASE WHEN json_type({source}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({source}, '$.{name}')::VARCHAR AS BIGINT) END AS {name}")


def _json_objects(log: str) -> str:
    return f"""
rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM {log}),
txt AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM rec),
obj AS (SELECT "partition", "offset", "timestamp",
               CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
        FROM txt)"""


# Player events with their action score (one row per distinct record).
PLAYER_EVENTS_SQL = "WITH" + _json_objects("player_log") + f""",
ev AS (
  SELECT "partition", "offset", {_text_field("user_id")}, {_int_field("track_id")},
         {_text_field("track_name")}, {_text_field("artist_name")}, {_text_field("album_title")},
         {_int_field("track_length_ms")}, {_double_field("unit_price")}, {_text_field("action_type")},
         {_text_field("timestamp")}
  FROM obj),
scored AS (
  SELECT *, CASE action_type WHEN 'like' THEN 3 WHEN 'play' THEN 1 WHEN 'skip' THEN -1
                             WHEN 'dislike' THEN -3 ELSE 0 END AS action_score,
         CAST(round(unit_price * 100) AS BIGINT) AS cents
  FROM ev)
"""

_MEAN_PRICE = ("CAST(floor((2 * sum(cents) + count(cents)) / nullif(2 * count(cents), 0)) AS DOUBLE) / 100")

# Users with at least ten player actions.
USER_INTERACTIONS_SQL = PLAYER_EVENTS_SQL + """
SELECT user_id, count(*) AS interaction_count, sum(action_score) AS total_preference_score
FROM scored GROUP BY user_id HAVING count(*) >= 10
"""

# Positively scored (user, artist) pairs with interactions, score and mean price.
ARTIST_PREFERENCES_SQL = PLAYER_EVENTS_SQL + f"""
SELECT user_id, artist_name, count(*) AS artist_interactions, sum(action_score) AS artist_score,
       {_MEAN_PRICE} AS avg_price
FROM scored GROUP BY user_id, artist_name HAVING sum(action_score) > 0
"""

# Positively scored tracks with popularity, mean price and revenue score.
TRACK_POPULARITY_SQL = PLAYER_EVENTS_SQL + f"""
SELECT track_id, track_name, artist_name, album_title, count(*) AS total_interactions,
       sum(action_score) AS popularity_score, {_MEAN_PRICE} AS avg_price,
       sum(action_score) * ({_MEAN_PRICE}) AS revenue_score
FROM scored GROUP BY track_id, track_name, artist_name, album_title HAVING sum(action_score) > 0
"""

# Distinct (user, track) pairs of player actions.
SEEN_TRACKS_SQL = PLAYER_EVENTS_SQL + """
SELECT DISTINCT user_id, track_id FROM scored WHERE user_id IS NOT NULL AND track_id IS NOT NULL
"""

# Listen events with all eighteen fields, event time and broker time.
LISTEN_FIELDS_SQL = "WITH" + _json_objects("listen_log") + f""",
ev AS (SELECT "partition", "offset", {_bigint_field("ts")},
              CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                   THEN make_timestamp(TRY_CAST(json_extract(j, '$.ts')::VARCHAR AS BIGINT) * 1000000)
              END AS event_time,
              {_text_field("auth")}, {_text_field("page")}, {_text_field("song")}, {_text_field("level")},
              {_text_field("artist")}, {_text_field("gender")}, {_text_field("method")},
              {_int_field("status")}, {_text_field("userId")}, {_text_field("lastName")},
              {_text_field("location")}, {_int_field("track_id")}, {_text_field("firstName")},
              {_int_field("sessionId")}, {_text_field("userAgent")}, {_bigint_field("registration")},
              {_int_field("itemInSession")}, "timestamp" AS broker_time
       FROM obj)
"""

_LISTEN_COLUMNS = ('"partition", "offset", ts, event_time, auth, page, song, level, artist, gender, method, '
                   'status, userId, lastName, location, track_id, firstName, sessionId, userAgent, '
                   'registration, itemInSession')

# Every listen record parsed.
PARSE_LISTEN_EVENTS_SQL = LISTEN_FIELDS_SQL + f"SELECT {_LISTEN_COLUMNS} FROM ev"

# Listen events that carry a user id.
KNOWN_USER_FILTER_SQL = LISTEN_FIELDS_SQL + f"SELECT {_LISTEN_COLUMNS} FROM ev WHERE userId <> ''"

# Every player record parsed.
PARSE_PLAYER_EVENTS_SQL = PLAYER_EVENTS_SQL + """
SELECT "partition", "offset", user_id, track_id, track_name, artist_name, album_title, track_length_ms,
       unit_price, action_type, "timestamp" FROM ev
"""

# Every player action with its score.
SCORE_ACTIONS_SQL = PLAYER_EVENTS_SQL + """
SELECT "partition", "offset", user_id, artist_name, track_id, action_type, action_score FROM scored
"""

# Running counts in log order (user) and broker-time order (artist), and their log lines.
RUNNING_USER_COUNT_SQL = LISTEN_FIELDS_SQL + """
SELECT "partition", "offset", userId,
       count(*) OVER (PARTITION BY userId ORDER BY "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM ev
"""

RUNNING_ARTIST_COUNT_SQL = LISTEN_FIELDS_SQL + """
SELECT "partition", "offset", artist,
       count(*) OVER (PARTITION BY artist ORDER BY broker_time, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM ev
"""

COUNTER_MESSAGES_SQL = LISTEN_FIELDS_SQL + """
SELECT "partition", "offset",
       'User ' || coalesce(userId, 'None') || ' has listened to '
         || count(*) OVER (PARTITION BY userId ORDER BY "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) || ' songs.' AS user_message,
       'Artist ' || coalesce(artist, 'None') || ' has been played '
         || count(*) OVER (PARTITION BY artist ORDER BY broker_time, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) || ' times.' AS artist_message
FROM ev
"""

# A user's running score for the event's artist, in log order.
RUNNING_ARTIST_SCORE_SQL = PLAYER_EVENTS_SQL + """
SELECT "partition", "offset", user_id, artist_name,
       sum(action_score) OVER (PARTITION BY user_id, artist_name ORDER BY "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_score
FROM scored WHERE user_id IS NOT NULL AND artist_name IS NOT NULL
"""

# Song plays of every user id seen in either log, 0 when never counted.
PLAY_COUNT_LOOKUP_SQL = LISTEN_FIELDS_SQL + """,
pev AS (SELECT user_id FROM (""" + PLAYER_EVENTS_SQL.replace("WITH", "WITH", 1) + """ SELECT user_id FROM ev)),
counts AS (SELECT userId, count(*) AS songplays FROM ev GROUP BY userId),
req AS (SELECT userId FROM ev WHERE userId IS NOT NULL UNION SELECT user_id FROM pev WHERE user_id IS NOT NULL)
SELECT r.userId, coalesce(c.songplays, 0) AS "count" FROM req r LEFT JOIN counts c ON c.userId = r.userId
"""

# Listen events per location.
LOCATION_COUNTS_SQL = LISTEN_FIELDS_SQL + 'SELECT location, count(*) AS "count" FROM ev GROUP BY location'

# Song plays per user id.
USER_PLAY_COUNTS_SQL = LISTEN_FIELDS_SQL + "SELECT userId, count(*) AS songplays FROM ev GROUP BY userId"

# Song plays per artist.
ARTIST_PLAY_COUNTS_SQL = LISTEN_FIELDS_SQL + "SELECT artist, count(*) AS songplays FROM ev GROUP BY artist"


# Player records parsed and scored, as the landing table holds them.
PLAYER_EVENT_LANDING_SQL = PLAYER_EVENTS_SQL + """
SELECT "partition", "offset", user_id, track_id, track_name, artist_name, album_title, track_length_ms,
       unit_price, action_type, "timestamp", action_score FROM scored
"""

# Parsed listen events emitted once each (the update-mode pass-through).
UPDATE_PASSTHROUGH_SQL = LISTEN_FIELDS_SQL + 'SELECT "partition", "offset", event_time, level, userId FROM ev'

_ANY_JSON = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM listen_log),
good AS (SELECT try(decode(value)) AS t FROM rec WHERE json_valid(try(decode(value)))),
obj AS (SELECT CASE WHEN json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM good)
"""

# Records per payload user id of valid JSON payloads (a string as is, other values as JSON text).
USER_SONG_COUNTS_SQL = _ANY_JSON + """
SELECT CASE WHEN json_type(j, '$.userId') = 'VARCHAR' THEN json_extract_string(j, '$.userId')
            WHEN json_type(j, '$.userId') IN ('NULL') THEN NULL
            ELSE json_extract(j, '$.userId')::VARCHAR END AS user_id,
       count(*) AS total_songs
FROM obj GROUP BY 1
"""

# Song plays per known user: valid JSON payloads whose userId is a non-empty string or a number.
KNOWN_USER_PLAY_COUNTS_SQL = _ANY_JSON + """,
users AS (SELECT CASE WHEN json_type(j, '$.userId') = 'VARCHAR' THEN json_extract_string(j, '$.userId')
                      WHEN json_type(j, '$.userId') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN json_extract(j, '$.userId')::VARCHAR END AS userId FROM obj)
SELECT userId, count(*) AS songplays FROM users WHERE userId <> '' GROUP BY userId
"""
