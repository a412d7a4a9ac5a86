"""What listeners like: artists with common fans, playlists by expected revenue, and how offers fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.prices import price_cents
from cadence.operators.metrics import MIN_INTERACTIONS, PLAYER_EVENTS_SQL
from cadence.operators.recommend import PART, _history_sql
from cadence.session import materialize

LIST_LENGTH = 10      # entries per artist or user
MIN_SHARED_FANS = 2
RECENT_EVENTS = 10    # a user's last events, which count double in the playlist
BLOCK = 512           # artists of one fan that a task pairs with each other
CHUNK = 1 << 16       # positions of one user's history in one window


# ------------------------------------------------------------------ artists with common fans

def fans(events: DataFrame) -> DataFrame:
    """``user_id, artist_name`` where the user's scores for the artist sum above 0."""
    known = events.where(F.col("user_id").isNotNull() & F.col("artist_name").isNotNull())
    return (known.groupBy("user_id", "artist_name").agg(F.sum("action_score").alias("score"))
            .where(F.col("score") > 0).select("user_id", "artist_name"))


def shared_fans(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a, b, shared_fans`` for every two artists (``a < b``) with a common fan.

    A fan of very many artists is dealt into blocks, and each pair of blocks is
    a join key of its own, so no key has more than ``2 * block`` artists. Pairs
    are summed where they arise, so what is shuffled is bounded by the pairs of
    artists that exist.
    """
    counts = likes.groupBy("user_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("artist_name"), F.col("blocks")).cast("int")
    cells = (likes.join(counts, "user_id").withColumn("own", own)
             .select("user_id", "artist_name", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
             .select("user_id", "artist_name", "own", F.least("own", "with").alias("low"),
                     F.greatest("own", "with").alias("high")))
    key = ["user_id", "low", "high"]
    pairs = (cells.withColumnsRenamed({"artist_name": "a", "own": "own_a"})
             .join(cells.withColumnsRenamed({"artist_name": "b", "own": "own_b"}), key)
             .where((F.col("a") < F.col("b")) & ((F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b")))))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared_fans"))


def similar_artists(events: DataFrame, length: int = LIST_LENGTH, block: int = BLOCK) -> DataFrame:
    """The ``length`` artists whose fans overlap most with each artist's own.

    Similarity is the share of the two artists' fans who are fans of both;
    pairs with fewer than two shared fans are left out.
    """
    likes = materialize(fans(events))
    sizes = likes.groupBy("artist_name").agg(F.count("*").alias("fans"))
    size = lambda x: sizes.select(F.col("artist_name").alias(x), F.col("fans").alias(f"fans_{x}"))
    pairs = (shared_fans(likes, block).where(F.col("shared_fans") >= MIN_SHARED_FANS)
             .join(size("a"), "a").join(size("b"), "b")
             .withColumn("similarity", F.col("shared_fans") / (F.col("fans_a") + F.col("fans_b") - F.col("shared_fans"))))
    both = pairs.select("shared_fans", "similarity", F.explode(F.array(
        F.struct(F.col("a").alias("artist_name"), F.col("b").alias("similar_artist")),
        F.struct(F.col("b").alias("artist_name"), F.col("a").alias("similar_artist")))).alias("p"))
    best = Window.partitionBy("artist_name").orderBy(F.desc("similarity"), F.desc("shared_fans"), "similar_artist")
    return (both.select("p.*", "shared_fans", "similarity").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= length)
            .select("artist_name", "rank", "similar_artist", "shared_fans", "similarity"))


# ------------------------------------------------------------------ playlist by expected revenue

def revenue_playlist(events: DataFrame, catalog: DataFrame, length: int = LIST_LENGTH,
                     recent: int = RECENT_EVENTS, min_count: int = MIN_INTERACTIONS, part: int = PART) -> DataFrame:
    """Each user's ``length`` unseen tracks with the highest expected revenue.

    ``events`` are a user's scored events numbered ``n`` with ``album_title``.
    Expected revenue is the price times the preference for the artist plus that
    for the album, a user's ``recent`` last events counting double. Tracks of
    albums without events of their own differ in price only, so per user and
    artist no more of the dearest are looked at than can be needed. What a user
    has met and which albums count is gathered beforehand for every ``part``
    tracks of an artist, so offers are settled where they arise, and only
    their numbers are moved to be ranked.
    """
    pair = ["user_id", "artist_name"]
    totals = events.groupBy("user_id").agg(F.count("*").alias("events")).where(F.col("events") >= min_count)
    weight = F.when(F.col("n") > F.col("events") - recent, 2).otherwise(1)
    albums = materialize(
        events.join(totals, "user_id").where(F.col("artist_name").isNotNull())
        .groupBy(*pair, "album_title").agg(F.sum(F.col("action_score") * weight).alias("album_score"))
        .withColumn("artist_score", F.sum("album_score").over(Window.partitionBy(*pair))))
    seen = events.where(F.col("track_id").isNotNull()).select("user_id", "track_id").distinct()

    cents = F.coalesce(price_cents(F.col("unit_price")), F.lit(0))
    price = Window.partitionBy("artist_name").orderBy(F.desc("cents"), "track_id")
    tracks = materialize(catalog.where(F.col("artist_name").isNotNull()).withColumn("cents", cents)
                         .withColumn("place", F.row_number().over(price))
                         .withColumn("part", F.floor((F.col("place") - 1) / part)))

    # Per part of an artist's tracks: those the user has met, and the albums that the user has acted on.
    met = seen.join(tracks.select("artist_name", "part", "track_id"), "track_id").select(
        *pair, "part", "track_id", F.lit(1).cast("long").alias("tracks"))
    shelves = tracks.groupBy("artist_name", "album_title", "part").agg(F.count("*").alias("tracks"))
    own = albums.join(shelves, ["artist_name", "album_title"]).select(
        *pair, "part", "tracks", "artist_score", F.struct("album_title", "album_score").alias("album"))
    known = materialize(met.unionByName(own, allowMissingColumns=True).groupBy(*pair, "part").agg(
        F.collect_set("track_id").alias("met"), F.map_from_entries(F.collect_list("album")).alias("albums"),
        F.max("artist_score").alias("known_score"), F.sum("tracks").alias("tracks")))
    # Of the artist's other tracks, as many of the dearest as can't all be met or on those albums.
    enough = F.lit(length) + F.coalesce("tracks", F.lit(0))
    liked = (albums.where(F.col("artist_score") > 0).select(*pair, "artist_score").distinct()
             .join(known.groupBy(*pair).agg(F.sum("tracks").alias("tracks")), pair, "left")
             .select(*pair, "artist_score", enough.alias("enough"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("enough") - 1) / part)))))
    wanted = liked.join(known.drop("tracks"), [*pair, "part"], "full").withColumn(
        "artist_score", F.coalesce("artist_score", "known_score")).where(F.col("artist_score").isNotNull())

    album_score = F.try_element_at("albums", F.col("album_title"))
    offers = (wanted.join(tracks.select("artist_name", "part", "place", "track_id", "album_title", "cents"),
                          ["artist_name", "part"])
              .where(~F.coalesce(F.array_contains("met", F.col("track_id")), F.lit(False)))
              .where(album_score.isNotNull() | (F.col("place") <= F.col("enough")))
              .withColumn("preference", F.col("artist_score") + F.coalesce(album_score, F.lit(0)))
              .where(F.col("preference") > 0)
              .select(*pair, "place", "track_id", "preference", (F.col("preference") * F.col("cents")).alias("revenue")))
    best = Window.partitionBy("user_id").orderBy(F.desc("revenue"), "track_id")
    chosen = offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length).drop("track_id")
    return (chosen.join(tracks, ["artist_name", "place"])
            .select("user_id", "rank", "track_id", "track_name", "artist_name", "album_title",
                    (F.col("cents") / 100).alias("unit_price"), "preference",
                    (F.col("revenue") / 100).alias("expected_revenue")))


# ------------------------------------------------------------------ how offers fared

def _neighbour(rows: DataFrame, value: str, out: str, ahead: bool, chunk: int) -> DataFrame:
    """``rows`` with ``out``, the ``value`` of the same user's next or previous row by ``n``.

    Windows span ``chunk`` positions; what lies across their border comes from
    a table with one row per user and chunk, so a very active user is no single task.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col("n") / chunk))
    inside = Window.partitionBy("user_id", "_chunk").orderBy("n")
    across = Window.partitionBy("user_id").orderBy("_chunk")
    shift, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    borders = (rows.groupBy("user_id", "_chunk").agg(edge(value, "n").alias("_edge"))
               .select("user_id", "_chunk", shift("_edge").over(across).alias("_over")))
    return (rows.withColumn("_in", shift(value).over(inside)).join(borders, ["user_id", "_chunk"])
            .withColumn(out, F.coalesce("_in", "_over")).drop("_chunk", "_in", "_over"))


def recommendation_backtest(history: DataFrame, events: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """For every track offered to a user, when and how the user took it up.

    ``history`` holds the pick after each event, ``events`` the user's events
    numbered ``n`` with ``action_type``. An offer stands from the first pick of
    a track until the pick changes. It is taken by the first later event with
    that track, up to the event that replaces the offer. Events and offers of
    one user and track are brought together in order, so nothing is paired with
    a whole history.
    """
    picks = _neighbour(history, "track_id", "before", False, chunk)
    started = picks.where(F.col("before").isNull() | (F.col("before") != F.col("track_id"))).drop("before")
    offers = _neighbour(started, "n", "replaced_n", True, chunk).select(
        "user_id", "track_id", "n", F.lit(1).alias("kind"),
        F.struct("artist_name", "unit_price", "score", "replaced_n").alias("offer"),
        F.lit(None).cast("string").alias("action_type"))
    actions = events.where(F.col("track_id").isNotNull()).join(
        offers.select("user_id", "track_id").distinct(), ["user_id", "track_id"], "left_semi").select(
        "user_id", "track_id", "n", F.lit(0).alias("kind"), F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"),
        "action_type")
    later = (Window.partitionBy("user_id", "track_id").orderBy(F.desc("n"), F.desc("kind"))
             .rowsBetween(Window.unboundedPreceding, -1))
    action = F.when(F.col("kind") == 0, F.struct("n", "action_type"))
    met = offers.union(actions).withColumn("taken", F.last(action, ignorenulls=True).over(later)).where("kind = 1")
    in_time = F.col("offer.replaced_n").isNull() | (F.col("taken.n") <= F.col("offer.replaced_n"))
    return met.select("user_id", F.col("n").alias("offered_n"), "track_id", "offer.artist_name", "offer.unit_price",
                      "offer.score", "offer.replaced_n", F.when(in_time, F.col("taken.n")).alias("taken_n"),
                      F.when(in_time, F.col("taken.action_type")).alias("taken_action"))


# ------------------------------------------------------------------ the same results in DuckDB SQL

SIMILAR_ARTISTS_SQL = PLAYER_EVENTS_SQL + """,
fans AS (SELECT user_id, artist_name FROM scored WHERE user_id IS NOT NULL AND artist_name IS NOT NULL
         GROUP BY ALL HAVING sum(action_score) > 0),
sizes AS (SELECT artist_name, count(*) AS fans FROM fans GROUP BY artist_name),
pairs AS (SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS shared_fans
          FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.artist_name <> b.artist_name
          GROUP BY ALL HAVING count(*) >= 2),
rated AS (SELECT p.*, shared_fans / (x.fans + y.fans - shared_fans) AS similarity
          FROM pairs p JOIN sizes x ON x.artist_name = p.artist_name JOIN sizes y ON y.artist_name = similar_artist)
SELECT artist_name, CAST(row_number() OVER (PARTITION BY artist_name
         ORDER BY similarity DESC, shared_fans DESC, similar_artist) AS INTEGER) AS rank,
       similar_artist, shared_fans, similarity
FROM rated QUALIFY rank <= 10
"""

REVENUE_PLAYLIST_SQL = _history_sql() + """,
albums AS (SELECT user_id, "partition", "offset", album_title FROM scored),
weighted AS (SELECT n.user_id, n.artist_name, n.track_id, a.album_title,
                    CASE WHEN n.n > count(*) OVER (PARTITION BY n.user_id) - 10 THEN 2 ELSE 1 END * n.s AS s,
                    count(*) OVER (PARTITION BY n.user_id) AS events
             FROM (SELECT user_id, "partition", "offset", artist_name, track_id, action_score AS s,
                          row_number() OVER (PARTITION BY user_id ORDER BY "partition", "offset") AS n
                   FROM scored WHERE user_id IS NOT NULL) n JOIN albums a USING (user_id, "partition", "offset")),
by_artist AS (SELECT user_id, artist_name, sum(s) AS s FROM weighted WHERE events >= 10 GROUP BY ALL),
by_album AS (SELECT user_id, artist_name, album_title, sum(s) AS s FROM weighted WHERE events >= 10 GROUP BY ALL),
rated AS (SELECT a.user_id, c.track_id, c.track_name, c.artist_name, c.album_title, coalesce(c.unit_price, 0.0) AS unit_price,
                 a.s + coalesce(b.s, 0) AS preference
          FROM by_artist a JOIN catalog c ON c.artist_name = a.artist_name
          LEFT JOIN by_album b ON b.user_id = a.user_id AND b.artist_name = c.artist_name AND b.album_title = c.album_title
          WHERE NOT EXISTS (SELECT 1 FROM weighted w WHERE w.user_id = a.user_id AND w.track_id = c.track_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
         ORDER BY preference * CAST(round(unit_price * 100) AS BIGINT) DESC, track_id) AS INTEGER) AS rank,
       track_id, track_name, artist_name, album_title, unit_price, preference,
       preference * CAST(round(unit_price * 100) AS BIGINT) / 100 AS expected_revenue
FROM rated WHERE preference > 0 QUALIFY rank <= 10
"""

RECOMMENDATION_BACKTEST_SQL = _history_sql() + """,
actions AS (SELECT user_id, track_id, action_type,
                   row_number() OVER (PARTITION BY user_id ORDER BY "partition", "offset") AS n
            FROM scored WHERE user_id IS NOT NULL),
changes AS (SELECT *, lag(track_id) OVER (PARTITION BY user_id ORDER BY n) AS before FROM history),
offers AS (SELECT *, lead(n) OVER (PARTITION BY user_id ORDER BY n) AS replaced_n
           FROM changes WHERE before IS DISTINCT FROM track_id),
taken AS (SELECT o.user_id, o.n, min(a.n) AS taken_n
          FROM offers o JOIN actions a ON a.user_id = o.user_id AND a.track_id = o.track_id AND a.n > o.n
                                          AND (o.replaced_n IS NULL OR a.n <= o.replaced_n) GROUP BY ALL)
SELECT o.user_id, o.n AS offered_n, o.track_id, o.artist_name, o.unit_price, o.score, o.replaced_n, t.taken_n,
       a.action_type AS taken_action
FROM offers o LEFT JOIN taken t ON t.user_id = o.user_id AND t.n = o.n
LEFT JOIN actions a ON a.user_id = o.user_id AND a.n = t.taken_n
"""
