"""The price-aware track recommender.

Rule, applied to a user's player events in arrival order ``(partition, offset)``
with ``n`` the 1-based position: once ``n >= 10``, go through the artists whose
summed score over events ``1..n`` is above 0, highest score first and, on ties,
the artist met first. The first artist that is in the catalog and has a track
not among the tracks of events ``1..n`` gives the pick: its unseen track with
the highest price (an unknown price ranks first), then the lowest track id.
The stored pick is sticky: when the rule finds nothing the old pick stays.

``recommend_current`` evaluates the rule once per user with only joins and
aggregates. ``recommend_history`` evaluates it after every event: the state
changes that matter (an artist's running score, the moment an artist's
dearest unseen track changes) are derived with joins and windows whose
partitions are bounded by the catalog size, and only the final "best artist
after each event" step, an ordered fold, runs in pandas over bounded chunks
of each user's history.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType)

from cadence.functions.prices import price_or_zero
from cadence.functions.scoring import action_score
from cadence.operators.metrics import MIN_INTERACTIONS, latest_per_key
from cadence.operators.running import running_total
from cadence.session import materialize, ship_package

DEFAULT_CHUNK_EVENTS = 1 << 20  # events of one user folded by one task
PART = 256                      # tracks of one artist that are looked through together


# ---------------------------------------------------------------- catalog side

def ranked_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog tracks numbered per artist name in the order the rule offers them.

    ``price_rank`` 1 is the dearest track (unknown price first, then lowest
    track id). Artists are matched by name, so namesake artists form one list.
    The window partitions hold one artist's tracks, bounded by the catalog.
    """
    w = Window.partitionBy("artist_name").orderBy(F.desc_nulls_first("unit_price"), "track_id")
    return (catalog.where(F.col("artist_name").isNotNull())
            .withColumn("price_rank", F.row_number().over(w).cast("long")))


# The dearest track of each catalog artist name, in DuckDB SQL over the stored tables.
DEAREST_TRACK_SQL = """
WITH catalog AS (
  SELECT t.id AS track_id, t.name AS track_name, a.name AS artist_name, al.title AS album_title,
         CAST(t.unit_price AS DOUBLE) AS unit_price
  FROM tracks t JOIN albums al ON t.album_id = al.id JOIN artists a ON al.artist_id = a.id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_name
                               ORDER BY unit_price DESC NULLS FIRST, track_id) AS r
  FROM catalog WHERE artist_name IS NOT NULL)
SELECT artist_name, track_id, track_name, album_title, unit_price FROM ranked WHERE r = 1
"""


def artist_tracks_by_price(catalog: DataFrame) -> DataFrame:
    """Each catalog artist name's dearest track, the one offered first."""
    return (ranked_catalog(catalog).where(F.col("price_rank") == 1)
            .select("artist_name", "track_id", "track_name", "album_title", "unit_price"))


# ---------------------------------------------------------------- user side

def user_events(events: DataFrame, block_size: int = 1 << 20, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored events of known users with ``n``, their position in arrival order.

    ``n`` is a running count per user computed block-wise (see
    :mod:`cadence.operators.running`), so a very active user is not one task.
    ``keep`` names further event columns to carry.
    """
    ev = events.where(F.col("user_id").isNotNull())
    if "action_score" not in ev.columns:
        ev = ev.withColumn("action_score", action_score(F.col("action_type")))
    ev = ev.select("user_id", "partition", "offset", "artist_name",
                   F.col("track_id").cast("long").alias("track_id"), "action_score", *keep)
    blocks = [F.col("partition"), F.floor(F.col("offset") / F.lit(block_size))]
    return running_total(ev, ["user_id"], ["partition", "offset"], blocks, out="n")


def artist_scores(uev: DataFrame) -> DataFrame:
    """Per (user, artist): summed score and ``first_n``, the position of the first
    event naming the artist (even one that scored 0)."""
    return (uev.where(F.col("artist_name").isNotNull())
            .groupBy("user_id", "artist_name")
            .agg(F.sum("action_score").cast("long").alias("score"),
                 F.min("n").alias("first_n")))


def artist_rank(uev: DataFrame) -> DataFrame:
    """A user's positively scored artists numbered 1, 2, ... by score, then first met."""
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), "first_n")
    return (artist_scores(uev).where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(w)))


def candidate_tracks(uev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog track of every artist a user scores above zero (matched by name)."""
    prefs = artist_scores(uev).where(F.col("score") > 0)
    cat = catalog.where(F.col("artist_name").isNotNull()).select("artist_name", "track_id", "unit_price")
    return prefs.join(cat, "artist_name", "inner").select(
        "user_id", "artist_name", "score", "track_id", "unit_price")


def unseen_tracks(uev: DataFrame, catalog: DataFrame, part: int = PART) -> DataFrame:
    """Candidate tracks the user has not interacted with, whatever the action.

    Candidates far outnumber events and tracks, so they are not moved once
    listed: the tracks a user has met are gathered beforehand for every
    ``part`` tracks of an artist, and left out where the candidates arise.
    """
    tracks = ranked_catalog(catalog).select(
        "artist_name", F.floor((F.col("price_rank") - 1) / part).alias("part"), "track_id", "unit_price")
    seen = uev.where(F.col("track_id").isNotNull()).select("user_id", "track_id").distinct()
    met = (seen.join(tracks.drop("unit_price"), "track_id").groupBy("user_id", "artist_name", "part")
           .agg(F.collect_set("track_id").alias("met")))
    parts = tracks.groupBy("artist_name").agg(F.max("part").alias("last"))
    wanted = (artist_scores(uev).where(F.col("score") > 0).join(parts, "artist_name")
              .select("user_id", "artist_name", "score", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"))
              .join(met, ["user_id", "artist_name", "part"], "left"))
    return (wanted.join(tracks, ["artist_name", "part"])
            .where(~F.coalesce(F.array_contains("met", F.col("track_id")), F.lit(False)))
            .select("user_id", "artist_name", "score", "track_id", "unit_price"))


def _seen_prefix(pairs: DataFrame, first_seen: DataFrame, ranked: DataFrame) -> DataFrame:
    """Seen catalog tracks of each (user, artist) pair with prefix bookkeeping.

    For a pair, ranks ``1..k`` are all seen when ``k`` is the length of the
    leading run of seen ranks; the next offer is rank ``k + 1``. Adds
    ``in_prefix`` and ``before`` (the latest first-seen position of the
    lower ranks, 0 for rank 1).
    """
    seen = (first_seen.join(ranked.select("artist_name", "track_id", "price_rank"), "track_id")
            .join(pairs.select("user_id", "artist_name"), ["user_id", "artist_name"], "left_semi"))
    w = Window.partitionBy("user_id", "artist_name").orderBy("price_rank")
    return (seen.withColumn("in_prefix", F.col("price_rank") == F.row_number().over(w))
            .withColumn("before", F.coalesce(
                F.max("f").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))))


def recommend_current(uev: DataFrame, catalog: DataFrame,
                      min_count: int = MIN_INTERACTIONS) -> DataFrame:
    """The rule evaluated once on each user's full history; no row when nothing qualifies."""
    ranked = materialize(ranked_catalog(catalog))
    names = ranked.select("artist_name").distinct()
    counts = uev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    prefs = (artist_scores(uev).where(F.col("score") > 0)
             .join(names, "artist_name", "left_semi")
             .join(counts.where(F.col("events") >= min_count).select("user_id"), "user_id", "left_semi"))
    first_seen = (uev.where(F.col("track_id").isNotNull())
                  .groupBy("user_id", "track_id").agg(F.min("n").alias("f")))
    prefix = (_seen_prefix(prefs, first_seen, ranked).where("in_prefix")
              .groupBy("user_id", "artist_name").agg(F.count(F.lit(1)).alias("k")))
    offers = (prefs.join(prefix, ["user_id", "artist_name"], "left")
              .withColumn("price_rank", F.coalesce(F.col("k"), F.lit(0)) + 1)
              .join(ranked.select("artist_name", "price_rank", "track_id"),
                    ["artist_name", "price_rank"], "inner"))
    best = (offers.groupBy("user_id")
            .agg(F.max_by(F.struct("track_id", "artist_name", "score"),
                          F.struct(F.col("score"), -F.col("first_n"))).alias("p"))
            .select("user_id", "p.*"))
    return _with_track_details(best, catalog).select(
        "user_id", "track_id", "track_name", "artist_name", "album_title", "unit_price", "score")


def _with_track_details(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    details = catalog.select("track_id", "track_name", "album_title",
                             F.col("unit_price").alias("_price"))
    return (picks.join(details, "track_id", "inner")
            .withColumn("unit_price", price_or_zero(F.col("_price")))
            .withColumn("score", F.col("score").cast("double"))
            .drop("_price"))


# ---------------------------------------------------------------- per-event history

_TIMELINE = StructType([
    StructField("user_id", StringType()),
    StructField("chunk", LongType()),
    StructField("n", LongType()),
    StructField("kind", LongType()),          # 0 state at chunk start, 1 score, 2 offer, 3 evaluate
    StructField("artist_name", StringType()),
    StructField("set_score", BooleanType()),
    StructField("score", LongType()),
    StructField("first_n", LongType()),
    StructField("set_offer", BooleanType()),
    StructField("offer", LongType()),         # track offered for the artist; null when exhausted
])

_PICKS = StructType([
    StructField("user_id", StringType()),
    StructField("n", LongType()),
    StructField("track_id", LongType()),
    StructField("artist_name", StringType()),
    StructField("score", LongType()),
])


def _fold_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Best artist after every evaluated event of one chunk of one user's history.

    Keeps each artist's score, first position and current offer, and a heap
    ordered by (score desc, first position) with lazy invalidation, so each
    event costs O(log artists).
    """
    pdf = pdf.sort_values(["n", "kind"], kind="stable")
    score: dict[str, int] = {}
    first: dict[str, int] = {}
    offer: dict[str, object] = {}
    version: dict[str, int] = {}
    heap: list[tuple] = []
    out_n, out_t, out_a, out_s = [], [], [], []
    # Plain Python lists, nulls resolved once per column rather than per row.
    has_offer = pdf["offer"].notna().tolist()
    cols = (pdf["n"].tolist(), pdf["kind"].tolist(), pdf["artist_name"].tolist(),
            pdf["set_score"].tolist(), pdf["score"].fillna(0).astype("int64").tolist(),
            pdf["first_n"].fillna(0).astype("int64").tolist(), pdf["set_offer"].tolist(),
            pdf["offer"].fillna(0).astype("int64").tolist(), has_offer)
    for n, kind, artist, set_score, s, fn, set_offer, off, off_ok in zip(*cols):
        if kind == 3:
            while heap and heap[0][3] != version[heap[0][2]]:
                heapq.heappop(heap)
            if heap:
                a = heap[0][2]
                out_n.append(n)
                out_t.append(offer[a])
                out_a.append(a)
                out_s.append(score[a])
            continue
        if set_score:
            score[artist] = s
            first[artist] = fn
        if set_offer:
            offer[artist] = off if off_ok else None
        v = version.get(artist, 0) + 1
        version[artist] = v
        if score.get(artist, 0) > 0 and offer.get(artist) is not None:
            heapq.heappush(heap, (-score[artist], first[artist], artist, v))
    user = pdf["user_id"].iloc[0] if len(pdf) else None
    return pd.DataFrame({
        "user_id": pd.Series([user] * len(out_n), dtype=object),
        "n": pd.Series(out_n, dtype="int64"),
        "track_id": pd.Series(out_t, dtype="int64"),
        "artist_name": pd.Series(out_a, dtype=object),
        "score": pd.Series(out_s, dtype="int64"),
    })


def recommend_history(uev: DataFrame, catalog: DataFrame, min_count: int = MIN_INTERACTIONS,
                      chunk_events: int = DEFAULT_CHUNK_EVENTS) -> DataFrame:
    """The rule's pick after every event from each user's ``min_count``-th on.

    One row per (user, n) where the rule finds a track. ``chunk_events``
    bounds how many consecutive events of one user a single task folds; the
    result does not depend on it.
    """
    ship_package(uev.sparkSession)
    C = int(chunk_events)
    # Each of these feeds several branches below; written once, read many times.
    ranked = materialize(ranked_catalog(catalog))
    names = ranked.select("artist_name").distinct()

    def chunk_of(n):
        return F.floor(F.greatest(n - 1, F.lit(0)) / F.lit(C)).cast("long")

    # Running score of each (user, catalog artist) at each event naming it.
    named = uev.where(F.col("artist_name").isNotNull()).join(names, "artist_name", "left_semi")
    firsts = named.groupBy("user_id", "artist_name").agg(F.min("n").alias("first_n"))
    score_steps = running_total(
        named.select("user_id", "artist_name", "n", "action_score"), ["user_id", "artist_name"],
        ["n"], [F.floor(F.col("n") / F.lit(C))], value=F.col("action_score"), out="score"
    ).join(firsts, ["user_id", "artist_name"])
    score_steps = materialize(score_steps)

    # When each (user, artist) pair's offer changes: rank r is offered from the
    # moment ranks 1..r-1 are all seen until r itself is seen.
    first_seen = (uev.where(F.col("track_id").isNotNull())
                  .groupBy("user_id", "track_id").agg(F.min("n").alias("f")))
    prefix_rows = _seen_prefix(firsts, first_seen, ranked).where("in_prefix")
    early_offers = (prefix_rows.where(F.col("before") < F.col("f"))
                    .select("user_id", "artist_name", F.col("before").alias("n"),
                            F.col("track_id").alias("offer")))
    prefix = prefix_rows.groupBy("user_id", "artist_name").agg(
        F.count(F.lit(1)).alias("k"), F.max("f").alias("all_seen_at"))
    tail = (firsts.join(prefix, ["user_id", "artist_name"], "left")
            .select("user_id", "artist_name",
                    F.coalesce("k", F.lit(0)).alias("k"),
                    F.coalesce("all_seen_at", F.lit(0)).cast("long").alias("n"))
            .withColumn("price_rank", F.col("k") + 1)
            .join(ranked.select("artist_name", "price_rank", F.col("track_id").alias("offer")),
                  ["artist_name", "price_rank"], "left")
            .select("user_id", "artist_name", "n", "offer"))
    offer_steps = materialize(early_offers.unionByName(tail))

    counts = uev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))

    # State at the start of every later chunk, for users longer than one chunk.
    per_chunk = (score_steps.select("user_id", "artist_name", "n",
                                    F.struct("score", "first_n").alias("sv"),
                                    F.lit(None).cast("struct<offer:bigint>").alias("ov"))
                 .unionByName(offer_steps.select("user_id", "artist_name", "n",
                                                 F.lit(None).cast("struct<score:bigint,first_n:bigint>").alias("sv"),
                                                 F.struct("offer").alias("ov")))
                 .withColumn("chunk", chunk_of(F.col("n")))
                 .groupBy("user_id", "artist_name", "chunk")
                 .agg(F.max_by("sv", F.when(F.col("sv").isNotNull(), F.col("n"))).alias("sv"),
                      F.max_by("ov", F.when(F.col("ov").isNotNull(), F.col("n"))).alias("ov")))
    spans = (per_chunk.groupBy("user_id", "artist_name").agg(F.min("chunk").alias("c0"))
             .join(counts.select("user_id", chunk_of(F.col("events")).alias("c_last")), "user_id")
             .where(F.col("c0") < F.col("c_last"))
             .select("user_id", "artist_name",
                     F.explode(F.sequence("c0", F.col("c_last") - 1)).alias("chunk")))
    w = Window.partitionBy("user_id", "artist_name").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = (spans.join(per_chunk, ["user_id", "artist_name", "chunk"], "left")
               .withColumn("sv", F.last("sv", ignorenulls=True).over(w))
               .withColumn("ov", F.last("ov", ignorenulls=True).over(w)))
    starts = carried.select(
        "user_id", (F.col("chunk") + 1).alias("chunk"), F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("kind"), "artist_name",
        F.col("sv").isNotNull().alias("set_score"), F.col("sv.score").alias("score"),
        F.col("sv.first_n").alias("first_n"),
        F.col("ov").isNotNull().alias("set_offer"), F.col("ov.offer").alias("offer"))

    scores_tl = score_steps.select(
        "user_id", chunk_of(F.col("n")).alias("chunk"), F.col("n").cast("long"),
        F.lit(1).cast("long").alias("kind"), "artist_name", F.lit(True).alias("set_score"),
        "score", F.col("first_n").cast("long"), F.lit(False).alias("set_offer"),
        F.lit(None).cast("long").alias("offer"))
    offers_tl = offer_steps.select(
        "user_id", chunk_of(F.col("n")).alias("chunk"), F.col("n").cast("long"),
        F.lit(2).cast("long").alias("kind"), "artist_name", F.lit(False).alias("set_score"),
        F.lit(None).cast("long").alias("score"), F.lit(None).cast("long").alias("first_n"),
        F.lit(True).alias("set_offer"), "offer")
    evals_tl = uev.where(F.col("n") >= min_count).select(
        "user_id", chunk_of(F.col("n")).alias("chunk"), F.col("n").cast("long"),
        F.lit(3).cast("long").alias("kind"), F.lit(None).cast("string").alias("artist_name"),
        F.lit(False).alias("set_score"), F.lit(None).cast("long").alias("score"),
        F.lit(None).cast("long").alias("first_n"), F.lit(False).alias("set_offer"),
        F.lit(None).cast("long").alias("offer"))
    timeline = starts.unionByName(scores_tl).unionByName(offers_tl).unionByName(evals_tl)

    # The fold is Python-heavy but its input is narrow, so adaptive execution
    # would pack it into very few tasks; an explicit partition count keeps it
    # spread over the cluster (the grouping reuses this partitioning).
    parts = int(uev.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picks = (timeline.repartition(parts, "user_id", "chunk")
             .groupBy("user_id", "chunk").applyInPandas(_fold_chunk, schema=_PICKS))
    return _with_track_details(picks, catalog).select(
        "user_id", "n", "track_id", "track_name", "artist_name", "album_title", "unit_price", "score")


def recommend_latest(history: DataFrame) -> DataFrame:
    """Each user's last pick (the stored, sticky recommendation)."""
    return latest_per_key(history, ["user_id"], ["n"])


def lapsed_picks(uev: DataFrame, catalog: DataFrame, current: DataFrame,
                 min_count: int = MIN_INTERACTIONS) -> DataFrame:
    """The last pick of users for whom the rule finds nothing on their full history."""
    users = (uev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
             .where(F.col("events") >= min_count).join(current, "user_id", "left_anti"))
    open_events = materialize(uev.join(users.select("user_id"), "user_id", "left_semi"))
    return recommend_latest(recommend_history(open_events, catalog, min_count))


def latest_picks(uev: DataFrame, catalog: DataFrame, min_count: int = MIN_INTERACTIONS) -> DataFrame:
    """Each user's last pick, with the position ``n`` of the event it followed.

    A pick on the full history is the last one too, so only the users without
    one need their history evaluated event by event.
    """
    current = materialize(recommend_current(uev, catalog, min_count))
    counts = uev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    now = current.join(counts, "user_id").withColumn("track_id", F.col("track_id").cast("long"))
    lapsed = lapsed_picks(uev, catalog, current, min_count)
    return now.select(*lapsed.columns).unionByName(lapsed)


def stale_recommendations(latest: DataFrame, current: DataFrame, uev: DataFrame) -> DataFrame:
    """Users whose stored pick differs from what the rule picks on the full history now."""
    counts = uev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    cur = current.select("user_id", F.col("track_id").alias("current_track_id"))
    return (latest.select("user_id", F.col("track_id").alias("stale_track_id"), F.col("n").alias("stale_n"))
            .join(cur, "user_id", "left")
            .where(F.col("current_track_id").isNull()
                   | (F.col("current_track_id") != F.col("stale_track_id")))
            .join(counts, "user_id", "inner")
            .select("user_id", "stale_track_id", "stale_n", "current_track_id",
                    (F.col("events") - F.col("stale_n")).alias("events_since")))


# ------------------------------------------------------------------ the rule in DuckDB SQL
# A direct statement of the rule for checking: every event is joined with the
# user's whole earlier history, so it is quadratic per user and meant for
# small test data only.

def _history_sql() -> str:
    from cadence.operators.metrics import PLAYER_EVENTS_SQL
    return PLAYER_EVENTS_SQL + """,
catalog AS (
  SELECT t.id AS track_id, t.name AS track_name, a.name AS artist_name, al.title AS album_title,
         CAST(t.unit_price AS DOUBLE) AS unit_price
  FROM tracks t JOIN albums al ON t.album_id = al.id JOIN artists a ON al.artist_id = a.id),
numbered AS (
  SELECT user_id, artist_name, track_id, action_score AS s,
         row_number() OVER (PARTITION BY user_id ORDER BY "partition", "offset") AS n
  FROM scored WHERE user_id IS NOT NULL),
pref AS (
  SELECT p.user_id, p.n, e.artist_name, sum(e.s) AS score, min(e.n) AS first_n
  FROM numbered p JOIN numbered e ON e.user_id = p.user_id AND e.n <= p.n
  WHERE p.n >= 10 AND e.artist_name IS NOT NULL
  GROUP BY p.user_id, p.n, e.artist_name HAVING sum(e.s) > 0),
pick AS (
  SELECT p.user_id, p.n, c.track_id, c.track_name, c.artist_name, c.album_title, c.unit_price, p.score,
         row_number() OVER (PARTITION BY p.user_id, p.n
                            ORDER BY p.score DESC, p.first_n, c.unit_price DESC NULLS FIRST, c.track_id) AS r
  FROM pref p JOIN catalog c ON c.artist_name = p.artist_name
  WHERE NOT EXISTS (SELECT 1 FROM numbered x
                    WHERE x.user_id = p.user_id AND x.track_id = c.track_id AND x.n <= p.n)),
history AS (
  SELECT user_id, n, track_id, track_name, artist_name, album_title,
         coalesce(unit_price, 0.0) AS unit_price, CAST(score AS DOUBLE) AS score
  FROM pick WHERE r = 1)
"""


# The pick after every event from a user's tenth on.
RECOMMEND_HISTORY_SQL = _history_sql() + "SELECT * FROM history"

# Each user's last pick.
RECOMMEND_LATEST_SQL = _history_sql() + """
SELECT h.* FROM history h
JOIN (SELECT user_id, max(n) AS n FROM history GROUP BY user_id) l USING (user_id, n)
"""

# The pick on each user's full history.
RECOMMEND_CURRENT_SQL = _history_sql() + """
SELECT h.user_id, h.track_id, h.track_name, h.artist_name, h.album_title, h.unit_price, h.score
FROM history h
JOIN (SELECT user_id, count(*) AS n FROM numbered GROUP BY user_id) c USING (user_id, n)
"""

# A user's positively scored artists numbered by score, then first met.
ARTIST_RANK_SQL = _history_sql() + """,
totals AS (SELECT user_id, artist_name, sum(s) AS score, min(n) AS first_n
           FROM numbered WHERE artist_name IS NOT NULL GROUP BY user_id, artist_name)
SELECT user_id, artist_name, score, first_n,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, first_n) AS INTEGER) AS rank
FROM totals WHERE score > 0
"""

_CANDIDATES = """,
totals AS (SELECT user_id, artist_name, sum(s) AS score
           FROM numbered WHERE artist_name IS NOT NULL GROUP BY user_id, artist_name HAVING sum(s) > 0),
candidates AS (SELECT t.user_id, t.artist_name, t.score, c.track_id, c.unit_price
               FROM totals t JOIN catalog c ON c.artist_name = t.artist_name)
"""

# Every catalog track of every artist a user scores above zero.
CANDIDATE_TRACKS_SQL = _history_sql() + _CANDIDATES + "SELECT * FROM candidates"

# Candidate tracks the user has not interacted with.
UNSEEN_TRACKS_SQL = _history_sql() + _CANDIDATES + """
SELECT * FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM numbered x WHERE x.user_id = c.user_id AND x.track_id = c.track_id)
"""

# Users whose stored pick differs from the pick on their full history.
STALE_RECOMMENDATIONS_SQL = _history_sql() + """,
counts AS (SELECT user_id, count(*) AS events FROM numbered GROUP BY user_id),
latest AS (SELECT h.user_id, h.track_id, h.n FROM history h
           JOIN (SELECT user_id, max(n) AS n FROM history GROUP BY user_id) l USING (user_id, n)),
current AS (SELECT h.user_id, h.track_id FROM history h JOIN counts c ON c.user_id = h.user_id AND h.n = c.events)
SELECT l.user_id, l.track_id AS stale_track_id, l.n AS stale_n, c.track_id AS current_track_id,
       k.events - l.n AS events_since
FROM latest l LEFT JOIN current c USING (user_id) JOIN counts k USING (user_id)
WHERE c.track_id IS NULL OR c.track_id <> l.track_id
"""

# The log line for each user's stored pick.
RECOMMENDATION_MESSAGES_SQL = _history_sql() + """
SELECT h.user_id, 'Recommendation for ' || h.user_id || ': ' || coalesce(h.track_name, 'None') || ' by '
       || coalesce(h.artist_name, 'None') || ' ($' || printf('%.2f', h.unit_price) || ')' AS message
FROM history h JOIN (SELECT user_id, max(n) AS n FROM history GROUP BY user_id) l USING (user_id, n)
"""
