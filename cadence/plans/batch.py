"""Batch jobs over the stored logs and catalog.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per log or catalog table (``listen_log``, ``player_log``, ``pick_log``,
``frames``, ``tracks``, ``albums``, ``artists``), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.messages import (artist_count_message, recommendation_message,
                                        user_count_message)
from cadence.functions.timefields import iso_utc
from cadence.operators import events as ev
from cadence.operators import listeners
from cadence.operators import listening as lis
from cadence.operators import metrics as m
from cadence.operators import recommend as rec
from cadence.operators import running as run
from cadence.operators import taste
from cadence.operators import windows as win
from cadence.operators.health import stream_health as log_health
from cadence.operators.lookup import count_lookup, recommendation_lookup
from cadence.operators.store import as_store_rows, compact_change_log
from cadence.session import materialize
from cadence.sources.catalog import load_catalog
from cadence.sources.logs import (RECORD_ID, distinct_records, keyed_json_records, offset_replay, read_log,
                                  topic_preview)

LOGS = ("listen_log", "player_log", "pick_log", "frames")


# ------------------------------------------------------------------ inputs

def listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed listen events, one per distinct record."""
    return ev.parse_listen_events(read_log(spark, data_dir, "listen_log"))


def player_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, scored player events, one per distinct record."""
    return ev.score_events(ev.parse_player_events(read_log(spark, data_dir, "player_log")))


def user_history(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Known users' scored events with their arrival position ``n`` and the columns in ``keep``.

    Materialized once: the recommender jobs read it in several branches.
    """
    return materialize(rec.user_events(player_events(spark, data_dir), keep=keep))


# ------------------------------------------------------------------ logs and parsing

def decode_values(spark, data_dir, table: str = "player_log"):
    """Keys and values of a log as UTF-8 text."""
    return ev.decode_values(read_log(spark, data_dir, table))


def parse_player_events(spark, data_dir):
    """Player log as nine typed fields per record."""
    return ev.parse_player_events(read_log(spark, data_dir, "player_log"))


def parse_listen_events(spark, data_dir):
    """Listen log as eighteen typed fields plus event time per record."""
    return listens(spark, data_dir)


def parse_schemaless(spark, data_dir):
    """Listen payloads as schemaless variant JSON."""
    return ev.parse_schemaless(read_log(spark, data_dir, "listen_log"))


def drop_malformed(spark, data_dir):
    """Listen records whose payload is valid JSON."""
    return ev.drop_malformed(read_log(spark, data_dir, "listen_log"))


def malformed_quarantine(spark, data_dir):
    """Listen and player records that cannot be read, with the reason."""
    return (ev.malformed_records(read_log(spark, data_dir, "listen_log"))
            .unionByName(ev.malformed_records(read_log(spark, data_dir, "player_log"))))


def known_user_filter(spark, data_dir):
    """Listen events that carry a user id."""
    return ev.known_user_filter(listens(spark, data_dir))


def score_actions(spark, data_dir):
    """Every player action with its preference score."""
    return player_events(spark, data_dir).select(
        "partition", "offset", "user_id", "artist_name", "track_id", "action_type", "action_score")


def topic_read_batch(spark, data_dir, table: str = "listen_log"):
    """Every distinct record of a stored log."""
    return distinct_records(read_log(spark, data_dir, table))


def offset_replay_job(spark, data_dir, table: str = "listen_log", partition: int = 0,
                      offset: int = 0):
    """Records of one partition from an offset on."""
    return offset_replay(read_log(spark, data_dir, table), partition, offset)


def topic_preview_job(spark, data_dir, table: str = "listen_log", n: int = 10):
    """A handful of distinct records of a log."""
    return topic_preview(read_log(spark, data_dir, table), n)


# ------------------------------------------------------------------ catalog

def catalog_snapshot(spark, data_dir):
    """The joined track catalog."""
    return load_catalog(spark, data_dir)


def artist_tracks_by_price(spark, data_dir):
    """Each catalog artist's dearest track."""
    return rec.artist_tracks_by_price(load_catalog(spark, data_dir))


def random_track_pick(spark, data_dir, n: int = 1, seed: int = 42):
    """``n`` catalog rows drawn uniformly at random, reproducible by ``seed``.

    Every track gets a pseudo-random key from a hash of (seed, track id); the
    ``n`` smallest keys win, found with a per-partition top-n and a final
    merge (``TakeOrderedAndProject``), never a full sort.
    """
    cat = load_catalog(spark, data_dir)
    key = F.xxhash64(F.lit(seed), F.col("track_id"))
    return cat.withColumn("_k", key).orderBy("_k", "track_id").limit(n).drop("_k")


def enrich_player_events(spark, data_dir):
    """Player actions with catalog details of their track."""
    pe = player_events(spark, data_dir).select(
        "partition", "offset", "user_id", "action_type", F.col("track_id").cast("long").alias("track_id"))
    return pe.join(load_catalog(spark, data_dir), "track_id", "inner").select(
        "partition", "offset", "user_id", "action_type", "track_id", "track_name", "artist_name",
        "album_title", "track_length_ms", "unit_price")


def player_event_records(spark, data_dir):
    """Actions as keyed nine-field JSON player events, catalog details from the catalog.

    Actions are the known users' parsed player events with a track id; the
    key is the user id, the value the JSON event stamped with the send time.
    """
    actions = (parse_player_events(spark, data_dir)
               .where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
               .select("partition", "offset", "user_id",
                       F.col("track_id").cast("long").alias("track_id"), "action_type"))
    return player_event_publisher_records(actions, load_catalog(spark, data_dir))


def publish_player_events(spark, data_dir, bootstrap: str, topic: str,
                          options: dict[str, str] | None = None) -> None:
    """Publish the player events to a topic, acknowledged by all replicas, one key per partition.

    Records are grouped by key into writer tasks and sorted by source position,
    so each key's events reach its topic partition in the actions' order.
    """
    from cadence.sources.logs import ordered_by_key, write_kafka

    records = ordered_by_key(player_event_records(spark, data_dir), ["partition", "offset"])
    write_kafka(records, bootstrap, topic, options)


def published_player_events(spark, data_dir, work_dir: str | None = None):
    """The player events sent to a landed log under ``work_dir``, read back from it.

    Records are grouped and ordered as for a topic: one file holds all of a
    key's records, in the actions' order.
    """
    from cadence.session import run_work_dir
    from cadence.sources.logs import ordered_by_key

    log = f"{run_work_dir(spark, work_dir, 'player_event_publisher')}/published"
    ordered_by_key(player_event_records(spark, data_dir), ["partition", "offset"]).write.mode("append").parquet(log)
    return spark.read.parquet(log)


def player_event_publisher_records(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """``partition, offset, key, value`` records for actions on catalog tracks."""
    fields = ["user_id", "track_id", "track_name", "artist_name", "album_title", "track_length_ms",
              "unit_price", "action_type", "timestamp"]
    enriched = (actions.join(catalog, "track_id", "inner")
                .withColumn("timestamp", iso_utc(F.current_timestamp())))
    return keyed_json_records(enriched, F.col("user_id"), fields, keep=["partition", "offset"])


# ------------------------------------------------------------------ metrics

def user_interactions(spark, data_dir):
    """Users with at least ten player actions, with their total preference score."""
    return m.user_interactions(player_events(spark, data_dir))


def artist_preferences(spark, data_dir):
    """Positively scored (user, artist) pairs with interactions and mean paid price, best first."""
    return m.artist_preferences(player_events(spark, data_dir))


def track_popularity(spark, data_dir):
    """Positively scored tracks with popularity, mean price and revenue score, highest revenue first."""
    return m.track_popularity(player_events(spark, data_dir))


def location_counts(spark, data_dir):
    """Listen events per location."""
    return m.location_counts(listens(spark, data_dir))


def user_play_counts(spark, data_dir):
    """Song plays per user id; null and empty ids are groups of their own."""
    return m.user_play_counts(listens(spark, data_dir))


def artist_play_counts(spark, data_dir):
    """Song plays per artist; the null artist is one group."""
    return m.artist_play_counts(listens(spark, data_dir))


def known_user_play_counts(spark, data_dir, work_dir: str | None = None):
    """Song plays per known user, after skipping malformed records and events without a user.

    Skipped records (with the reason) are reported to ``<work_dir>/skipped``.
    """
    from cadence.session import run_work_dir

    wd = run_work_dir(spark, work_dir, "known_user_play_counts")
    (ev.malformed_records(read_log(spark, data_dir, "listen_log"))
     .where(F.col("reason") != "not_object").write.mode("overwrite").parquet(f"{wd}/skipped"))
    users = ev.payload_users(read_log(spark, data_dir, "listen_log"), RECORD_ID, known=True).distinct()
    return m.count_by(ev.known_user_filter(users.withColumnRenamed("user_id", "userId")), "userId",
                      count_name="songplays")


def user_song_counts(spark, data_dir):
    """Records per payload ``userId`` (as JSON text), valid JSON payloads only."""
    users = ev.payload_users(read_log(spark, data_dir, "listen_log"), RECORD_ID).distinct()
    return m.count_by(users, "user_id", count_name="total_songs")


def seen_tracks(spark, data_dir):
    """Distinct (user, track) pairs of player actions, whatever the action."""
    return m.seen_tracks(player_events(spark, data_dir))


def user_profiles(spark, data_dir):
    """Per user: action count, score per artist met and ascending tracks touched."""
    return m.user_profiles(player_events(spark, data_dir))


def tumbling_level_counts(spark, data_dir):
    """Listen events per one-minute event-time window and level."""
    return win.tumbling_level_counts(listens(spark, data_dir))


def sliding_level_counts(spark, data_dir):
    """Listen events per level in one-minute windows starting every 30 seconds."""
    return win.sliding_level_counts(listens(spark, data_dir))


# ------------------------------------------------------------------ running values

def running_user_count(spark, data_dir):
    """At every listen event, the events its user has sent so far in log order."""
    return run.running_user_count(listens(spark, data_dir))


def _listens_with_broker_time(spark, data_dir):
    """Parsed listen events carrying the broker timestamp."""
    return ev.parse_listen_events(read_log(spark, data_dir, "listen_log"), keep=["timestamp"])


def running_artist_count(spark, data_dir):
    """At every listen event, its artist's plays so far in broker-time order."""
    return run.running_artist_count(_listens_with_broker_time(spark, data_dir))


def counter_messages(spark, data_dir):
    """Per listen event, the user's and the artist's running-total log lines."""
    users = run.running_user_count(listens(spark, data_dir))
    artists = run.running_artist_count(_listens_with_broker_time(spark, data_dir))
    return users.join(artists, ["partition", "offset"]).select(
        "partition", "offset",
        user_count_message(F.col("userId"), users["running_count"]).alias("user_message"),
        artist_count_message(F.col("artist"), artists["running_count"]).alias("artist_message"))


def running_artist_score(spark, data_dir):
    """At every player event, the user's running score for the event's artist."""
    return run.running_artist_score(player_events(spark, data_dir))


# ------------------------------------------------------------------ listening

def listening_sessions(spark, data_dir):
    """Every user's sessions: span, events, songs, artists and the page the user left on."""
    return lis.listening_sessions(read_log(spark, data_dir, "listen_log"))


def weekly_song_chart(spark, data_dir):
    """The hundred most played songs of each week with their place in the week before."""
    return lis.weekly_song_chart(read_log(spark, data_dir, "listen_log"))


def song_feedback(spark, data_dir):
    """Plays, thumbs and playlist additions of every song."""
    return listeners.song_feedback(read_log(spark, data_dir, "listen_log"))


def subscription_history(spark, data_dir):
    """Every listener's spells on one subscription level."""
    return listeners.subscription_history(read_log(spark, data_dir, "listen_log"))


def account_sharing(spark, data_dir):
    """Listeners who had several sessions open at the same moment."""
    return listeners.account_sharing(listening_sessions(spark, data_dir))


def listener_retention(spark, data_dir):
    """How many of each day's new listeners came back on each later day."""
    return listeners.listener_retention(read_log(spark, data_dir, "listen_log"))


def stream_health(spark, data_dir):
    """Volume, copies, resent and unreadable payloads and delays of both event logs by the hour."""
    return log_health(read_log(spark, data_dir, "listen_log"), read_log(spark, data_dir, "player_log"))


# ------------------------------------------------------------------ recommender

def artist_rank(spark, data_dir):
    """Each user's positively scored artists numbered by score, then first met."""
    return rec.artist_rank(user_history(spark, data_dir)).select(
        "user_id", "artist_name", "score", "first_n", "rank")


def candidate_tracks(spark, data_dir):
    """Every catalog track of each artist a user scores above zero."""
    return rec.candidate_tracks(user_history(spark, data_dir), load_catalog(spark, data_dir))


def unseen_tracks(spark, data_dir):
    """Candidate tracks the user has not interacted with."""
    return rec.unseen_tracks(user_history(spark, data_dir), load_catalog(spark, data_dir))


def recommend_current(spark, data_dir):
    """Each user's recommendation evaluated once on the full history."""
    return rec.recommend_current(user_history(spark, data_dir), load_catalog(spark, data_dir))


def recommend_history(spark, data_dir, chunk_events: int = rec.DEFAULT_CHUNK_EVENTS):
    """The recommendation rule's pick after every event from a user's tenth on."""
    return rec.recommend_history(user_history(spark, data_dir), load_catalog(spark, data_dir),
                                 chunk_events=chunk_events)


def recommend_latest(spark, data_dir):
    """Each user's last pick: what the recommendation store holds after the log."""
    return rec.latest_picks(user_history(spark, data_dir), load_catalog(spark, data_dir))


def recommendation_backtest(spark, data_dir):
    """What became of every track that the recommender offered."""
    history = user_history(spark, data_dir, keep=("action_type",))
    picks = rec.recommend_history(history, load_catalog(spark, data_dir))
    return taste.recommendation_backtest(materialize(picks), history)


def revenue_playlist(spark, data_dir):
    """Each user's ten unseen tracks with the highest expected revenue."""
    history = user_history(spark, data_dir, keep=("album_title",))
    return taste.revenue_playlist(history, load_catalog(spark, data_dir))


def similar_artists(spark, data_dir):
    """The ten artists whose fans overlap most with each artist's own."""
    return taste.similar_artists(player_events(spark, data_dir))


def stale_recommendations(spark, data_dir):
    """Users whose stored pick differs from the pick on their full history now."""
    uev = user_history(spark, data_dir)
    cat = load_catalog(spark, data_dir)
    current = materialize(rec.recommend_current(uev, cat))
    # A user with a current pick has it stored as well, so only the others can differ.
    return rec.stale_recommendations(rec.lapsed_picks(uev, cat, current), current, uev)


def recommendation_messages(spark, data_dir):
    """The recommender's log line for each user's stored pick."""
    latest = recommend_latest(spark, data_dir)
    return latest.select("user_id", recommendation_message(
        F.col("user_id"), F.col("track_name"), F.col("artist_name"), F.col("unit_price")).alias("message"))


def pick_store_compaction(spark, data_dir):
    """The current stored recommendation per key of the change log."""
    return compact_change_log(read_log(spark, data_dir, "pick_log"))


def recommendation_store_upsert(spark, data_dir, work_dir: str | None = None):
    """The stored recommendations after merging the latest picks of the player log.

    The store is a committed per-batch table: the earlier run's stored
    recommendations are its base batch, the new picks one change batch, and
    readers take the newest committed row per user.
    """
    from cadence.session import run_work_dir
    from cadence.streaming.sinks import BatchTable

    store = BatchTable(spark, f"{run_work_dir(spark, work_dir, 'recommendation_store')}/store")
    if not store.is_committed(-1):
        store.write(pick_store_compaction(spark, data_dir), -1)
    picks = recommend_latest(spark, data_dir).withColumn("generated_at", iso_utc(F.current_timestamp()))
    store.write(as_store_rows(picks), 0)
    return store.latest_per_key(["user_id"]).withColumn("track_id", F.col("track_id").cast("long"))


def recommendation_lookup_job(spark, data_dir):
    """Stored recommendation for every known player user and every stored key."""
    users = (parse_player_events(spark, data_dir).where(F.col("user_id").isNotNull())
             .select("user_id"))
    stored_keys = (distinct_records(read_log(spark, data_dir, "pick_log"))
                   .select(F.try_validate_utf8(F.col("key").cast("string")).alias("user_id"))
                   .where(F.col("user_id").isNotNull()))
    return recommendation_lookup(users.unionByName(stored_keys),
                                 recommendation_store_upsert(spark, data_dir))


def play_count_lookup(spark, data_dir):
    """Song plays of every id seen in the listen or player log, 0 when never counted."""
    events = listens(spark, data_dir)
    counts = m.user_play_counts(events)
    req = (events.where(F.col("userId").isNotNull()).select("userId")
           .unionByName(parse_player_events(spark, data_dir).where(F.col("user_id").isNotNull())
                        .select(F.col("user_id").alias("userId"))))
    return count_lookup(req, counts, "userId", "songplays", out="count")


# ------------------------------------------------------------------ frames

def frame_decode(spark, data_dir):
    """Each camera frame's decodability, size and channel count."""
    from cadence.operators.frames import frame_decode as decode
    from cadence.session import ship_package
    ship_package(spark)
    return decode(read_log(spark, data_dir, "frames"))


# ------------------------------------------------------------------ learnt preferences

def collaborative_recommendations(spark, data_dir, work_dir: str | None = None):
    """Ten unmet tracks per user by a model of what all users liked, which is kept under ``work_dir``."""
    from cadence.operators.factors import collaborative_recommendations as recommend
    from cadence.session import run_work_dir, ship_package
    ship_package(spark)
    events = player_events(spark, data_dir).where(F.col("track_id").isNotNull())
    return recommend(materialize(rec.user_events(events)),
                     f"{run_work_dir(spark, work_dir, 'collaborative_recommendations')}/model")
