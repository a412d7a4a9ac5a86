"""Streaming jobs over the stored logs, run to completion on what is available.

Each job reads ``<data_dir>/<log>.parquet``, a file or a folder of files, as a
stream and keeps its checkpoint and output under a fresh folder below the
session's checkpoint root (or ``work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.session import run_work_dir
from cadence.sources.catalog import load_catalog
from cadence.sources.logs import LOG_SCHEMA, after_positions, log_paths, read_log, save_start_positions
from cadence.operators.callbacks import song_line
from cadence.operators.store import compact_change_log
from cadence.streaming import jobs
from cadence.streaming.recommender import run_recommender


def log_source(data_dir: str, table: str, **kw) -> jobs.LogSource:
    """Stream source over ``table`` (``<table>.parquet``, or a glob) in ``data_dir``."""
    pattern = table if any(ch in table for ch in "*?[") else f"{table}.parquet"
    return jobs.LogSource(source=data_dir, table=pattern, **kw)


def listen_event_landing(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The listen log landed as a typed table, each record once."""
    wd = run_work_dir(spark, work_dir, "listen_event_landing")
    return jobs.land_listen_events(spark, log_source(data_dir, "listen_log"), wd)


def player_event_landing(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The player log landed as a typed, scored table, each record once."""
    wd = run_work_dir(spark, work_dir, "player_event_landing")
    return jobs.land_player_events(spark, log_source(data_dir, "player_log"), wd)


def record_callback(spark: SparkSession, data_dir: str, fn=song_line, table: str = "listen_log",
                    work_dir: str | None = None) -> DataFrame:
    """What a user's function returned for every readable record of a log, here a line per song."""
    wd = run_work_dir(spark, work_dir, "record_callback")
    return jobs.call_per_record(spark, log_source(data_dir, table), fn, wd)


def topic_read(spark: SparkSession, data_dir: str, table: str = "listen_log", start: str = "earliest",
               work_dir: str | None = None) -> DataFrame:
    """Records of a log delivered by a stream reader started at ``start``.

    ``latest`` saves each partition's end offset on the reader's first run,
    so only records arriving after that are delivered.
    """
    wd = run_work_dir(spark, work_dir, "topic_read")
    src = log_source(data_dir, table)
    if start == "latest":
        current = spark.read.schema(LOG_SCHEMA).parquet(log_paths(src.source, src.table))
        positions = save_start_positions(spark, current, f"{wd}/start_positions")
        stream = after_positions(src.records(spark), positions)
        return jobs.run_records(spark, stream, wd)
    return jobs.read_records(spark, src, wd)


def location_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Listen events per location, complete mode on a 3-second trigger."""
    wd = run_work_dir(spark, work_dir, "location_counts")
    return jobs.location_counts(spark, log_source(data_dir, "listen_log"), wd)


def location_count_updates(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per trigger, the location counts that changed in it."""
    wd = run_work_dir(spark, work_dir, "location_count_updates")
    return jobs.location_count_updates(spark, log_source(data_dir, "listen_log", max_files_per_trigger=1), wd)


def tumbling_level_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per one-minute window and level, updated as events arrive."""
    wd = run_work_dir(spark, work_dir, "tumbling_level_counts")
    return jobs.level_counts(spark, log_source(data_dir, "listen_log"), wd)


def sliding_level_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per level in one-minute windows starting every 30 seconds, updated as events arrive."""
    wd = run_work_dir(spark, work_dir, "sliding_level_counts")
    return jobs.level_counts(spark, log_source(data_dir, "listen_log"), wd, sliding=True)


def watermarked_level_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed one-minute windows per level under a 2-minute watermark."""
    wd = run_work_dir(spark, work_dir, "watermarked_level_counts")
    return jobs.watermarked_level_counts(spark, log_source(data_dir, "listen_log"), wd)


def user_play_counter(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recoverable song-play counter per user id."""
    wd = run_work_dir(spark, work_dir, "play_counters")
    return jobs.play_counters(spark, log_source(data_dir, "listen_log"), wd)[0]


def artist_play_counter(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recoverable song-play counter per artist, fed by the same stream as the user counter."""
    wd = run_work_dir(spark, work_dir, "play_counters")
    return jobs.play_counters(spark, log_source(data_dir, "listen_log"), wd)[1]


def user_song_counts_view(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Listen records per payload user id, kept current as the view ``user_song_counts``."""
    wd = run_work_dir(spark, work_dir, "user_song_counts")
    return jobs.user_song_counts_view(spark, log_source(data_dir, "listen_log"), wd)


def update_passthrough(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every parsed listen event emitted once in update mode."""
    wd = run_work_dir(spark, work_dir, "update_passthrough")
    return jobs.update_passthrough(spark, log_source(data_dir, "listen_log"), wd)


def console_sink(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 num_rows: int = 20, truncate: bool = False) -> DataFrame:
    """Print each trigger's location counts to the driver's output under a query name.

    Returns the location counts the console showed (complete mode).
    """
    from cadence.operators import metrics as m
    wd = run_work_dir(spark, work_dir, "console_sink")
    lis = jobs._listens(spark, log_source(data_dir, "listen_log"), None, ["location"])
    jobs.console(m.location_counts(lis), "complete", name="location_counts_console",
                 truncate=truncate, num_rows=num_rows, checkpoint=f"{wd}/checkpoint")
    return jobs.location_counts(spark, log_source(data_dir, "listen_log"), f"{wd}/table")


def streaming_recommender(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The recommender application's final store after the player log."""
    wd = run_work_dir(spark, work_dir, "streaming_recommender")
    stored = compact_change_log(read_log(spark, data_dir, "pick_log"))
    out = run_recommender(spark, log_source(data_dir, "player_log"), load_catalog(spark, data_dir),
                          stored, wd)
    return out["store"]


def user_interactions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Users with at least ten actions, re-published in complete mode on the player stream."""
    wd = run_work_dir(spark, work_dir, "user_interactions")
    return jobs.player_metric(spark, log_source(data_dir, "player_log"), wd, "user_interactions")


def artist_preferences(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Positive (user, artist) preferences, re-published in complete mode on the player stream."""
    wd = run_work_dir(spark, work_dir, "artist_preferences")
    return jobs.player_metric(spark, log_source(data_dir, "player_log"), wd, "artist_preferences")


def track_popularity(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Positive tracks by revenue score, re-published in complete mode on the player stream."""
    wd = run_work_dir(spark, work_dir, "track_popularity")
    return jobs.player_metric(spark, log_source(data_dir, "player_log"), wd, "track_popularity")


def user_profiles(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-user recommender state after the player log, kept in streaming state."""
    wd = run_work_dir(spark, work_dir, "user_profiles")
    return jobs.user_profiles(spark, log_source(data_dir, "player_log"), wd)


def malformed_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Unreadable listen and player records written to a quarantine table."""
    wd = run_work_dir(spark, work_dir, "malformed_quarantine")
    return jobs.quarantine_malformed(
        spark, [log_source(data_dir, "listen_log"), log_source(data_dir, "player_log")], wd)
