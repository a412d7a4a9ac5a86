"""The listening warehouse: song plays by day beside tables of users, tracks and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.listening import PLAY_COLUMNS, latest_user_details, song_plays
from cadence.session import run_work_dir
from cadence.sources.catalog import load_catalog, read_catalog_tables
from cadence.sources.logs import path_exists, read_log
from cadence.streaming.sinks import BatchTable


def load_plays(plays: DataFrame, path: str) -> DataFrame:
    """Append the plays that the table at ``path`` does not have yet; returns the table.

    The table is divided by ``play_date`` (plays without a time have a folder
    of their own). A play is known by its payload, so a later delivery or a
    rerun adds nothing, and a rerun after a failed write adds what is missing.
    """
    spark = plays.sparkSession
    schema = plays.schema
    if path_exists(spark, path):
        plays = plays.join(spark.read.schema(schema).parquet(path).select("payload"), "payload", "left_anti")
    (plays.select(schema.names).repartition("play_date", F.pmod(F.xxhash64("payload"), F.lit(16)))
     .write.partitionBy("play_date").mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)


def songplay_warehouse(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build or extend the warehouse under ``work_dir``; returns its song plays.

    ``songplays`` grows by new plays. ``users`` (each user's latest details),
    ``tracks`` and ``artists`` get a new version per run, and readers see the
    newest complete one.
    """
    root = run_work_dir(spark, work_dir, "songplay_warehouse")
    log = read_log(spark, data_dir, "listen_log")
    tracks, albums, artists = read_catalog_tables(spark, data_dir)
    for name, rows in (("users", latest_user_details(log)), ("tracks", load_catalog(spark, data_dir)),
                       ("artists", artists)):
        table = BatchTable(spark, f"{root}/{name}")
        newest = table.newest_id()
        table.write(rows, 0 if newest is None else newest + 1)
    plays = load_plays(song_plays(log, tracks, albums, artists), f"{root}/songplays")
    return plays.select(*PLAY_COLUMNS)
