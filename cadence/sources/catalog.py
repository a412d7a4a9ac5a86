"""The track catalog: tracks → albums → artists, from Parquet or a database.

``tracks`` are joined to ``albums`` on ``album_id`` and albums to ``artists``
on ``artist_id``; tracks with a null or dangling album, or whose album has a
null or dangling artist, drop out. Names are kept exactly, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.logs import read_table

# The joined catalog in DuckDB SQL over the stored tables.
CATALOG_SNAPSHOT_SQL = """
SELECT t.id AS track_id, t.name AS track_name, a.name AS artist_name, al.title AS album_title,
       t.milliseconds AS track_length_ms, CAST(t.unit_price AS DOUBLE) AS unit_price
FROM tracks t JOIN albums al ON t.album_id = al.id JOIN artists a ON al.artist_id = a.id
"""

CATALOG_COLUMNS = ["track_id", "track_name", "artist_name", "album_title",
                   "track_length_ms", "unit_price"]


def read_catalog_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tracks, albums, artists)`` stored as Parquet under ``data_dir``."""
    return (read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "albums"),
            read_table(spark, data_dir, "artists"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, id_column: str = "id",
                    num_partitions: int = 8, properties: dict[str, str] | None = None,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``id_column``.

    ``bounds`` are the id range used to split the scan (rows outside it are still
    read by the first and last ranges); when omitted they come from one small
    ``min``/``max`` aggregate, pushed to the database where it supports that.
    Credentials and driver go in ``properties``.
    """
    props = dict(properties or {})
    if bounds is None:
        row = (spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
               .agg(F.min(id_column), F.max(id_column)).first())
        lo, hi = (row[0], row[1]) if row is not None else (None, None)
        bounds = (int(lo or 0), int(hi or 0))
    lo, hi = bounds
    return (spark.read.format("jdbc").options(url=url, **props)
            .option("dbtable", table)
            .option("partitionColumn", id_column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(max(hi, lo + 1)))
            .option("numPartitions", str(max(1, num_partitions)))
            .load())


def read_catalog_jdbc(spark: SparkSession, url: str, *, schema: str | None = None,
                      num_partitions: int = 8,
                      properties: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tracks, albums, artists)`` read from a database in parallel id ranges."""
    prefix = f"{schema}." if schema else ""
    return tuple(read_jdbc_table(spark, url, prefix + t, num_partitions=num_partitions,
                                 properties=properties)
                 for t in ("tracks", "albums", "artists"))


def catalog_snapshot(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per track with its album title, artist name, length and price.

    Inner equi-joins on the ids. The albums and artists tables are far smaller
    than tracks; Catalyst and adaptive execution choose broadcast or
    sort-merge joins from their measured sizes.
    """
    t = tracks.select(F.col("id").cast("long").alias("track_id"), F.col("name").alias("track_name"),
                      F.col("album_id").cast("long").alias("album_id"),
                      F.col("milliseconds").cast("int").alias("track_length_ms"),
                      F.col("unit_price").cast("double").alias("unit_price"))
    al = albums.select(F.col("id").cast("long").alias("album_id"), F.col("title").alias("album_title"),
                       F.col("artist_id").cast("long").alias("artist_id"))
    ar = artists.select(F.col("id").cast("long").alias("artist_id"), F.col("name").alias("artist_name"))
    return (t.join(al, "album_id", "inner").join(ar, "artist_id", "inner")
            .select(*CATALOG_COLUMNS))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined catalog of the Parquet tables under ``data_dir``."""
    return catalog_snapshot(*read_catalog_tables(spark, data_dir))
