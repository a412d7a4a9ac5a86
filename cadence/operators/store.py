"""The recommendation store as a change log: compaction and merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.jsonfields import select_json_fields
from cadence.functions.text import utf8_text
from cadence.functions.timefields import iso_utc
from cadence.operators.events import RECOMMENDATION_SCHEMA
from cadence.operators.metrics import latest_per_key
from cadence.sources.logs import distinct_records

STORE_COLUMNS = ["user_id", "track_id", "track_name", "artist_name", "album_title",
                 "unit_price", "score", "generated_at"]


def compact_change_log(log: DataFrame) -> DataFrame:
    """Current stored recommendation per key of a change log.

    The record with the greatest offset is a key's current value; a null value
    deletes the key. ``user_id`` is the key text.
    """
    recs = distinct_records(log).select(utf8_text(F.col("key")).alias("user_id"),
                                        "partition", "offset", "value")
    current = latest_per_key(recs, ["user_id"], ["offset", "partition"])
    texts = current.where(F.col("value").isNotNull()).select(
        F.col("user_id").alias("_key"), utf8_text(F.col("value")).alias("_text"))
    fields = select_json_fields(texts, "_text", RECOMMENDATION_SCHEMA, ["_key"])
    return fields.select(F.col("_key").alias("user_id"), *STORE_COLUMNS[1:])


def merge_recommendations(store: DataFrame, changes: DataFrame,
                          generated_at: Column | None = None) -> DataFrame:
    """Store after replacing the rows of users in ``changes``; other rows unchanged.

    ``generated_at`` of a replaced row is the write time (``generated_at``
    overrides it). A full outer join on ``user_id`` replaces and keeps rows in
    one pass; applying the same changes twice gives the same store.
    """
    stamp = generated_at if generated_at is not None else iso_utc(F.current_timestamp())
    new = changes.select("user_id", F.lit(True).alias("_changed"),
                         *[F.col(c).alias("_n_" + c) for c in STORE_COLUMNS[1:-1]])
    merged = store.select(*STORE_COLUMNS).join(new, "user_id", "full_outer")
    has_change = F.col("_changed").isNotNull()
    out = [F.col("user_id")]
    for c in STORE_COLUMNS[1:-1]:
        out.append(F.when(has_change, F.col("_n_" + c)).otherwise(F.col(c)).alias(c))
    out.append(F.when(has_change, stamp).otherwise(F.col("generated_at")).alias("generated_at"))
    return merged.select(*out)


def _store_sql() -> str:
    from cadence.operators.metrics import _double_field, _int_field, _text_field
    return f"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM pick_log),
keyed AS (SELECT try(decode(key)) AS user_id, "partition", "offset", value FROM rec),
current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC,
                                                              "partition" DESC) AS r FROM keyed)
            WHERE r = 1 AND value IS NOT NULL),
obj AS (SELECT user_id, CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))::JSON) = 'OBJECT'
                             THEN try(decode(value))::JSON END AS j FROM current)
SELECT user_id, {_int_field("track_id")}, {_text_field("track_name")}, {_text_field("artist_name")},
       {_text_field("album_title")}, {_double_field("unit_price")}, {_double_field("score")},
       {_text_field("generated_at")}
FROM obj
"""


# The current stored recommendation per key of the change log.
PICK_STORE_COMPACTION_SQL = _store_sql()


def as_store_rows(df: DataFrame) -> DataFrame:
    """Rows cast to the stored recommendation schema, so every batch of a store reads alike."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECOMMENDATION_SCHEMA.fields])
