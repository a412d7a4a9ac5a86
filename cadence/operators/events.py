"""Parsing record logs into typed listen and player events.

Every parser keeps the record's ``partition`` and ``offset`` (the arrival
order of a key's records) and produces exactly one row per distinct record:
an unreadable payload gives a row whose fields are all null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cadence.functions.jsonfields import (as_written, is_json, json_variant, payload_reason,
                                          select_json_fields)
from cadence.functions.scoring import action_score
from cadence.functions.text import utf8_text
from cadence.functions.timefields import event_time
from cadence.sources.logs import LOG_COLUMNS, distinct_records

# The nine fields of a player action, in payload order.
PLAYER_EVENT_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("track_id", IntegerType()),
    StructField("track_name", StringType()),
    StructField("artist_name", StringType()),
    StructField("album_title", StringType()),
    StructField("track_length_ms", IntegerType()),
    StructField("unit_price", DoubleType()),
    StructField("action_type", StringType()),
    StructField("timestamp", StringType()),
])

# The eighteen fields of a listen or page event, in payload order.
LISTEN_EVENT_SCHEMA = StructType([
    StructField("ts", LongType()),
    StructField("auth", StringType()),
    StructField("page", StringType()),
    StructField("song", StringType()),
    StructField("level", StringType()),
    StructField("artist", StringType()),
    StructField("gender", StringType()),
    StructField("method", StringType()),
    StructField("status", IntegerType()),
    StructField("userId", StringType()),
    StructField("lastName", StringType()),
    StructField("location", StringType()),
    StructField("track_id", IntegerType()),
    StructField("firstName", StringType()),
    StructField("sessionId", IntegerType()),
    StructField("userAgent", StringType()),
    StructField("registration", LongType()),
    StructField("itemInSession", IntegerType()),
])

# A stored recommendation, as published to the recommendation change log.
RECOMMENDATION_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("track_id", IntegerType()),
    StructField("track_name", StringType()),
    StructField("artist_name", StringType()),
    StructField("album_title", StringType()),
    StructField("unit_price", DoubleType()),
    StructField("score", DoubleType()),
    StructField("generated_at", StringType()),
])

# Room for offsets in front of which the partition number stands when a log position is one number.
OFFSETS = Decimal(1 << 63)

PLAYER_COLUMNS = ["partition", "offset"] + PLAYER_EVENT_SCHEMA.fieldNames()
LISTEN_COLUMNS = (["partition", "offset", "ts", "event_time"]
                  + LISTEN_EVENT_SCHEMA.fieldNames()[1:])


def decode_values(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Record key and value bytes as UTF-8 text (null for null or invalid bytes)."""
    log = distinct_records(log) if distinct else log
    return log.select("topic", "partition", "offset",
                      utf8_text(F.col("key")).alias("key_text"),
                      utf8_text(F.col("value")).alias("value_text"))


def _parse(log: DataFrame, schema: StructType, keep: list[str], distinct: bool) -> DataFrame:
    """Parse payloads into ``schema`` fields; with ``distinct`` one row per record.

    The parse runs in the scan, and copies are dropped from the parsed columns,
    so the shuffle carries only what a caller keeps.
    """
    texts = log.select(*keep, utf8_text(F.col("value")).alias("_text"))
    parsed = select_json_fields(texts, "_text", schema, keep)
    return distinct_records(parsed) if distinct else parsed


def parse_player_events(log: DataFrame, distinct: bool = True, keep_topic: bool = False) -> DataFrame:
    """Player log → ``partition, offset`` + the nine typed player-event fields.

    With ``distinct`` (the default) copies of a record landed twice appear
    once; a payload retried at a new offset is its own row. The topic column is
    kept only on request.
    """
    parsed = _parse(log, PLAYER_EVENT_SCHEMA, ["topic", "partition", "offset"], distinct)
    cols = (["topic"] if keep_topic else []) + PLAYER_COLUMNS
    return parsed.select(*cols)


def _only(schema: StructType, fields: list[str]) -> StructType:
    return StructType([schema[f] for f in fields])


def payload_fields(log: DataFrame, schema: StructType, fields: list[str], keep: list[str]) -> DataFrame:
    """The log columns in ``keep`` and the named payload fields of every row, copies included.

    Only these fields are read from the payload.
    """
    texts = log.select(*keep, utf8_text(F.col("value")).alias("_text"))
    return select_json_fields(texts, "_text", _only(schema, fields), keep)


def first_deliveries(log: DataFrame, fields: list[str]) -> DataFrame:
    """Listen events counted once however often their payload was delivered.

    ``payload`` (a digest of the value bytes), ``partition`` and ``offset`` of
    the first delivery and the named fields. Grouping by the digest also drops
    copies of a record, and equal payloads have equal fields, so the texts are
    group keys and a hash aggregate with map-side combining does the rest. The
    position travels as one number, the partition in front of the offset.
    """
    position = F.col("partition").cast("decimal(10,0)") * F.lit(OFFSETS) + F.col("offset")
    texts = log.where(F.col("value").isNotNull()).select(
        F.md5("value").alias("payload"), position.alias("_at"), utf8_text(F.col("value")).alias("_text"))
    parsed = select_json_fields(texts, "_text", _only(LISTEN_EVENT_SCHEMA, fields), ["payload", "_at"])
    first = parsed.groupBy("payload", *fields).agg(F.min("_at").alias("_at"))
    return first.select("payload", F.expr(f"cast(_at div {OFFSETS} as int)").alias("partition"),
                        (F.col("_at") % F.lit(OFFSETS)).cast("long").alias("offset"), *fields)


def score_events(events: DataFrame) -> DataFrame:
    """Adds ``action_score``: like 3, play 1, skip -1, dislike -3, anything else 0."""
    return events.withColumn("action_score", action_score(F.col("action_type")))


def parse_listen_events(log: DataFrame, distinct: bool = True, ts_unit: str = "s",
                        keep_topic: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Listen log → ``partition, offset, ts, event_time`` + the other 17 fields.

    ``event_time`` is ``ts`` read as epoch seconds (or ``ts_unit``) in UTC.
    ``keep`` names further log columns to carry, such as the broker
    ``timestamp``.
    """
    extra = list(keep or [])
    parsed = _parse(log, LISTEN_EVENT_SCHEMA, ["topic", "partition", "offset"] + extra, distinct)
    parsed = parsed.withColumn("event_time", event_time(F.col("ts"), ts_unit))
    cols = (["topic"] if keep_topic else []) + LISTEN_COLUMNS + extra
    return parsed.select(*cols)


def parse_schemaless(log: DataFrame, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payloads as variant JSON of any shape, every field and nesting kept, and the log columns in ``keep``."""
    log = distinct_records(log) if distinct else log
    return log.select("partition", "offset", json_variant(utf8_text(F.col("value"))).alias("data"), *keep)


def payload_users(log: DataFrame, keep: list[str], known: bool = False) -> DataFrame:
    """The columns in ``keep`` and ``user_id``, the payload's ``userId``, of rows with valid JSON.

    Strings are taken as they are and other values as their JSON text; with
    ``known`` only strings and numbers count as a user.
    """
    data, text = F.col("data"), utf8_text(F.col("value"))
    user = json_user_field(data, text) if known else json_text_field(data, "userId", text)
    ids = [c for c in keep if c not in ("partition", "offset")]
    parsed = parse_schemaless(log, distinct=False, keep=(*ids, "value"))
    return parsed.where(data.isNotNull()).select(*keep, user.alias("user_id"))


def drop_malformed(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Records whose value is valid UTF-8 strict JSON of any shape, unchanged."""
    log = distinct_records(log) if distinct else log
    return log.where(is_json(utf8_text(F.col("value")))).select(*LOG_COLUMNS)


def malformed_records(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Records whose value cannot be read as a JSON object, with the reason.

    ``reason`` is ``null_value``, ``invalid_utf8``, ``invalid_json`` or
    ``not_object``; ``value`` is the raw bytes so the record can be replayed.
    """
    log = distinct_records(log) if distinct else log
    return (log.select("topic", "partition", "offset", payload_reason(F.col("value")).alias("reason"),
                       "value")
            .where(F.col("reason").isNotNull()))


def known_user_filter(listens: DataFrame, user_col: str = "userId") -> DataFrame:
    """Events whose user id is present and not exactly the empty text."""
    u = F.col(user_col)
    return listens.where(u.isNotNull() & (u != F.lit("")))


def json_text_field(data, field: str, text):
    """Top-level ``field`` of variant JSON as text: a string as is, any other value as its JSON text.

    Null when the field is missing or JSON null or the value is not an object.
    ``text`` is what ``data`` was parsed from; numbers read as written there.
    """
    value = F.try_variant_get(data, f"$.{field}", "variant")
    as_json = as_written(text, F.when(~F.is_variant_null(value), F.to_json(value)), field)
    return (F.when(F.startswith(as_json, F.lit('"')), F.try_variant_get(value, "$", "string"))
            .otherwise(as_json))


def json_user_field(data, text, field: str = "userId"):
    """A user id from variant JSON: a string as is, a number as its literal text, else null."""
    value = F.try_variant_get(data, f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | \
        kind.startswith("DECIMAL")
    return (F.when(kind == F.lit("STRING"), F.try_variant_get(value, "$", "string"))
            .when(is_number, as_written(text, F.to_json(value), field)))
