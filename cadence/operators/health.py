"""Hourly health of a record log: volume, copies, resent and unreadable payloads, delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.jsonfields import payload_reason
from cadence.functions.timefields import event_time
from cadence.operators.events import LISTEN_EVENT_SCHEMA, PLAYER_EVENT_SCHEMA, payload_fields
from cadence.operators.metrics import LISTEN_FIELDS_SQL, PLAYER_EVENTS_SQL
from cadence.session import materialize

#: Client times as players write them: ISO-8601 in UTC, whole seconds or microseconds.
CLIENT_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00$"
#: Percentages of the delay columns.
DELAYS = {"median_delay": 50, "p99_delay": 99}
HOUR = 3600
SECOND = 1_000_000


def _delay_at(delays: DataFrame, percents: dict[str, int]) -> DataFrame:
    """The smallest ``delay`` of each hour that at least so many percent of its delays do not exceed.

    A histogram by whole seconds finds the second that holds the wanted delay,
    then only the delays of that second are put in order.
    """
    exact = delays.groupBy("hour", F.floor(F.col("delay") / SECOND).alias("second"), "delay").agg(F.count("*").alias("n"))
    seconds = Window.partitionBy("hour").orderBy("second")
    upto = F.sum("n").over(seconds.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    places = exact.groupBy("hour", "second").agg(F.sum("n").alias("n")).select(
        "hour", "second", (upto - F.col("n")).alias("before"), upto.alias("upto"),
        F.sum("n").over(Window.partitionBy("hour")).alias("all"))
    reached = lambda count, percent: F.col(count) * 100 >= F.col("all") * percent
    wanted = places.where(F.array_contains(F.array(*[reached("upto", p) & ~reached("before", p) for p in percents.values()]), True))
    inside = Window.partitionBy("hour", "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = exact.join(wanted.drop("upto"), ["hour", "second"]).withColumn("upto", F.col("before") + F.sum("n").over(inside))
    return ranked.groupBy("hour").agg(*[
        (F.min(F.when(reached("upto", p), F.col("delay"))) / SECOND).alias(name) for name, p in percents.items()])


def _health(name: str, log: DataFrame, happened: Column) -> DataFrame:
    """Health of a log whose payloads tell when an event happened; ``log`` has its rows, copies included."""
    rows = log.select(
        "partition", "offset", "timestamp", F.md5("value").alias("payload"),
        payload_reason(F.col("value")).isNotNull().alias("unreadable"),
        (F.unix_micros("timestamp") - F.unix_micros(happened)).alias("delay"))
    # Copies are equal in every column, so grouping by all of them counts them without carrying payloads.
    records = materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).withColumn(
        "hour", F.floor(F.unix_seconds("timestamp") / HOUR) * HOUR))
    volume = records.groupBy("hour").agg(
        F.count("*").alias("records"), F.sum(F.col("n") - 1).alias("copies"), F.count("payload").alias("payloads"),
        F.count_if("unreadable").alias("unreadable"))
    # All deliveries of a payload but its first are resent.
    first = (records.where(F.col("payload").isNotNull()).groupBy("payload")
             .agg(F.min(F.struct("partition", "offset", "hour")).alias("at"))
             .groupBy(F.col("at.hour").alias("hour")).agg(F.count("*").alias("firsts")))
    delays = _delay_at(records.where(F.col("delay").isNotNull()).select("hour", "delay"), DELAYS)
    return volume.join(first, "hour", "left").join(delays, "hour", "left").select(
        F.lit(name).alias("log"), event_time(F.col("hour")).alias("hour"), "records", "copies",
        (F.col("payloads") - F.coalesce("firsts", F.lit(0))).alias("resent"), "unreadable", *DELAYS)


def stream_health(listen_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """One row per log and UTC hour of broker time; delays run from event time to broker time, in seconds."""
    keep = ["partition", "offset", "timestamp", "value"]
    listens = payload_fields(listen_log, LISTEN_EVENT_SCHEMA, ["ts"], keep)
    sent = player_log.withColumnRenamed("timestamp", "arrived")
    actions = payload_fields(sent, PLAYER_EVENT_SCHEMA, ["timestamp"], ["partition", "offset", "arrived", "value"])
    actions = actions.withColumnRenamed("timestamp", "client_time").withColumnRenamed("arrived", "timestamp")
    client = F.when(F.regexp_like("client_time", F.lit(CLIENT_TIME)), F.col("client_time").try_cast("timestamp"))
    return _health("listen_log", listens, event_time(F.col("ts"))).unionByName(
        _health("player_log", actions, client))


def _health_sql(log: str, fields: str, happened: str) -> str:
    return f"""
SELECT '{log}' AS log, v.*, d.median_delay, d.p99_delay FROM (
  SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS records, CAST(sum(n - 1) AS BIGINT) AS copies,
         count(*) FILTER (place > 1 AND value IS NOT NULL) AS resent, count(*) FILTER (bad) AS unreadable
  FROM (SELECT r.*, row_number() OVER (PARTITION BY value ORDER BY r."partition", r."offset") AS place, o.j IS NULL AS bad
        FROM (SELECT "partition", "offset", "timestamp", value, count(*) AS n FROM {log} GROUP BY ALL) r
        JOIN ({fields} SELECT "partition", "offset", j FROM obj) o
          ON o."partition" = r."partition" AND o."offset" = r."offset") GROUP BY 1) v
LEFT JOIN (
  SELECT hour, min(delay) FILTER (place * 100 >= n * 50) AS median_delay, min(delay) FILTER (place * 100 >= n * 99) AS p99_delay
  FROM (SELECT hour, delay, row_number() OVER (PARTITION BY hour ORDER BY delay) AS place, count(*) OVER (PARTITION BY hour) AS n
        FROM (SELECT date_trunc('hour', r."timestamp") AS hour,
                     (epoch_us(r."timestamp") - epoch_us({happened})) / 1000000 AS delay
              FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM {log}) r
              JOIN ({fields} SELECT * FROM ev) e ON e."partition" = r."partition" AND e."offset" = r."offset")
        WHERE delay IS NOT NULL) GROUP BY hour) d ON d.hour = v.hour
"""


# The same result in DuckDB SQL.
STREAM_HEALTH_SQL = _health_sql("listen_log", LISTEN_FIELDS_SQL, "e.event_time") + " UNION ALL " + _health_sql(
    "player_log", PLAYER_EVENTS_SQL, f"CASE WHEN regexp_matches(e.\"timestamp\", '{CLIENT_TIME}') "
    "THEN TRY_CAST(e.\"timestamp\" AS TIMESTAMPTZ) END")
