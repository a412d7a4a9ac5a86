"""Event-time window counts (batch or streaming).

Windows are ``[start, start + size)`` aligned to the epoch; with a slide
shorter than the size each event falls into ``size / slide`` windows. The
aggregate is keyed by (window, level), so partial aggregation keeps the hot
groups small before the shuffle, and in a stream the state holds one row per
open window and level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "1 minute"      # window length of the level counts
WINDOW_SLIDE = "30 seconds"   # start spacing of the sliding level counts
WATERMARK_DELAY = "2 minutes"  # lateness allowed before a window is closed


def window_counts(listens: DataFrame, key: str = "level", size: str = WINDOW_SIZE,
                  slide: str | None = None, time_col: str = "event_time",
                  watermark: str | None = None) -> DataFrame:
    """Rows per (window, ``key``) as ``window_start, window_end, key, count``.

    Rows without an event time are left out. With ``watermark`` a stream
    drops rows older than the watermark and closes windows behind it.
    """
    df = listens.where(F.col(time_col).isNotNull())
    if watermark:
        df = df.withWatermark(time_col, watermark)
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (df.groupBy(win.alias("window"), F.col(key))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), key, "count"))


def tumbling_level_counts(listens: DataFrame) -> DataFrame:
    """Listen events per one-minute window and subscription level."""
    return window_counts(listens)


def sliding_level_counts(listens: DataFrame) -> DataFrame:
    """Listen events per level in one-minute windows starting every 30 seconds."""
    return window_counts(listens, slide=WINDOW_SLIDE)


def watermarked_level_counts(listens: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Tumbling level counts with a watermark; in append mode each window is emitted once."""
    return window_counts(listens, watermark=delay)


# ------------------------------------------------------------------ the same counts in DuckDB SQL

def _listen_times_sql() -> str:
    from cadence.operators.metrics import _json_objects, _text_field
    bigint_ts = ("CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') "
                 "THEN TRY_CAST(json_extract(j, '$.ts')::VARCHAR AS BIGINT) END AS ts")
    return "WITH" + _json_objects("listen_log") + f""",
ev AS (SELECT {bigint_ts}, {_text_field("level")} FROM obj),
timed AS (SELECT ts, level FROM ev WHERE ts IS NOT NULL)
"""


# Listen events per one-minute window (aligned to the epoch) and level.
TUMBLING_LEVEL_COUNTS_SQL = _listen_times_sql() + """
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 60) * 1000000) AS window_end, level, count(*) AS "count"
FROM (SELECT floor(ts / 60)::BIGINT * 60 AS w, level FROM timed) GROUP BY w, level
"""

# Listen events per level in one-minute windows starting every 30 seconds.
SLIDING_LEVEL_COUNTS_SQL = _listen_times_sql() + """
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 60) * 1000000) AS window_end, level, count(*) AS "count"
FROM (SELECT floor(ts / 30)::BIGINT * 30 AS w, level FROM timed
      UNION ALL SELECT floor(ts / 30)::BIGINT * 30 - 30 AS w, level FROM timed)
GROUP BY w, level
"""
