"""Event-time window statistics per sensor (and optionally per site).

Windows are aligned to the Unix epoch, half-open ``[start, end)``, and computed
by Spark's ``window`` grouping, so the same function serves a batch table and a
watermarked stream. Aggregation is partial before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import WINDOW_SIZE
from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.schemas import WINDOW_STAT_COLUMNS


def window_measures() -> list[Column]:
    """mean, min, max of value; obs_count (rows with a sensor) and anomaly_count."""
    return [
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("sensor").alias("obs_count"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    ]


def window_stats_nested(
    readings: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str | None = None,
    by: Sequence[str] = ("sensor",),
) -> DataFrame:
    """Window statistics with the window kept as a ``window`` struct, as stored in the consumption zone.

    Readings with a null ``event_time`` belong to no window.
    """
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy(window.alias("window"), *by)
        .agg(*window_measures())
    )


def flatten_window(stats: DataFrame, by: Sequence[str] = ("sensor",)) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    return stats.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *by,
        *WINDOW_STAT_COLUMNS,
    )


def window_stats(
    readings: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str | None = None,
    by: Sequence[str] = ("sensor",),
) -> DataFrame:
    """Tumbling (or, with ``slide``, sliding) window statistics per ``by`` group, flattened."""
    return flatten_window(window_stats_nested(readings, size, slide, by), by)


def sliding_window_stats(readings: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Windows of ``size`` advancing by ``slide``; each reading counts in every window holding it."""
    return window_stats(readings, size, slide)


def hourly_window_stats(readings: DataFrame) -> DataFrame:
    """One-hour tumbling windows per sensor: the dashboard rollup of the five-minute windows."""
    return window_stats(readings, "1 hour")


def source_window_stats(readings: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Five-minute windows per sensor and site."""
    return window_stats(readings, size, by=("sensor", "source"))


def _window_sql(size_seconds: int, slide_seconds: int | None = None, by: str = "sensor") -> str:
    slide = slide_seconds or size_seconds
    copies = size_seconds // slide
    return f"""WITH curated AS ({CURATED_READINGS_SQL}),
starts AS (
  SELECT c.*, (epoch(event_time)::BIGINT // {slide} - k) * {slide} AS ws
  FROM curated c, range(0, {copies}) r(k)
  WHERE event_time IS NOT NULL
)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {size_seconds}) * 1000000) AS window_end,
       {by}, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(sensor) AS obs_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM starts GROUP BY ws, {by}
"""


# DuckDB oracles over the table sensor_messages.
WINDOW_STATS_SQL = _window_sql(300)
HOURLY_WINDOW_STATS_SQL = _window_sql(3600)
SLIDING_WINDOW_STATS_SQL = _window_sql(600, 300)
SOURCE_WINDOW_STATS_SQL = _window_sql(300, by="sensor, source")
