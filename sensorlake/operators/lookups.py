"""Lookups for serving: latest readings, anomaly listings and window previews."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.config import check_core_sensor
from sensorlake.functions.time import utc_date_before, utc_date_of, utc_timestamp_literal
from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.operators.windows import flatten_window
from sensorlake.schemas import CURATED_COLUMNS

_ORDER_KEYS = ["timestamp", "source", "value"]


def latest_readings(readings: DataFrame, sensor: str | None = None) -> DataFrame:
    """The latest reading of each exact sensor name, or of the one given.

    Latest means the largest ``timestamp``, then the larger ``source``, then the
    larger ``value``; nulls rank below every value. It is a ``max`` over a struct
    that leads with those keys, so every task reduces its rows to one per sensor
    before the shuffle, however many rows a sensor has.
    """
    if sensor is not None:
        readings = readings.where(F.col("sensor") == F.lit(sensor))
    rest = [c for c in CURATED_COLUMNS if c not in _ORDER_KEYS and c != "sensor"]
    best = F.max(F.struct(*_ORDER_KEYS, *rest)).alias("_best")
    return readings.groupBy("sensor").agg(best).select(
        "sensor", *[F.col(f"_best.{c}").alias(c) for c in CURATED_COLUMNS if c != "sensor"]
    )


def event_range_filter(
    df: DataFrame,
    start: str | _dt.datetime | None,
    end: str | _dt.datetime | None,
    partitioned: bool,
) -> DataFrame:
    """Keep rows with ``start <= event_time < end``.

    On a zone partitioned by event date the same range is also stated on the
    partition columns, so only the overlapping date directories are read.
    """
    if start is not None:
        df = df.where(F.col("event_time") >= utc_timestamp_literal(start))
    if end is not None:
        df = df.where(F.col("event_time") < utc_timestamp_literal(end))
    if partitioned and (start is not None or end is not None):
        day = F.make_date("event_year", "event_month", "event_day")
        if start is not None:
            df = df.where(day >= F.lit(utc_date_of(start)))
        if end is not None:
            df = df.where(day <= F.lit(utc_date_before(end)))
    return df


def list_anomalies(
    readings: DataFrame,
    sensor: str | None = None,
    start: str | _dt.datetime | None = None,
    end: str | _dt.datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Anomalous readings, newest first, optionally for one sensor and ``[start, end)``.

    ``readings`` may be the curated zone (with its date partition columns), in
    which case the range also prunes date partitions. Rows with a null
    ``event_time`` pass only when no range is given.
    """
    partitioned = "event_year" in readings.columns
    df = readings.where(F.col("is_anomaly"))
    if sensor is not None:
        df = df.where(F.col("sensor") == F.lit(sensor))
    df = event_range_filter(df, start, end, partitioned)
    df = df.select(*CURATED_COLUMNS).orderBy(F.desc_nulls_last("event_time"), F.desc_nulls_last("timestamp"))
    return df.limit(limit) if limit is not None else df


def sensor_preview(consumption: DataFrame, sensor: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest stored windows of one core sensor, in window order."""
    check_core_sensor(sensor)
    rows = consumption.where(F.col("sensor") == F.lit(sensor))
    return flatten_window(rows).orderBy("window_start").limit(n)


# DuckDB oracles over the table sensor_messages.
LATEST_READINGS_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL})
SELECT sensor, value, unit, timestamp, source, anomaly, event_time, is_anomaly FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor
      ORDER BY timestamp DESC NULLS LAST, source DESC NULLS LAST, value DESC NULLS LAST,
               unit DESC NULLS LAST, anomaly DESC NULLS LAST) AS rn
  FROM curated) WHERE rn = 1
"""

LIST_PRESSURE_ANOMALIES_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL})
SELECT sensor, value, unit, timestamp, source, anomaly, event_time, is_anomaly FROM curated
WHERE is_anomaly AND sensor = 'pressure'
  AND event_time >= TIMESTAMP '2026-03-10 00:00:00' AND event_time < TIMESTAMP '2026-03-12 00:00:00'
ORDER BY event_time DESC, timestamp DESC
"""

SENSOR_PREVIEW_TEMPERATURE_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL}),
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, sensor, value, is_anomaly
  FROM curated WHERE event_time IS NOT NULL AND sensor = 'temperature'
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, sensor,
       avg(value) AS mean, min(value) AS min, max(value) AS max, count(sensor) AS obs_count,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM w GROUP BY window_start, sensor ORDER BY window_start LIMIT 5
"""
