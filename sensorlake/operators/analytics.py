"""Batch analytics over curated readings: hourly anomalies, per-sensor statistics, trends.

Every query is a grouped aggregate with a partial (map-side) phase, so a hot
sensor or site never funnels its rows through one task: each task combines its
own rows before the shuffle, which moves one small row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import CORE_SENSORS, check_core_sensor
from sensorlake.functions.time import utc_date, utc_hour
from sensorlake.operators.joins import join_small
from sensorlake.operators.readings import CURATED_READINGS_SQL


def _rate_pct(numerator: Column, denominator: Column) -> Column:
    return F.lit(100.0) * numerator / denominator


def only_anomalies(readings: DataFrame) -> DataFrame:
    """Readings flagged by the thresholds (``is_anomaly``); the sender's flag plays no part."""
    return readings.where(F.col("is_anomaly"))


def sensor_filter(readings: DataFrame, sensor: str) -> DataFrame:
    """Readings of one core sensor type, matched exactly; other names raise ``ValueError``."""
    return readings.where(F.col("sensor") == F.lit(check_core_sensor(sensor)))


def tag_quality(readings: DataFrame) -> DataFrame:
    """Add ``quality``: ``anomaly`` for flagged readings, else ``ok``. Nothing is removed."""
    return readings.withColumn(
        "quality", F.when(F.col("is_anomaly"), F.lit("anomaly")).otherwise(F.lit("ok"))
    )


def anomalies_by_hour(readings: DataFrame) -> DataFrame:
    """Anomalous readings per UTC hour of day, pooled over days and sensors: ``[h, count]``."""
    return (
        readings.where(F.col("is_anomaly"))
        .groupBy(utc_hour("event_time").alias("h"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_anomaly_hours(readings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours with most anomalies, by count descending, ties by hour (null last)."""
    return anomalies_by_hour(readings).orderBy(F.desc("count"), F.asc_nulls_last("h")).limit(k)


def _value_stats(prefix_rows: bool = False) -> list[Column]:
    stats = [
        F.avg("value").alias("mean_val"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.stddev_samp("value").alias("std_dev"),
        _rate_pct(F.count_if(F.col("is_anomaly")), F.count(F.lit(1))).alias("anomaly_rate_pct"),
    ]
    return ([F.count(F.lit(1)).alias("readings")] if prefix_rows else []) + stats


def sensor_stats(readings: DataFrame) -> DataFrame:
    """Per exact sensor name: mean, min, max, sample standard deviation and anomaly rate in percent."""
    return readings.groupBy("sensor").agg(*_value_stats())


def sensor_source_stats(readings: DataFrame) -> DataFrame:
    """:func:`sensor_stats` broken down by site, with the row count of each group."""
    return readings.groupBy("sensor", "source").agg(*_value_stats(prefix_rows=True))


def daily_trend(readings: DataFrame, sensor: str = "temperature") -> DataFrame:
    """Daily mean and anomaly count of one sensor per UTC date, in date order (null date first)."""
    return (
        readings.where(F.col("sensor") == F.lit(sensor))
        .groupBy(utc_date("event_time").alias("dt"))
        .agg(F.avg("value").alias("daily_mean"), F.count_if(F.col("is_anomaly")).alias("anomaly_count"))
        .orderBy(F.asc_nulls_first("dt"))
    )


def daily_trend_all_sensors(readings: DataFrame) -> DataFrame:
    """Daily mean, reading count and anomaly count for every sensor and UTC date."""
    return readings.groupBy("sensor", utc_date("event_time").alias("dt")).agg(
        F.avg("value").alias("daily_mean"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )


def hourly_anomaly_rate(readings: DataFrame) -> DataFrame:
    """Readings, anomalies and anomaly rate per sensor and UTC hour of day."""
    return (
        readings.groupBy("sensor", utc_hour("event_time").alias("h"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_anomaly")).alias("anomalies"))
        .withColumn("rate_pct", _rate_pct(F.col("anomalies"), F.col("readings")))
    )


def declared_vs_flagged(readings: DataFrame) -> DataFrame:
    """How the sender's own flag and the threshold flag co-occur, per sensor: ``[sensor, anomaly, is_anomaly, n]``."""
    return readings.groupBy("sensor", "anomaly", "is_anomaly").agg(F.count(F.lit(1)).alias("n"))


def count_readings(readings: DataFrame, above: float = 0.0) -> DataFrame:
    """One row ``[n]``: readings with ``value > above``."""
    return readings.where(F.col("value") > F.lit(above)).agg(F.count(F.lit(1)).alias("n"))


def list_sensors(readings: DataFrame) -> DataFrame:
    """Distinct non-null sensor names, exact, and whether each is a core sensor type."""
    return (
        readings.where(F.col("sensor").isNotNull())
        .select("sensor")
        .distinct()
        .withColumn("in_catalog", F.col("sensor").isin(*CORE_SENSORS))
    )


def unit_mismatches(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings of catalog sensors whose unit is missing or differs from the catalog's, per sensor and unit."""
    units = catalog.select("sensor", F.col("unit").alias("_catalog_unit"))
    return (
        join_small(readings.select("sensor", "unit", "value"), units, on="sensor", how="inner")
        .where(F.col("unit").isNull() | (F.col("unit") != F.col("_catalog_unit")))
        .groupBy("sensor", "unit")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


# DuckDB oracles over the table sensor_messages, written independently of the Spark code.
_CURATED = f"WITH curated AS ({CURATED_READINGS_SQL})"

ONLY_ANOMALIES_SQL = f"""{_CURATED}
SELECT sensor, value, unit, timestamp, source, anomaly, event_time, is_anomaly FROM curated WHERE is_anomaly
"""

SENSOR_FILTER_HUMIDITY_SQL = f"""{_CURATED}
SELECT sensor, value, unit, timestamp, source, anomaly, event_time, is_anomaly FROM curated
WHERE sensor = 'humidity'
"""

TAG_QUALITY_SQL = f"""{_CURATED}
SELECT sensor, value, unit, timestamp, source, anomaly, event_time, is_anomaly,
       CASE WHEN is_anomaly THEN 'anomaly' ELSE 'ok' END AS quality
FROM curated
"""

ANOMALIES_BY_HOUR_SQL = f"""{_CURATED}
SELECT CAST(hour(event_time) AS INTEGER) AS h, count(*) AS count FROM curated WHERE is_anomaly GROUP BY 1
"""

TOP_ANOMALY_HOURS_SQL = f"""{_CURATED}
SELECT CAST(hour(event_time) AS INTEGER) AS h, count(*) AS count FROM curated WHERE is_anomaly
GROUP BY 1 ORDER BY count DESC, h ASC NULLS LAST LIMIT 5
"""

SENSOR_STATS_SQL = f"""{_CURATED}
SELECT sensor, avg(value) AS mean_val, min(value) AS min_val, max(value) AS max_val,
       stddev_samp(value) AS std_dev,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_pct
FROM curated GROUP BY sensor
"""

SENSOR_SOURCE_STATS_SQL = f"""{_CURATED}
SELECT sensor, source, count(*) AS readings, avg(value) AS mean_val, min(value) AS min_val,
       max(value) AS max_val, stddev_samp(value) AS std_dev,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_pct
FROM curated GROUP BY sensor, source
"""

DAILY_TREND_TEMPERATURE_SQL = f"""{_CURATED}
SELECT CAST(event_time AS DATE) AS dt, avg(value) AS daily_mean,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM curated WHERE sensor = 'temperature' GROUP BY 1 ORDER BY dt ASC NULLS FIRST
"""

DAILY_TREND_ALL_SENSORS_SQL = f"""{_CURATED}
SELECT sensor, CAST(event_time AS DATE) AS dt, avg(value) AS daily_mean, count(*) AS readings,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM curated GROUP BY 1, 2
"""

HOURLY_ANOMALY_RATE_SQL = f"""{_CURATED}
SELECT sensor, CAST(hour(event_time) AS INTEGER) AS h, count(*) AS readings,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS rate_pct
FROM curated GROUP BY 1, 2
"""

DECLARED_VS_FLAGGED_SQL = f"""{_CURATED}
SELECT sensor, anomaly, is_anomaly, count(*) AS n FROM curated GROUP BY 1, 2, 3
"""

COUNT_POSITIVE_READINGS_SQL = f"""{_CURATED}
SELECT count(*) AS n FROM curated WHERE value > 0
"""

LIST_SENSORS_SQL = f"""{_CURATED}
SELECT DISTINCT sensor, sensor IN ('temperature', 'humidity', 'pressure') AS in_catalog
FROM curated WHERE sensor IS NOT NULL
"""

UNIT_MISMATCHES_SQL = f"""{_CURATED}
SELECT c.sensor, c.unit, count(*) AS n, min(c.value) AS min_value, max(c.value) AS max_value
FROM curated c JOIN sensor_catalog k ON c.sensor = k.sensor
WHERE c.unit IS NULL OR c.unit <> k.unit
GROUP BY 1, 2
"""
