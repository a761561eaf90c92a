"""Analytics jobs over the curated readings of the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import analytics, arrival, duplicates, faults, lookups, windows
from sensorlake.operators.readings import curated_readings, enrich_readings
from sensorlake.session import session_conf, written
from sensorlake.sources.tables import read_catalog, read_messages, shuffle_conf


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_readings(read_messages(spark, tables_dir))


def only_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated readings flagged as anomalies."""
    return analytics.only_anomalies(_curated(spark, tables_dir))


def sensor_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated humidity readings (exact name)."""
    return analytics.sensor_filter(_curated(spark, tables_dir), "humidity")


def tag_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated reading tagged ok or anomaly."""
    return analytics.tag_quality(_curated(spark, tables_dir))


def anomalies_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous readings per UTC hour of day."""
    return analytics.anomalies_by_hour(_curated(spark, tables_dir))


def top_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five hours of day with the most anomalies."""
    return analytics.top_anomaly_hours(_curated(spark, tables_dir))


def sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor mean, min, max, sample standard deviation and anomaly rate."""
    return analytics.sensor_stats(_curated(spark, tables_dir))


def sensor_source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor statistics broken down by site."""
    return analytics.sensor_source_stats(_curated(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean and anomaly count of temperature, in date order."""
    return analytics.daily_trend(_curated(spark, tables_dir), "temperature")


def daily_trend_all_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, readings and anomaly count of every sensor."""
    return analytics.daily_trend_all_sensors(_curated(spark, tables_dir))


def hourly_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, anomalies and anomaly rate per sensor and hour of day."""
    return analytics.hourly_anomaly_rate(_curated(spark, tables_dir))


def declared_vs_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender flag against threshold flag, per sensor."""
    return analytics.declared_vs_flagged(_curated(spark, tables_dir))


def count_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of curated readings with a positive value."""
    return analytics.count_readings(_curated(spark, tables_dir))


def list_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sensor names and whether each is a core type."""
    return analytics.list_sensors(_curated(spark, tables_dir))


def unit_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog-sensor readings whose unit differs from the catalog's, per sensor and unit."""
    return analytics.unit_mismatches(_curated(spark, tables_dir), read_catalog(spark, tables_dir))


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute window statistics per sensor."""
    return windows.window_stats(_curated(spark, tables_dir))


def hourly_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour window statistics per sensor."""
    return windows.hourly_window_stats(_curated(spark, tables_dir))


def sliding_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute windows sliding by five minutes, per sensor."""
    return windows.sliding_window_stats(_curated(spark, tables_dir), "10 minutes", "5 minutes")


def source_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute window statistics per sensor and site."""
    return windows.source_window_stats(_curated(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every sensor."""
    return lookups.latest_readings(_curated(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One curated reading per sensor, source, timestamp and value."""
    return duplicates.dedupe_readings(_curated(spark, tables_dir))


def replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of readings per sensor and site."""
    return duplicates.replay_duplicates(_curated(spark, tables_dir))


def anomaly_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive anomalies per sensor and site."""
    with session_conf(spark, shuffle_conf(spark, tables_dir)):
        return written(faults.anomaly_runs(_curated(spark, tables_dir), min_len=3), "anomaly_runs")


def fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault episodes: anomalies at most 15 minutes apart spanning at least 2 hours."""
    return faults.fault_episodes(_curated(spark, tables_dir), "15 minutes", "2 hours")


def tag_quality_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated reading, marked when it lies inside a fault episode of its series."""
    readings = _curated(spark, tables_dir)
    episodes = faults.fault_episodes(readings, "15 minutes", "2 hours")
    return faults.tag_quality_episodes(readings, episodes)


def late_readings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, readings arriving behind a two-minute watermark, by arrival order."""
    messages = read_messages(spark, tables_dir).withColumnRenamed("timestamp", "broker_time")
    readings = enrich_readings(messages, carry=("broker_time", "partition", "offset"))
    return arrival.late_readings_audit(readings, "2 minutes")


def late_readings_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and site, readings arriving behind a two-minute watermark, by arrival order."""
    messages = read_messages(spark, tables_dir).withColumnRenamed("timestamp", "broker_time")
    readings = enrich_readings(messages, carry=("broker_time", "partition", "offset"))
    return arrival.late_readings_audit(readings, "2 minutes", by=("sensor", "source"))


def fault_summary_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and site: fault episodes (15-minute gap, 2-hour minimum), their total and longest duration."""
    return faults.fault_summary(faults.fault_episodes(_curated(spark, tables_dir), "15 minutes", "2 hours"))


def fault_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fault episode with the anomalies of the site's other sensors in the same time."""
    readings = _curated(spark, tables_dir)
    return faults.fault_context(readings, faults.fault_episodes(readings, "15 minutes", "2 hours"))
