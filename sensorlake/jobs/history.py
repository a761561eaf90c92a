"""Jobs that look at a site's sensors over time: as-of values, percentiles, drift, limits, series and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import asof, drift, limits, series, summaries
from sensorlake.operators.readings import apply_catalog_rules, curated_readings, enrich_readings, parse_readings
from sensorlake.session import session_conf, written
from sensorlake.sources.tables import read_catalog, read_messages, shuffle_conf


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_readings(read_messages(spark, tables_dir))


def humidity_with_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every humidity reading with the temperature its site had last reported at that moment."""
    return asof.humidity_with_temperature(_curated(spark, tables_dir))


def value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of each sensor's values per day and month, merged from stored five-minute summaries."""
    stored = written(summaries.value_summaries(_curated(spark, tables_dir)), "value_summaries")
    return summaries.value_percentiles(stored)


def site_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that report each sensor, appear and fall away by day and month, from stored daily sets of sites."""
    messages = read_messages(spark, tables_dir).withColumnRenamed("timestamp", "broker_time")
    stored = written(summaries.site_summaries(parse_readings(messages, carry=["broker_time"])), "site_summaries")
    return summaries.site_turnover(stored)


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a sensor drifts away from its usual values without crossing an alert threshold."""
    with session_conf(spark, shuffle_conf(spark, tables_dir)):
        return written(drift.sensor_drift(_curated(spark, tables_dir)), "sensor_drift")


def learned_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert limits for every sensor and hour of day, learned from the readings the catalog's rules keep."""
    catalog = read_catalog(spark, tables_dir)
    return limits.learned_limits(apply_catalog_rules(parse_readings(read_messages(spark, tables_dir)), catalog), catalog)


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An hourly series without gaps for every site's sensor, over the time the topic covers."""
    messages = read_messages(spark, tables_dir)
    since, until = messages.agg(*[F.unix_micros(bound("timestamp")) for bound in (F.min, F.max)]).first()
    return series.hourly_series(curated_readings(messages), since, until)


def forecast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A forecast for each hour of the topic's last day, learned from the days before, next to what came."""
    messages = read_messages(spark, tables_dir)
    latest = messages.agg(F.unix_seconds(F.max("timestamp"))).first()[0]
    readings = enrich_readings(messages.withColumnRenamed("timestamp", "broker_time"), carry=["broker_time"])
    return series.forecast_readings(readings, latest and latest - latest % 86_400)
