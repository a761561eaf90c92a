"""Analytics, window statistics, lookups and duplicates against SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.config import check_core_sensor
from sensorlake.jobs import analytics as jobs
from sensorlake.operators import analytics, duplicates, lookups, windows
from sensorlake.operators.readings import curated_readings
from sensorlake.sources.tables import read_messages
from tests.oracle import assert_same, assert_same_frames, duck

CASES = [
    (jobs.only_anomalies, analytics.ONLY_ANOMALIES_SQL),
    (jobs.sensor_filter, analytics.SENSOR_FILTER_HUMIDITY_SQL),
    (jobs.tag_quality, analytics.TAG_QUALITY_SQL),
    (jobs.anomalies_by_hour, analytics.ANOMALIES_BY_HOUR_SQL),
    (jobs.top_anomaly_hours, analytics.TOP_ANOMALY_HOURS_SQL),
    (jobs.sensor_stats, analytics.SENSOR_STATS_SQL),
    (jobs.sensor_source_stats, analytics.SENSOR_SOURCE_STATS_SQL),
    (jobs.daily_trend, analytics.DAILY_TREND_TEMPERATURE_SQL),
    (jobs.daily_trend_all_sensors, analytics.DAILY_TREND_ALL_SENSORS_SQL),
    (jobs.hourly_anomaly_rate, analytics.HOURLY_ANOMALY_RATE_SQL),
    (jobs.declared_vs_flagged, analytics.DECLARED_VS_FLAGGED_SQL),
    (jobs.count_readings, analytics.COUNT_POSITIVE_READINGS_SQL),
    (jobs.list_sensors, analytics.LIST_SENSORS_SQL),
    (jobs.unit_mismatches, analytics.UNIT_MISMATCHES_SQL),
    (jobs.window_stats, windows.WINDOW_STATS_SQL),
    (jobs.hourly_window_stats, windows.HOURLY_WINDOW_STATS_SQL),
    (jobs.sliding_window_stats, windows.SLIDING_WINDOW_STATS_SQL),
    (jobs.source_window_stats, windows.SOURCE_WINDOW_STATS_SQL),
    (jobs.latest_readings, lookups.LATEST_READINGS_SQL),
    (jobs.replay_duplicates, duplicates.REPLAY_DUPLICATES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_dir, dataset, job, sql):
    tables = f"{data_dir}/{dataset}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_top_hours_order(spark, sf001):
    rows = jobs.top_anomaly_hours(spark, sf001).collect()
    keys = [(-r["count"], r["h"] if r["h"] is not None else 99) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 5


def test_daily_trend_order_and_law(spark, odd):
    rows = jobs.daily_trend(spark, odd).collect()
    dates = [r["dt"] for r in rows]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    readings = curated_readings(read_messages(spark, odd))
    flagged = readings.where((F.col("sensor") == "temperature") & F.col("is_anomaly")).count()
    assert sum(r["anomaly_count"] for r in rows) == flagged


def test_hour_counts_sum_to_anomalies(spark, odd):
    readings = curated_readings(read_messages(spark, odd))
    total = sum(r["count"] for r in analytics.anomalies_by_hour(readings).collect())
    assert total == readings.where("is_anomaly").count()


def test_window_laws(spark, odd):
    readings = curated_readings(read_messages(spark, odd))
    five = windows.window_stats(readings)
    sliding = windows.window_stats(readings, "5 minutes", "5 minutes")
    assert_same_frames(five, sliding)
    hourly = windows.hourly_window_stats(readings)
    rolled = (
        five.groupBy(F.window("window_start", "1 hour").start.alias("window_start"), "sensor")
        .agg(F.sum("obs_count").alias("obs_count"), F.sum("anomaly_count").alias("anomaly_count"))
    )
    assert_same_frames(hourly.select("window_start", "sensor", "obs_count", "anomaly_count"), rolled)
    null_sensor = five.where(F.col("sensor").isNull()).select("obs_count").distinct().collect()
    assert all(r["obs_count"] == 0 for r in null_sensor)


def test_dedupe_keeps_one_per_key(spark, odd):
    readings = curated_readings(read_messages(spark, odd))
    deduped = duplicates.dedupe_readings(readings)
    keys = ["sensor", "source", "timestamp", "value"]
    assert deduped.count() == readings.select(*keys).distinct().count()
    assert deduped.groupBy(*keys).count().where("count > 1").count() == 0


def test_latest_for_one_sensor(spark, sf001):
    readings = curated_readings(read_messages(spark, sf001))
    one = lookups.latest_readings(readings, "pressure").collect()
    everyone = {r["sensor"]: r for r in lookups.latest_readings(readings).collect()}
    assert len(one) == 1 and one[0] == everyone["pressure"]


def test_unknown_sensor_name_is_rejected(spark, sf001):
    readings = curated_readings(read_messages(spark, sf001))
    for name in ("Humidity", " humidity", "co2"):
        with pytest.raises(ValueError):
            analytics.sensor_filter(readings, name)
    assert check_core_sensor("humidity") == "humidity"
