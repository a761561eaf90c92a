"""The lookup service's data work as Spark jobs: sensor previews rendered as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import check_core_sensor
from sensorlake.functions.json import to_json_records
from sensorlake.operators.lookups import sensor_preview
from sensorlake.sources.lake import Lake, read_serving_zone


def sensor_stats_lookup(spark: SparkSession, lake: Lake, sensor: str, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of one core sensor from the serving zone, as JSON records.

    An unknown sensor name raises ``ValueError``. From the consumption zone the
    sensor's earliest windows are returned; when it falls back to the curated
    zone, the sensor's first readings by timestamp, source and value (nulls
    first). Either way only that sensor's partitions are read.
    """
    check_core_sensor(sensor)
    zone, df = read_serving_zone(spark, lake)
    if zone == "consumption":
        rows = sensor_preview(df, sensor, n)
    else:
        rows = (
            df.where(F.col("sensor") == F.lit(sensor))
            .orderBy(F.asc_nulls_first("timestamp"), F.asc_nulls_first("source"), F.asc_nulls_first("value"))
            .limit(n)
        )
    return to_json_records(rows)
