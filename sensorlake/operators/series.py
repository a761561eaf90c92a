"""Regular series from irregular readings: hourly values without gaps, and forecasts of the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import utc_hour
from sensorlake.operators.faults import SERIES
from sensorlake.operators.readings import CURATED_READINGS_SQL

HOUR = 3600


def hourly_series(readings: DataFrame, since: int | None, until: int | None) -> DataFrame:
    """One value for each hour of each site's sensor, from its first hour with readings to its last.

    ``value`` is the mean of the hour's readings. Hours without any are ``filled``
    with points on the straight line between their neighbours. Readings whose event
    time lies outside ``since`` to ``until`` (microseconds of the epoch) come from wrong
    clocks and are left out; without bounds there are no rows. Returns ``[sensor, source, window_start,
    readings, value, filled]``.
    """
    seconds = F.unix_seconds("event_time")
    timed = readings.where(F.col("sensor").isNotNull() & F.unix_micros("event_time").between(F.lit(since), F.lit(until)))
    hours = timed.groupBy(*SERIES, (seconds - F.pmod(seconds, F.lit(HOUR))).alias("_hour")).agg(F.count("*").alias("readings"), F.avg("value").alias("value"))
    order = Window.partitionBy(*SERIES).orderBy("_hour")
    spans = hours.withColumns({"_next": F.lead("_hour").over(order), "_next_value": F.lead("value").over(order)})
    grid = F.explode(F.sequence("_hour", F.coalesce(F.col("_next") - HOUR, "_hour"), F.lit(HOUR))).alias("_at")
    filled = F.col("_at") > F.col("_hour")
    share = (F.col("_at") - F.col("_hour")) / (F.col("_next") - F.col("_hour"))
    return spans.select("*", grid).select(
        *SERIES, F.timestamp_seconds("_at").alias("window_start"), F.when(filled, 0).otherwise(F.col("readings")).alias("readings"),
        F.when(filled, F.col("value") + (F.col("_next_value") - F.col("value")) * share).otherwise(F.col("value")).alias("value"), filled.alias("filled"),
    )


def forecast_readings(readings: DataFrame, day_start: int | None, near: int = 1) -> DataFrame:
    """What each site's sensors will report in each hour of the day that begins at ``day_start`` (epoch seconds).

    A forecast is the median of the series' history within ``near`` hours of that
    hour of day, or of its whole history if it has none there: medians don't mind
    outliers and faults. The history are readings whose ``broker_time`` and event
    time both lie before the day. ``readings`` and ``actual`` are the number and mean
    of what came in that hour. Returns ``[sensor, source, h, forecast, readings, actual]``.
    """
    timed = readings.where(F.col("sensor").isNotNull() & F.col("source").isNotNull() & F.col("event_time").isNotNull())
    at, hour = F.unix_seconds("event_time"), utc_hour("event_time")
    history = timed.where((F.unix_seconds("broker_time") < F.lit(day_start)) & (at < F.lit(day_start))).select(*SERIES, "value", hour.alias("_hour"))
    hours = F.explode(F.array(*[F.pmod(F.col("_hour") + k, F.lit(24)) for k in range(-near, near + 1)])).alias("h")
    usual = history.select(*SERIES, "value", hours).groupBy(*SERIES, "h").agg(F.percentile_approx("value", 0.5).alias("_usual"))
    grid = history.groupBy(*SERIES).agg(F.percentile_approx("value", 0.5).alias("_overall")).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    came = timed.where(at.between(F.lit(day_start), F.lit(day_start) + 24 * HOUR - 1)).groupBy(*SERIES, hour.alias("h")).agg(F.count("*").alias("readings"), F.avg("value").alias("actual"))
    keys = [*SERIES, "h"]
    return grid.join(usual, keys, "left").join(came, keys, "left").select(*keys, F.coalesce("_usual", "_overall").alias("forecast"), F.coalesce("readings", F.lit(0)).alias("readings"), "actual")


# DuckDB SQL over the table sensor_messages.
HOURLY_SERIES_SQL = f"""
WITH b AS (SELECT min("timestamp") AS since, max("timestamp") AS until FROM sensor_messages),
     h AS (SELECT sensor, source, date_trunc('hour', event_time) AS first_hour, count(*) AS readings, avg(value) AS value
           FROM ({CURATED_READINGS_SQL}), b WHERE sensor IS NOT NULL AND event_time BETWEEN since AND until GROUP BY ALL),
     n AS (SELECT *, lead(first_hour) OVER w AS next, lead(value) OVER w AS next_value FROM h WINDOW w AS (PARTITION BY sensor, source ORDER BY first_hour)),
     g AS (SELECT *, unnest(generate_series(first_hour, coalesce(next - INTERVAL 1 HOUR, first_hour), INTERVAL 1 HOUR)) AS window_start FROM n)
SELECT sensor, source, window_start, CASE WHEN window_start = first_hour THEN readings ELSE 0 END AS readings,
       CASE WHEN window_start = first_hour THEN value
            ELSE value + (next_value - value) * (epoch(window_start) - epoch(first_hour)) / (epoch(next) - epoch(first_hour)) END AS value,
       window_start > first_hour AS filled
FROM g
"""
