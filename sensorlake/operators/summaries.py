"""Stored summaries that merge: percentiles of values and sets of sites, for any longer period.

A summary is a few kilobytes however many readings it stands for. Reports over
days and months merge the stored ones and never read the readings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import WINDOW_SIZE
from sensorlake.functions.time import utc_date
from sensorlake.operators.readings import PARSED_READINGS_SQL

# Values kept per level of a percentile summary: the rank of a percentile is off by about 0.3 percent.
PERCENTILE_DETAIL = 1000
# Logarithm of the number of sites up to which a set of sites is exact; beyond it counts are off by about 1 percent.
SITE_DETAIL = 14


def _periods(day: Column) -> Column:
    """The day and the month that a date belongs to, as ``(period, start)``."""
    month = F.date_sub(day, F.dayofmonth(day) - 1)
    return F.array(F.struct(F.lit("day").alias("period"), day.alias("start")), F.struct(F.lit("month").alias("period"), month.alias("start")))


def value_summaries(readings: DataFrame, size: str = WINDOW_SIZE, detail: int = PERCENTILE_DETAIL) -> DataFrame:
    """``[sensor, window_start, readings, summary]``: a mergeable percentile summary of each window of event time."""
    windows = readings.where(F.col("event_time").isNotNull()).groupBy("sensor", F.window("event_time", size).alias("window"))
    summary = windows.agg(F.count("*").alias("readings"), F.kll_sketch_agg_double("value", F.lit(detail)).alias("summary"))
    return summary.select("sensor", F.col("window.start").alias("window_start"), "readings", "summary")


def value_percentiles(summaries: DataFrame, detail: int = PERCENTILE_DETAIL) -> DataFrame:
    """``[sensor, period, start, readings, p05, p50, p95]`` per day and month, from stored window summaries alone."""
    placed = summaries.select("sensor", "readings", "summary", F.explode(_periods(utc_date("window_start"))).alias("p"))
    merged = placed.groupBy("sensor", "p.period", "p.start").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", F.lit(detail)).alias("summary"))
    shares = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return merged.select("sensor", "period", "start", "readings", *[F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(n) for n, p in shares.items()])


def site_summaries(parsed: DataFrame, at: str = "broker_time", detail: int = SITE_DETAIL) -> DataFrame:
    """``[sensor, day, sites]``: the set of sites that sent a sensor on each UTC day of ``at``.

    The sets leave out empty text, so each site enters with a sign before it.
    """
    named = parsed.where(F.col("source").isNotNull())
    return named.groupBy("sensor", utc_date(at).alias("day")).agg(F.theta_sketch_agg(F.concat(F.lit("="), "source"), F.lit(detail)).alias("sites"))


def site_turnover(summaries: DataFrame, detail: int = SITE_DETAIL) -> DataFrame:
    """Sites per sensor in each day and month, those that arrived since the one before, and those that are gone.

    Works on stored daily sets alone. Returns ``[sensor, period, start, sites, arrived, gone]``.
    """
    placed = summaries.select("sensor", "sites", F.explode(_periods(F.col("day"))).alias("p"))
    sets = placed.groupBy("sensor", "p.period", "p.start").agg(F.theta_union_agg("sites", F.lit(detail)).alias("sites"))
    following = F.when(F.col("period") == "day", F.date_add("start", 1)).otherwise(F.add_months("start", 1))
    before = sets.select(F.col("sensor").alias("_sensor"), F.col("period").alias("_period"), following.alias("_start"), F.col("sites").alias("_before"))
    same = F.col("sensor").eqNullSafe(F.col("_sensor")) & (F.col("period") == F.col("_period")) & (F.col("start") == F.col("_start"))

    def size(sites: Column) -> Column:
        return F.theta_sketch_estimate(sites)

    return sets.join(before, same, "left").select(
        "sensor", "period", "start", size(F.col("sites")).alias("sites"),
        F.coalesce(size(F.theta_difference("sites", "_before")), size(F.col("sites"))).alias("arrived"),
        F.coalesce(size(F.theta_difference("_before", "sites")), F.lit(0)).cast("long").alias("gone"),
    )


# DuckDB SQL over the table sensor_messages: the same counts from the messages themselves.
SITE_TURNOVER_SQL = f"""
WITH s AS (SELECT DISTINCT sensor, period, CAST(date_trunc(period, broker_time) AS DATE) AS start, source
           FROM ({PARSED_READINGS_SQL}), (VALUES ('day'), ('month')) v(period) WHERE source IS NOT NULL),
     p AS (SELECT DISTINCT sensor, period, start FROM s),
     a AS (SELECT p.sensor, p.period, p.start, s.source, bool_or(s.start = p.start) AS now, bool_or(s.start <> p.start) AS before
           FROM p JOIN s ON s.sensor IS NOT DISTINCT FROM p.sensor AND s.period = p.period
            AND (s.start = p.start OR s.start = CASE p.period WHEN 'day' THEN p.start - INTERVAL 1 DAY ELSE p.start - INTERVAL 1 MONTH END)
           GROUP BY ALL)
SELECT sensor, period, start, count(*) FILTER (WHERE now) AS sites, count(*) FILTER (WHERE now AND NOT before) AS arrived,
       count(*) FILTER (WHERE before AND NOT now) AS gone
FROM a GROUP BY ALL
"""
