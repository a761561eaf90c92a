"""Alert limits learned from the readings themselves, for each sensor type and hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import utc_hour
from sensorlake.operators.joins import join_small
from sensorlake.operators.readings import CATALOG_RULES_SQL
from sensorlake.session import written

SPREAD = 5.0


def middle_values(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``[group, n, middle]``: the exact middle value of each group in ascending order, the lower one of two.

    A group may hold any share of the rows. Approximate quantiles mark a narrow
    range around the middle; all rows are counted against it, and only the distinct
    values of the part that holds the middle are put in order. Wherever the
    approximation lies, the result is exact.
    """
    marks = rows.groupBy(group).agg(F.percentile_approx(value, [0.499, 0.501], 10_000).alias("_marks"))
    part = (F.col(value) >= F.col("_marks")[0]).cast("int") + (F.col(value) > F.col("_marks")[1]).cast("int")
    parted = join_small(rows.select(group, value), marks, group, "inner").select(group, value, part.alias("_part"))
    parts = parted.groupBy(group, "_part").agg(F.count("*").alias("_size"))
    ordered = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_size").over(Window.partitionBy(group))
    target = F.floor((total + 1) / 2)
    sizes = parts.select(group, "_part", total.alias("n"), (target - F.sum("_size").over(ordered) + F.col("_size")).alias("_rank"), "_size")
    holding = sizes.where((F.col("_rank") >= 1) & (F.col("_rank") <= F.col("_size"))).drop("_size")
    counts = join_small(parted, holding, [group, "_part"], "inner").groupBy(group, "n", "_rank", value).agg(F.count("*").alias("_copies"))
    up_to = F.sum("_copies").over(Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    reached = counts.withColumn("_up_to", up_to).where(F.col("_up_to") >= F.col("_rank"))
    return reached.groupBy(group, "n").agg(F.min(value).alias("middle"))


def learned_limits(readings: DataFrame, catalog: DataFrame, spread: float = SPREAD) -> DataFrame:
    """Limits for each sensor and UTC hour of day: the median and ``spread`` times the median deviation around it.

    ``[sensor, h, has_rule, readings, median, deviation, low, high, outside]``;
    ``has_rule`` tells whether the catalog sets an alert limit for the sensor, and
    ``outside`` counts the readings beyond the learned ones. Medians are exact.
    """
    timed = readings.where(F.col("sensor").isNotNull() & F.col("event_time").isNotNull())
    rows = written(timed.select(F.struct("sensor", utc_hour("event_time").alias("h")).alias("group"), "value"), "values_by_hour")
    medians = written(middle_values(rows, "group", "value"), "medians")
    apart = join_small(rows, medians, "group", "inner").select("group", "value", "n", "middle", F.abs(F.col("value") - F.col("middle")).alias("apart"))
    deviations = written(middle_values(apart, "group", "apart").select("group", F.col("middle").alias("deviation")), "deviations")

    def limit(sign: int) -> Column:
        return F.col("middle") + F.lit(sign * spread) * F.col("deviation")

    beyond = (F.col("value") < limit(-1)) | (F.col("value") > limit(1))
    counted = join_small(apart, deviations, "group", "inner").groupBy("group", "n", "middle", "deviation").agg(F.count_if(beyond).alias("outside"))
    ruled = catalog.where(F.col("alert_below").isNotNull() | F.col("alert_above").isNotNull()).select("sensor", F.lit(True).alias("_ruled")).distinct()
    return join_small(counted.select("group.sensor", "group.h", "*"), ruled, "sensor", "left").select(
        "sensor", "h", F.coalesce("_ruled", F.lit(False)).alias("has_rule"), F.col("n").alias("readings"), F.col("middle").alias("median"),
        "deviation", limit(-1).alias("low"), limit(1).alias("high"), "outside",
    )


# DuckDB SQL over the tables sensor_messages and sensor_catalog.
LEARNED_LIMITS_SQL = f"""
WITH r AS (SELECT sensor, hour(event_time) AS h, value FROM ({CATALOG_RULES_SQL}) WHERE sensor IS NOT NULL AND event_time IS NOT NULL),
     m AS (SELECT sensor, h, count(*) AS readings, quantile_disc(value, 0.5) AS median FROM r GROUP BY ALL),
     d AS (SELECT sensor, h, readings, median, quantile_disc(abs(value - median), 0.5) AS deviation FROM r JOIN m USING (sensor, h) GROUP BY ALL)
SELECT sensor, CAST(h AS INTEGER) AS h,
       sensor IN (SELECT sensor FROM sensor_catalog WHERE alert_below IS NOT NULL OR alert_above IS NOT NULL) AS has_rule,
       readings, median, deviation, median - 5 * deviation AS low, median + 5 * deviation AS high,
       count(*) FILTER (WHERE value < median - 5 * deviation OR value > median + 5 * deviation) AS outside
FROM r JOIN d USING (sensor, h) GROUP BY ALL
"""
