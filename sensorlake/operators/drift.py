"""Slow drift: sums of small deviations from a sensor's usual values, which no single reading shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import utc_hour
from sensorlake.operators.faults import SERIES
from sensorlake.operators.joins import join_small
from sensorlake.session import written

SLACK = 0.5
MIN_PEAK = 8.0
CHUNK_MILLIS = 3_600_000


def standard_deviations(readings: DataFrame) -> DataFrame:
    """``[sensor, source, timestamp, value, z]``: how far normal readings are from what is usual at their hour of day.

    ``z`` is the difference from the series' mean in the same UTC hour, divided by
    the root of the series' mean squared difference. Series that hardly vary are left out.
    The readings are stored first: they are needed several times, and decoding them costs most.
    """
    key = F.struct(*SERIES, "_hour").alias("_key")
    rows = readings.where(~F.col("is_anomaly") & F.col("sensor").isNotNull() & F.col("event_time").isNotNull()).select(
        *SERIES, "timestamp", "value", utc_hour("event_time").alias("_hour")
    )
    rows = written(rows, "normal_readings")
    hours = rows.groupBy(*SERIES, "_hour").agg(F.avg("value").alias("_mean"), F.var_pop("value").alias("_var"), F.count("*").alias("_n"))
    series = Window.partitionBy(*SERIES)
    spread = F.sqrt(F.sum(F.col("_var") * F.col("_n")).over(series) / F.sum("_n").over(series))
    usual = hours.select(key, "_mean", spread.alias("_spread")).where(F.col("_spread") >= 1e-6)
    return join_small(rows.select("*", key), written(usual, "usual_values"), "_key", "inner").select(
        *SERIES, "timestamp", "value", ((F.col("value") - F.col("_mean")) / F.col("_spread")).alias("z")
    )


def _with_sums(rows: DataFrame, series: list[str], slack: float) -> DataFrame:
    """``rows`` with ``sum``, the running ``max(0, sum before + z - slack)`` of each series, by chunks of time.

    With plain running totals T, the sum is T minus the lowest T so far (0 at the
    start). Each chunk finds both for itself; what the chunks before it leave over
    follows from their totals and lowest points, one row a chunk.
    """
    inside = Window.partitionBy(*series, "_chunk").orderBy("timestamp", "value").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_total", F.sum(F.col("z") - slack).over(inside)).withColumn("_lowest", F.least(F.lit(0.0), F.min("_total").over(inside)))
    chunks = rows.groupBy(*series, "_chunk").agg(F.sum(F.col("z") - slack).alias("_step"), F.min("_lowest").alias("_dip"))
    so_far = Window.partitionBy(*series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.sum("_step").over(so_far) - F.col("_step"))
    left = F.col("_before") - F.least(F.lit(0.0), F.min(F.col("_before") + F.col("_dip")).over(earlier))
    key = F.struct(*series, "_chunk").alias("_key")
    carried = chunks.select(key, F.greatest(F.lit(0.0), left).alias("_left"))
    found = join_small(rows.select("*", key), written(carried, "carried_sums"), "_key", "inner")
    return found.withColumn("sum", F.greatest(F.col("_total") - F.col("_lowest"), F.col("_left") + F.col("_total"))).drop("_key", "_total", "_lowest", "_left")


def sensor_drift(readings: DataFrame, slack: float = SLACK, min_peak: float = MIN_PEAK, chunk: int = CHUNK_MILLIS) -> DataFrame:
    """Stretches in which a sensor stays above (``up``) or below (``down``) its usual values.

    For each site's sensor the deviations beyond ``slack`` are summed in order of
    time, never below 0. A stretch is a run of readings with a sum above 0; it is
    reported when its largest sum exceeds ``min_peak``. Returns ``[sensor, source,
    direction, start_timestamp, end_timestamp, n, peak]``.

    No series is sorted as a whole: chunks of time are summed in parallel, and only
    runs that touch the edge of a chunk are put together across chunks.
    """
    both = F.explode(F.array(F.struct(F.lit("up").alias("direction"), F.col("z")), F.struct(F.lit("down").alias("direction"), (-F.col("z")).alias("z")))).alias("_d")
    series = [*SERIES, "direction"]
    rows = standard_deviations(readings).select(*SERIES, "timestamp", "value", both).select(*SERIES, "timestamp", "value", "_d.*")
    rows = _with_sums(rows.withColumn("_chunk", F.col("timestamp") - F.pmod("timestamp", F.lit(chunk))), series, slack)

    inside = Window.partitionBy(*series, "_chunk").orderBy("timestamp", "value").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("_run", F.count_if(F.col("sum") <= 0).over(inside)).withColumn("_last", F.count_if(F.col("sum") <= 0).over(Window.partitionBy(*series, "_chunk")))
    up = F.col("sum") > 0
    runs = numbered.groupBy(*series, "_chunk", "_run", "_last").agg(
        F.min(F.when(up, F.col("timestamp"))).alias("start_timestamp"), F.max(F.when(up, F.col("timestamp"))).alias("end_timestamp"),
        F.count_if(up).alias("n"), F.max("sum").alias("peak"),
    )
    runs = written(runs, "drift_runs")
    measures = ["start_timestamp", "end_timestamp", "n", "peak"]
    at_edge = (F.col("_run") == 0) | (F.col("_run") == F.col("_last"))
    stretch = F.count_if(F.col("_run") > 0).over(Window.partitionBy(*series).orderBy("_chunk", "_run").rowsBetween(Window.unboundedPreceding, 0))
    joined = (
        runs.where(at_edge)
        .withColumn("_stretch", stretch)
        .groupBy(*series, "_stretch")
        .agg(F.min("start_timestamp").alias("start_timestamp"), F.max("end_timestamp").alias("end_timestamp"), F.sum("n").alias("n"), F.max("peak").alias("peak"))
    )
    return runs.where(~at_edge).select(*series, *measures).unionByName(joined.select(*series, *measures)).where(F.col("peak") > min_peak)
