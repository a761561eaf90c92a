"""Lake maintenance: compaction, rebuild from raw, and zone reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import WATERMARK_DELAY, WINDOW_SIZE
from sensorlake.functions.time import utc_date
from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.operators.joins import join_small
from sensorlake.operators.windows import flatten_window, window_stats_nested
from sensorlake.schemas import CURATED_COLUMNS, CURATED_PARTITIONS, WINDOW_STAT_COLUMNS
from sensorlake.session import session_conf
from sensorlake.sinks.zones import PARQUET_WRITE_CONF, write_consumption, write_curated
from sensorlake.sources.lake import Lake, read_consumption, read_curated, read_raw

DEFAULT_ROWS_PER_FILE = 2_000_000


def compact_curated(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> None:
    """Rewrite a curated zone into fewer, larger files per partition at a new location.

    Each partition directory gets ``k = min(files before, ceil(rows / rows_per_file))``
    files: rows are spread over ``k`` slots by a hash of their content and shuffled
    by (directory, slot), so a large directory is still written by ``k`` tasks in
    parallel, and no directory ends with more files than it had. The source zone
    is only read.
    """
    zone = read_curated(spark, source_path)
    layout = (
        zone.select(*CURATED_PARTITIONS, F.col("_metadata.file_path").alias("_file"))
        .groupBy(*CURATED_PARTITIONS, "_file")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*CURATED_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("_files"), F.sum("_rows").alias("_rows"))
        .select(
            *[F.col(c).alias(f"_d_{c}") for c in CURATED_PARTITIONS],
            F.least(F.col("_files"), F.greatest(F.lit(1), F.ceil(F.col("_rows") / rows_per_file))).alias("_k"),
        )
    )
    cond = [zone[c].eqNullSafe(layout[f"_d_{c}"]) for c in CURATED_PARTITIONS]
    slotted = join_small(zone, layout, on=cond, how="inner").withColumn(
        "_slot", F.pmod(F.xxhash64(*CURATED_COLUMNS), F.col("_k"))
    )
    rows = (
        slotted.repartition(*[F.col(c) for c in CURATED_PARTITIONS], F.col("_slot"))
        .select(*CURATED_COLUMNS, *CURATED_PARTITIONS[1:])
        .sortWithinPartitions(*CURATED_PARTITIONS, "event_time")
    )
    with session_conf(spark, PARQUET_WRITE_CONF):
        (
            rows.write.mode("append")
            .option("compression", "snappy")
            .partitionBy(*CURATED_PARTITIONS)
            .parquet(target_path)
        )


def files_per_partition(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files in each partition directory of a curated zone."""
    zone = read_curated(spark, path)
    return (
        zone.select(*CURATED_PARTITIONS, F.col("_metadata.file_path").alias("_file"))
        .groupBy(*CURATED_PARTITIONS)
        .agg(F.count_distinct("_file").alias("files"))
    )


def rebuild_curated_from_raw(spark: SparkSession, raw_path: str, target_path: str) -> None:
    """Recreate a curated zone at a new location from the raw zone alone."""
    write_curated(read_raw(spark, raw_path).select(*CURATED_COLUMNS), target_path)


def zone_reconciliation_counts(raw: DataFrame, curated: DataFrame, consumption: DataFrame) -> DataFrame:
    """Per sensor and UTC date: rows in raw and curated, and observations in the consumption windows.

    One row per (sensor, dt) found in raw or curated. ``consumption_obs`` sums
    ``obs_count`` of the windows of that sensor that start on ``dt`` (0 when none).
    Each zone is reduced to one row per key before the (small) joins.
    """
    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("sensor", utc_date("event_time").alias("dt")).agg(F.count(F.lit(1)).alias(name))

    r, c = per_day(raw, "raw_rows"), per_day(curated, "curated_rows")
    obs = consumption.groupBy(
        F.col("sensor").alias("_o_sensor"), utc_date("window.start").alias("_o_dt")
    ).agg(F.sum("obs_count").alias("_obs"))
    keys = r.join(
        c, r["sensor"].eqNullSafe(c["sensor"]) & r["dt"].eqNullSafe(c["dt"]), "full_outer"
    ).select(
        F.coalesce(r["sensor"], c["sensor"]).alias("sensor"),
        F.coalesce(r["dt"], c["dt"]).alias("dt"),
        F.coalesce(r["raw_rows"], F.lit(0)).alias("raw_rows"),
        F.coalesce(c["curated_rows"], F.lit(0)).alias("curated_rows"),
    )
    joined = keys.join(
        obs, keys["sensor"].eqNullSafe(obs["_o_sensor"]) & keys["dt"].eqNullSafe(obs["_o_dt"]), "left"
    )
    return joined.select(
        "sensor", "dt", "raw_rows", "curated_rows", F.coalesce(F.col("_obs"), F.lit(0)).cast("long").alias("consumption_obs")
    )


def restate_windows(spark: SparkSession, lake: Lake, target_path: str, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Write the closed windows of a streamed lake anew, from all curated readings, and list those that changed.

    The stream closes a window when its watermark, the latest event time less
    ``delay``, passes the end; readings that come later reach the curated zone only.
    The corrected zone goes to ``target_path``; the lake is only read. Returns
    ``[window_start, window_end, sensor, stored_obs, mean, min, max, obs_count,
    anomaly_count]`` for each window with more readings than the stream counted.
    """
    curated = read_curated(spark, lake.curated)
    latest = curated.agg(F.max(F.unix_micros("event_time"))).first()[0]
    watermark = F.timestamp_micros(F.lit(latest).cast("long")) - F.expr(f"INTERVAL {delay}")
    write_consumption(window_stats_nested(curated, size).where(F.col("window.end") <= watermark), target_path)
    corrected = flatten_window(read_consumption(spark, target_path)).where("sensor is not null")
    stored = flatten_window(read_consumption(spark, lake.consumption)).select("window_start", "sensor", F.col("obs_count").alias("counted"))
    found = corrected.join(stored, ["window_start", "sensor"], "left").withColumn("stored_obs", F.coalesce("counted", F.lit(0)).cast("long"))
    return found.where("obs_count > stored_obs").select("window_start", "window_end", "sensor", "stored_obs", *WINDOW_STAT_COLUMNS)


# DuckDB SQL over the table sensor_messages for a lake that was streamed day by day: a window
# misses the readings of each day before which the watermark had passed its end.
RESTATE_WINDOWS_SQL = f"""WITH c AS (
  SELECT *, CAST(broker_time AS DATE) AS day, epoch(event_time)::BIGINT // 300 * 300 AS ws
  FROM ({CURATED_READINGS_SQL}) WHERE event_time IS NOT NULL AND sensor IS NOT NULL
),
latest AS (SELECT CAST(broker_time AS DATE) AS day, max(event_time) AS t FROM ({CURATED_READINGS_SQL}) GROUP BY 1),
marks AS (
  SELECT day, coalesce(epoch(max(t) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT - 120, 0) AS mark FROM latest
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end, sensor,
       count(*) FILTER (WHERE ws + 300 > mark) AS stored_obs, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(*) AS obs_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM c JOIN marks USING (day) GROUP BY ws, sensor HAVING count(*) FILTER (WHERE ws + 300 <= mark) > 0
"""

# DuckDB oracle for a lake backfilled from the table sensor_messages: raw and curated
# hold the curated readings, consumption the five-minute windows of them.
ZONE_RECONCILIATION_AFTER_BACKFILL_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL})
SELECT sensor, CAST(event_time AS DATE) AS dt, count(*) AS raw_rows, count(*) AS curated_rows,
       count(sensor) FILTER (WHERE event_time IS NOT NULL) AS consumption_obs
FROM curated GROUP BY 1, 2
"""
