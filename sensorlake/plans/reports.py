"""The analytics report job over the curated zone.

It writes four reports: the top anomaly hours, per-sensor statistics and the
temperature daily trend as CSV with a header (replacing earlier reports), and a
count report with the full-scan and the partition-pruned positive counts. Each
report is computed once; the statistics are returned by reading their report back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.analytics import count_readings, daily_trend, sensor_stats, top_anomaly_hours
from sensorlake.sinks.export import export_csv, read_csv_report
from sensorlake.sources.lake import pruned_count, read_curated

SENSOR_STATS_REPORT_SCHEMA = T.StructType(
    [T.StructField("sensor", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ["mean_val", "min_val", "max_val", "std_dev", "anomaly_rate_pct"]
    ]
)

COUNT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("event_year", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def report_paths(out_dir: str) -> dict[str, str]:
    """Where each report of one run is written under ``out_dir``."""
    return {
        name: f"{out_dir}/{name}"
        for name in ("top_anomaly_hours", "sensor_stats", "temperature_daily_trend", "counts")
    }


def run_analytics_reports(spark: SparkSession, curated_path: str, out_dir: str, sensor: str = "temperature") -> DataFrame:
    """Write the four reports for the curated zone at ``curated_path``; return the statistics report."""
    curated = read_curated(spark, curated_path)
    paths = report_paths(out_dir)
    export_csv(top_anomaly_hours(curated), paths["top_anomaly_hours"], single_file=True)
    export_csv(sensor_stats(curated), paths["sensor_stats"], single_file=True)
    export_csv(daily_trend(curated, sensor), paths["temperature_daily_trend"], single_file=True)
    full = count_readings(curated).select(
        F.lit("count_readings").alias("report"),
        F.lit(None).cast("string").alias("sensor"),
        F.lit(None).cast("int").alias("event_year"),
        "n",
    )
    pruned = pruned_count(curated, sensor).select(F.lit("pruned_count").alias("report"), "sensor", "event_year", "n")
    export_csv(full.unionByName(pruned), paths["counts"], single_file=True)
    return read_csv_report(spark, paths["sensor_stats"], SENSOR_STATS_REPORT_SCHEMA)
