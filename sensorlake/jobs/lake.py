"""Jobs that write lake zones from the message table and query them.

Each run writes into a new folder under the session's shared work folder and
returns what it reads back, so every result comes from the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake.functions.json import to_json_records
from sensorlake.operators import lookups
from sensorlake.operators.duplicates import missing_from_curated as missing_rows
from sensorlake.operators.readings import curated_readings, parse_readings
from sensorlake.plans import clustering, layout, maintenance, repair, reports, serving
from sensorlake.plans.ingest import backfill_lake, consumption_rows
from sensorlake.plans.ingest import reprocess_with_catalog as reprocess
from sensorlake.schemas import CURATED_COLUMNS
from sensorlake.session import new_run_dir, session_conf, written
from sensorlake.sinks.export import export_csv, read_csv_report
from sensorlake.sinks.zones import write_curated, write_raw, write_raw_archive
from sensorlake.sources import lake as zones
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_catalog, read_messages, shuffle_conf

WINDOW_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("obs_count", T.LongType()),
        T.StructField("anomaly_count", T.LongType()),
    ]
)


def _new_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(new_run_dir(spark, name))


def _with_curated_zone(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, DataFrame]:
    lake = _new_lake(spark, name)
    write_curated(curated_readings(read_messages(spark, tables_dir)), lake.curated)
    return lake, zones.read_curated(spark, lake.curated)


def _with_backfilled_lake(spark: SparkSession, tables_dir: str, name: str) -> Lake:
    lake = _new_lake(spark, name)
    backfill_lake(read_messages(spark, tables_dir), lake)
    return lake


def curated_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated zone (Snappy Parquet by sensor and event date) and read it back."""
    return _with_curated_zone(spark, tables_dir, "curated_zone")[1]


def raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw zone (JSON lines by ingest hour) and read it back."""
    lake = _new_lake(spark, "raw_zone")
    write_raw(curated_readings(read_messages(spark, tables_dir)), lake.raw)
    return zones.read_raw(spark, lake.raw)


def raw_archive_verbatim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every payload unparsed (rejects included) by ingest hour, and read it back."""
    lake = _new_lake(spark, "raw_archive_verbatim")
    write_raw_archive(read_messages(spark, tables_dir), lake.archive)
    return zones.read_raw_archive(spark, lake.archive)


def curated_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the curated zone as the SQL view ``curated`` and return all its rows."""
    lake, _ = _with_curated_zone(spark, tables_dir, "curated_view")
    zones.register_views(spark, lake)
    return spark.sql("SELECT * FROM curated")


def event_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event years of the curated zone and the latest one."""
    return zones.event_years(_with_curated_zone(spark, tables_dir, "event_years")[1])


def pruned_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive temperature readings of the latest event year, from those partitions only."""
    return zones.pruned_count(_with_curated_zone(spark, tables_dir, "pruned_count")[1], "temperature")


def pruning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and rows of the curated zone against the temperature/latest-year partitions."""
    return zones.pruning_report(_with_curated_zone(spark, tables_dir, "pruning_report")[1], "temperature")


def slice_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated zone rows of pressure in 2026 with a value above 1000."""
    return zones.slice_lake(_with_curated_zone(spark, tables_dir, "slice_lake")[1], "pressure", 2026, 1000.0)


def list_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pressure anomalies from 2026-03-10 to 2026-03-12 UTC, newest first, from those date partitions."""
    zone = _with_curated_zone(spark, tables_dir, "list_anomalies")[1]
    return lookups.list_anomalies(zone, "pressure", "2026-03-10 00:00:00", "2026-03-12 00:00:00")


def batch_ingest_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all three zones from the whole table; return the consumption zone read back."""
    return consumption_rows(spark, _with_backfilled_lake(spark, tables_dir, "batch_ingest_lake"))


def reprocess_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a new lake under the sensor catalog's rules; return what they change for each sensor."""
    lake = _new_lake(spark, "reprocess_with_catalog")
    return reprocess(read_messages(spark, tables_dir), read_catalog(spark, tables_dir), lake)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the consumption zone as CSV with a header and read the export back."""
    lake = _with_backfilled_lake(spark, tables_dir, "csv_export")
    path = f"{lake.root}/exports/window_stats"
    export_csv(consumption_rows(spark, lake), path)
    return read_csv_report(spark, path, WINDOW_EXPORT_SCHEMA)


def sensor_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earliest stored temperature windows of the consumption zone."""
    lake = _with_backfilled_lake(spark, tables_dir, "sensor_preview")
    return lookups.sensor_preview(zones.read_consumption(spark, lake.consumption), "temperature", 5)


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature preview rows rendered as JSON records."""
    lake = _with_backfilled_lake(spark, tables_dir, "json_records")
    preview = lookups.sensor_preview(zones.read_consumption(spark, lake.consumption), "temperature", 5)
    return to_json_records(preview)


def zone_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving zone of a backfilled lake and its row count."""
    return zones.zone_fallback(spark, _with_backfilled_lake(spark, tables_dir, "zone_fallback"))


def sensor_stats_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats lookup for temperature: up to five rows of the serving zone as JSON records."""
    lake = _with_backfilled_lake(spark, tables_dir, "sensor_stats_lookup")
    return serving.sensor_stats_lookup(spark, lake, "temperature")


def documented_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all zones under the documented layout; return the curated zone read back."""
    lake = layout.DocumentedLake(new_run_dir(spark, "documented_layout"))
    layout.write_documented(curated_readings(read_messages(spark, tables_dir)), lake)
    return layout.read_documented_curated(spark, lake)


def missing_from_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in the raw zone missing from the curated zone of a backfilled lake."""
    lake = _with_backfilled_lake(spark, tables_dir, "missing_from_curated")
    raw = zones.read_raw(spark, lake.raw).select(*CURATED_COLUMNS)
    with session_conf(spark, shuffle_conf(spark, tables_dir)):
        return written(missing_rows(raw, zones.read_curated(spark, lake.curated)), "missing_from_curated")


def rebuild_curated_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a curated zone at a new location from the raw zone alone; read it back."""
    lake = _new_lake(spark, "rebuild_curated_from_raw")
    write_raw(curated_readings(read_messages(spark, tables_dir)), lake.raw)
    target = f"{lake.root}/curated_rebuilt"
    maintenance.rebuild_curated_from_raw(spark, lake.raw, target)
    return zones.read_curated(spark, target)


def zone_reconciliation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day, rows in raw and curated and observations in consumption, after a backfill."""
    lake = _with_backfilled_lake(spark, tables_dir, "zone_reconciliation_counts")
    return maintenance.zone_reconciliation_counts(
        zones.read_raw(spark, lake.raw),
        zones.read_curated(spark, lake.curated),
        zones.read_consumption(spark, lake.consumption),
    )


def analytics_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the analytics reports of the curated zone; return the per-sensor statistics report."""
    lake, _ = _with_curated_zone(spark, tables_dir, "analytics_reports")
    return reports.run_analytics_reports(spark, lake.curated, f"{lake.root}/reports")



def repair_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A corrected curated zone in a new place, with known sender mistakes repaired; read back."""
    parsed = parse_readings(read_messages(spark, tables_dir))
    return repair.write_repaired(spark, parsed, read_catalog(spark, tables_dir), new_run_dir(spark, "repair_readings"))


def cluster_curated_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the curated zone in an order that serves filters on site and on day; report the row groups each one reads."""
    lake, zone = _with_curated_zone(spark, tables_dir, "cluster_curated_zone")
    clustering.cluster_zone(zone, f"{lake.root}/curated_clustered")
    return clustering.clustering_report(spark, f"{lake.root}/curated_clustered")
