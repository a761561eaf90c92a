"""The data lake: zone locations, readers and SQL views.

Three zones live under one root:

* ``raw``: enriched readings as JSON lines, partitioned by ingest year/month/day/hour;
* ``curated``: readings as Snappy Parquet, partitioned by sensor and event year/month/day;
* ``consumption``: five-minute window statistics as Parquet, partitioned by sensor.

Zones are always read with an explicit schema: partition values keep their exact
text (a sensor named ``7`` stays a string) and an empty zone still has columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.readings import CURATED_ZONE_SQL
from sensorlake.schemas import (
    CONSUMPTION_ZONE_SCHEMA,
    CURATED_COLUMNS,
    CURATED_ZONE_SCHEMA,
    EMPTY_SENSOR_FOLDER,
    EVENT_PARTITIONS,
    RAW_ARCHIVE_SCHEMA,
    RAW_ZONE_SCHEMA,
)

CURATED_ZONE_COLUMNS = CURATED_COLUMNS + EVENT_PARTITIONS
RAW_ZONE_COLUMNS = [f.name for f in RAW_ZONE_SCHEMA.fields]
CONSUMPTION_ZONE_COLUMNS = ["window", "sensor", "mean", "min", "max", "obs_count", "anomaly_count"]


@dataclass(frozen=True)
class Lake:
    """Locations of the three zones under one root folder."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def consumption(self) -> str:
        return f"{self.root}/consumption"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


def named_sensors(zone: DataFrame, column: str = "sensor") -> DataFrame:
    """Sensor names as they were sent; conditions on them still select directories."""
    return zone.withColumn(column, F.when(F.col(column) == F.lit(EMPTY_SENSOR_FOLDER), F.lit("")).otherwise(F.col(column)))


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated zone with its partition columns, in reading-field order."""
    return named_sensors(spark.read.schema(CURATED_ZONE_SCHEMA).parquet(path)).select(*CURATED_ZONE_COLUMNS)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone (JSON lines) with its ingest partition columns."""
    return spark.read.schema(RAW_ZONE_SCHEMA).json(path).select(*RAW_ZONE_COLUMNS)


def read_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    """The verbatim archive of message payloads (JSON lines) with its ingest partition columns."""
    return spark.read.schema(RAW_ARCHIVE_SCHEMA).json(path).select(*[f.name for f in RAW_ARCHIVE_SCHEMA.fields])


def read_consumption(spark: SparkSession, path: str) -> DataFrame:
    """The consumption zone: one row per window and sensor, window as a struct."""
    return named_sensors(spark.read.schema(CONSUMPTION_ZONE_SCHEMA).parquet(path)).select(*CONSUMPTION_ZONE_COLUMNS)


def zone_exists(spark: SparkSession, path: str) -> bool:
    """Whether a zone folder exists (it may still hold no committed rows)."""
    try:
        spark.read.schema(CONSUMPTION_ZONE_SCHEMA).parquet(path).limit(0).collect()
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def read_serving_zone(spark: SparkSession, lake: Lake) -> tuple[str, DataFrame]:
    """The zone to serve from: consumption when it exists and holds rows, else curated."""
    if zone_exists(spark, lake.consumption):
        consumption = read_consumption(spark, lake.consumption)
        if not consumption.isEmpty():
            return "consumption", consumption
    return "curated", read_curated(spark, lake.curated)


def zone_fallback(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row ``[zone, rows]``: the serving zone and its row count."""
    zone, df = read_serving_zone(spark, lake)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(zone).alias("zone"), "rows")


def register_views(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register the curated zone as the SQL view ``curated`` and return the view."""
    read_curated(spark, lake.curated).createOrReplaceTempView("curated")
    return spark.table("curated")


def slice_lake(
    curated_zone: DataFrame,
    sensor: str | None = None,
    year: int | None = None,
    above: float | None = None,
) -> DataFrame:
    """Zone rows of one sensor, one event year and ``value > above``; a missing argument does not filter.

    The sensor and year conditions are on partition columns, so they select
    directories instead of filtering rows after a full scan.
    """
    df = curated_zone
    if sensor is not None:
        df = df.where(F.col("sensor") == F.lit(sensor))
    if year is not None:
        df = df.where(F.col("event_year") == F.lit(year))
    if above is not None:
        df = df.where(F.col("value") > F.lit(above))
    return df


def event_years(curated_zone: DataFrame) -> DataFrame:
    """Distinct event years of the zone (null included) and which is the latest non-null one."""
    latest = latest_year(curated_zone)
    return (
        curated_zone.select("event_year")
        .distinct()
        .withColumn("is_latest", F.coalesce(F.col("event_year") == F.lit(latest), F.lit(False)))
    )


def latest_year(curated_zone: DataFrame) -> int | None:
    """The largest non-null event year in the zone (a partition-column aggregate)."""
    return curated_zone.agg(F.max("event_year")).first()[0]


def _of_year(curated_zone: DataFrame, year: int | None) -> DataFrame:
    """The rows of one event year; none when the zone has no event year at all."""
    return curated_zone.where(F.lit(False) if year is None else F.col("event_year") == F.lit(year))


def pruned_count(curated_zone: DataFrame, sensor: str = "temperature", year: int | None = None) -> DataFrame:
    """``[sensor, event_year, n]``: positive readings of one sensor and year, read from those partitions only.

    Without ``year`` the latest year of the whole zone is looked up first, as its own small job.
    """
    if year is None:
        year = latest_year(curated_zone)
    rows = _of_year(slice_lake(curated_zone, sensor=sensor, above=0.0), year)
    return rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(sensor).alias("sensor"), F.lit(year).cast("int").alias("event_year"), "n"
    )


def pruning_report(curated_zone: DataFrame, sensor: str = "temperature", year: int | None = None) -> DataFrame:
    """Files, bytes and rows of the whole zone against those a sensor-and-year predicate selects.

    Files are counted from the scan's ``_metadata`` column, grouped per file, so
    the ``selected`` scope reflects the partition pruning of the predicate.
    """
    if year is None:
        year = latest_year(curated_zone)

    def scope(df: DataFrame, name: str) -> DataFrame:
        per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size").agg(
            F.count(F.lit(1)).alias("_rows")
        )
        return per_file.agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("bytes"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        ).select(F.lit(name).alias("scope"), "files", "bytes", "rows")

    selected = _of_year(slice_lake(curated_zone, sensor=sensor), year)
    return scope(curated_zone, "all").unionByName(scope(selected, "selected"))


# DuckDB oracles over the table sensor_messages, for zones written from it.
EVENT_YEARS_SQL = f"""WITH z AS ({CURATED_ZONE_SQL})
SELECT DISTINCT event_year, coalesce(event_year = (SELECT max(event_year) FROM z), false) AS is_latest FROM z
"""

PRUNED_COUNT_TEMPERATURE_SQL = f"""WITH z AS ({CURATED_ZONE_SQL})
SELECT 'temperature' AS sensor, (SELECT max(event_year) FROM z) AS event_year, count(*) AS n
FROM z WHERE sensor = 'temperature' AND event_year = (SELECT max(event_year) FROM z) AND value > 0
"""

SLICE_LAKE_PRESSURE_2026_SQL = f"""SELECT * FROM ({CURATED_ZONE_SQL})
WHERE sensor = 'pressure' AND event_year = 2026 AND value > 1000
"""
