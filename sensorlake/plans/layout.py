"""The documented lake layout, as an alternative to the default zone layout.

* raw:         ``raw/source=kafka/topic=sensor-events/year=/month=/day=/hour=`` (ingest time)
* curated:     ``curated/domain=iot/sensor_type=/year=/month=/day=`` (event time)
* consumption: ``consumption/use_case=sensor_averages/sensor_type=/year=/month=`` (window start)

The raw zone keeps ``source=kafka/topic=...`` as fixed folders above its base
path, because a partition column named ``source`` would clash with the
readings' own ``source`` field; readers start below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.config import TOPIC, WINDOW_SIZE
from sensorlake.functions.time import utc_date, utc_hour
from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.operators.windows import window_stats_nested
from sensorlake.schemas import CURATED_COLUMNS, CURATED_ZONE_SCHEMA
from sensorlake.session import session_conf, written
from sensorlake.sinks.zones import PARQUET_WRITE_CONF, foldered_sensors
from sensorlake.sources.lake import named_sensors

DOMAIN = "iot"
USE_CASE = "sensor_averages"

DOCUMENTED_CURATED_PARTITIONS = ["domain", "sensor_type", "year", "month", "day"]
DOCUMENTED_CURATED_SCHEMA = T.StructType(
    [f for f in CURATED_ZONE_SCHEMA.fields if f.name in CURATED_COLUMNS and f.name != "sensor"]
    + [T.StructField("domain", T.StringType()), T.StructField("sensor_type", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in ["year", "month", "day"]]
)
DOCUMENTED_CURATED_COLUMNS = DOCUMENTED_CURATED_PARTITIONS + [
    c for c in CURATED_COLUMNS if c != "sensor"
]


@dataclass(frozen=True)
class DocumentedLake:
    """Zone locations under the documented layout, below one root folder."""

    root: str
    topic: str = TOPIC

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/source=kafka/topic={self.topic}"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def consumption(self) -> str:
        return f"{self.root}/consumption"


def _date_parts(ts: str, names: list[str]) -> dict:
    day = utc_date(ts)
    parts = {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "hour": utc_hour(ts)}
    return {n: parts[n] for n in names}


def write_documented(readings: DataFrame, lake: DocumentedLake, window_size: str = WINDOW_SIZE) -> None:
    """Append curated readings, decoded once, to all three zones under the documented layout."""
    readings = written(readings.select(*CURATED_COLUMNS), "decoded_readings")
    curated = foldered_sensors(readings).withColumns(
        {"domain": F.lit(DOMAIN), "sensor_type": F.col("sensor"), **_date_parts("event_time", ["year", "month", "day"])}
    ).drop("sensor")
    with session_conf(readings.sparkSession, PARQUET_WRITE_CONF):
        (
            curated.hint("rebalance", *DOCUMENTED_CURATED_PARTITIONS)
            .sortWithinPartitions(*DOCUMENTED_CURATED_PARTITIONS, "event_time")
            .write.mode("append")
            .option("compression", "snappy")
            .partitionBy(*DOCUMENTED_CURATED_PARTITIONS)
            .parquet(lake.curated)
        )
    raw = readings.select(*CURATED_COLUMNS).withColumn("ingest_time", F.current_timestamp())
    raw = raw.withColumns(_date_parts("ingest_time", ["year", "month", "day", "hour"]))
    raw.write.mode("append").partitionBy("year", "month", "day", "hour").json(lake.raw)
    stats = foldered_sensors(window_stats_nested(readings, window_size)).withColumns(
        {
            "use_case": F.lit(USE_CASE),
            "sensor_type": F.col("sensor"),
            "year": F.year(utc_date("window.start")),
            "month": F.month(utc_date("window.start")),
        }
    ).drop("sensor")
    with session_conf(readings.sparkSession, PARQUET_WRITE_CONF):
        stats.write.mode("append").partitionBy("use_case", "sensor_type", "year", "month").parquet(lake.consumption)


def read_documented_curated(spark: SparkSession, lake: DocumentedLake) -> DataFrame:
    """The documented curated zone with its directory keys as columns."""
    zone = spark.read.schema(DOCUMENTED_CURATED_SCHEMA).parquet(lake.curated)
    return named_sensors(zone, "sensor_type").select(*DOCUMENTED_CURATED_COLUMNS)


# DuckDB oracle: the documented curated zone written from the table sensor_messages.
DOCUMENTED_CURATED_SQL = f"""
SELECT 'iot' AS domain, sensor AS sensor_type,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day,
       value, unit, timestamp, source, anomaly, event_time, is_anomaly
FROM ({CURATED_READINGS_SQL})
"""
