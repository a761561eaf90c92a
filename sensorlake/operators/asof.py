"""As-of joins: the latest earlier value of another series at the moment of each reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.readings import CURATED_READINGS_SQL

CHUNK_MILLIS = 300_000


def _chunk(at: Column, millis: int) -> Column:
    return (at - F.pmod(at, F.lit(millis))).alias("_chunk")


def with_latest_before(
    rows: DataFrame, earlier: DataFrame, by: Sequence[str], at: str, columns: Sequence[str], chunk: int = CHUNK_MILLIS
) -> DataFrame:
    """``rows`` with ``_latest``: the columns ``at`` and ``columns`` of the latest row of ``earlier`` up to that moment.

    Both tables have the columns ``by`` (null equals null) and ``at``, a number of
    milliseconds; an equal time counts. Of several rows at the latest time the one
    with the largest ``columns`` is taken. ``_latest`` is null where there is none.

    A busy site is not sorted in one task: time is cut into chunks of ``chunk``
    milliseconds, each chunk is ordered by itself, and the latest value before a
    chunk is carried into it as one more row.
    """
    keys = [F.col(f"`{c}`") for c in by]
    event = F.struct(F.col(at), *[F.col(f"`{c}`") for c in columns])
    events = earlier.where(F.col(at).isNotNull()).select(*keys, _chunk(F.col(at), chunk), event.alias("_latest"))
    none = F.lit(None).cast(events.schema["_latest"].dataType).alias("_latest")
    asked = rows.select(*keys, _chunk(F.col(at), chunk), none).distinct()

    chunks = events.groupBy(*by, "_chunk").agg(F.max("_latest").alias("_latest")).unionByName(asked).groupBy(*by, "_chunk").agg(F.max("_latest").alias("_latest"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*by, "_chunk", F.last("_latest", ignorenulls=True).over(before).alias("_latest")).where("_latest is not null")

    asking = rows.select(*keys, _chunk(F.col(at), chunk), F.col(at).alias("_at"), F.struct("*").alias("_row"), none)
    known = events.unionByName(carried).select(*by, "_chunk", F.col(f"_latest.{at}").alias("_at"), F.lit(None).cast(asking.schema["_row"].dataType).alias("_row"), "_latest")
    order = Window.partitionBy(*by, "_chunk").orderBy("_at", F.col("_row").isNotNull(), "_latest")
    found = known.unionByName(asking).withColumn("_latest", F.last("_latest", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where(F.col("_row").isNotNull()).select("_row.*", "_latest")


def humidity_with_temperature(readings: DataFrame) -> DataFrame:
    """Each humidity reading with the temperature that its site had last reported at that moment.

    ``[source, timestamp, humidity, temperature, temperature_timestamp]``; the last
    two are null when the site had reported none yet.
    """
    timed = readings.where(F.col("timestamp").isNotNull()).select("sensor", "source", "timestamp", "value")
    humidity = timed.where(F.col("sensor") == "humidity").select("source", "timestamp", F.col("value").alias("humidity"))
    temperature = timed.where(F.col("sensor") == "temperature").select("source", "timestamp", F.col("value").alias("temperature"))
    return with_latest_before(humidity, temperature, ["source"], "timestamp", ["temperature"]).select(
        "source", "timestamp", "humidity", "_latest.temperature", F.col("_latest.timestamp").alias("temperature_timestamp")
    )


# DuckDB SQL over the table sensor_messages, without chunks.
HUMIDITY_WITH_TEMPERATURE_SQL = f"""
WITH r AS (SELECT coalesce('=' || source, '') AS site, source, sensor, timestamp, value FROM ({CURATED_READINGS_SQL}) WHERE timestamp IS NOT NULL),
     t AS (SELECT site, timestamp, max(value) AS value FROM r WHERE sensor = 'temperature' GROUP BY ALL)
SELECT h.source, h.timestamp, h.value AS humidity, t.value AS temperature, t.timestamp AS temperature_timestamp
FROM (SELECT * FROM r WHERE sensor = 'humidity') h ASOF LEFT JOIN t ON h.site = t.site AND h.timestamp >= t.timestamp
"""
