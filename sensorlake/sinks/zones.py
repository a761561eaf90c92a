"""Writers of the three lake zones, for batch tables and for streams.

Batch writes are append-only, like the streaming ingest. The curated write is
rebalanced on its partition columns first: adaptive execution groups each
directory's rows into few tasks, so each directory gets few files, and splits
a hot sensor-day over several tasks instead of landing it in one. Rows are
sorted by event time inside each directory and timestamps are stored as
``TIMESTAMP_MICROS``, whose row-group statistics let time-range filters skip
row groups (the INT96 default has none).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.operators.readings import with_event_partitions, with_ingest_partitions
from sensorlake.schemas import CURATED_COLUMNS, CURATED_PARTITIONS, EMPTY_SENSOR_FOLDER, INGEST_PARTITIONS
from sensorlake.session import session_conf

CURATED_FILE_COLUMNS = CURATED_COLUMNS + ["event_year", "event_month", "event_day"]

# Parquet settings of every zone write.
PARQUET_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
RAW_FILE_COLUMNS = CURATED_COLUMNS + ["ingest_time"] + INGEST_PARTITIONS


def foldered_sensors(rows: DataFrame) -> DataFrame:
    """Sensor names as folder values, which cannot be empty."""
    return rows.withColumn("sensor", F.when(F.col("sensor") == "", F.lit(EMPTY_SENSOR_FOLDER)).otherwise(F.col("sensor")))


def curated_rows(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Curated readings with their event date partition columns, and the columns ``extra``."""
    return foldered_sensors(with_event_partitions(readings.select(*CURATED_COLUMNS, *extra)).select(*CURATED_FILE_COLUMNS, *extra))


def raw_rows(readings: DataFrame, now=None) -> DataFrame:
    """Curated readings with ``ingest_time`` and its partition columns."""
    return with_ingest_partitions(readings.select(*CURATED_COLUMNS), now).select(*RAW_FILE_COLUMNS)


def write_curated(readings: DataFrame, path: str, balance: bool = True, extra: Sequence[str] = ()) -> None:
    """Append readings to the curated zone: Snappy Parquet by sensor/event_year/event_month/event_day.

    The columns ``extra`` are stored with them.
    """
    rows = curated_rows(readings, extra)
    if balance:
        rows = rows.hint("rebalance", *CURATED_PARTITIONS)
    rows = rows.sortWithinPartitions(*CURATED_PARTITIONS, "event_time")
    with session_conf(readings.sparkSession, PARQUET_WRITE_CONF):
        (
            rows.write.mode("append")
            .option("compression", "snappy")
            .partitionBy(*CURATED_PARTITIONS)
            .parquet(path)
        )


def write_raw(readings: DataFrame, path: str, now=None) -> None:
    """Append readings to the raw zone: JSON lines by ingest year/month/day/hour."""
    raw_rows(readings, now).write.mode("append").partitionBy(*INGEST_PARTITIONS).json(path)


def write_consumption(stats_nested: DataFrame, path: str) -> None:
    """Append window statistics (``window`` struct) to the consumption zone, by sensor."""
    with session_conf(stats_nested.sparkSession, PARQUET_WRITE_CONF):
        foldered_sensors(stats_nested).write.mode("append").partitionBy("sensor").parquet(path)


def archive_rows(messages: DataFrame, now=None) -> DataFrame:
    """Every message unparsed: partition, offset, key and payload as UTF-8 text, plus ingest columns."""
    rows = messages.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("payload"),
    )
    return with_ingest_partitions(rows, now)


def write_raw_archive(messages: DataFrame, path: str, now=None) -> None:
    """Append every payload, rejects included, as JSON lines by ingest year/month/day/hour."""
    archive_rows(messages, now).write.mode("append").partitionBy(*INGEST_PARTITIONS).json(path)


# Streaming writers: one query per zone, each with its own checkpoint. Curated
# micro-batches are grouped by output folder before writing, so the number of
# files stays bounded by folders, not by the tasks that decoded the batch.


def _salted(rows: DataFrame, folders: list[str], files_per_folder: int) -> DataFrame:
    """Group each micro-batch by output folder plus a content-hash salt.

    Every folder then gets at most ``files_per_folder`` files per micro-batch,
    however many tasks decoded the batch, and a hot folder is still written by
    that many tasks. The salt is a hash of the row, so a retried batch writes
    the same files.
    """
    salt = F.pmod(F.xxhash64("source", "timestamp", "value"), F.lit(files_per_folder))
    return rows.repartition(*[F.col(c) for c in folders], salt)


def curated_stream_writer(
    readings: DataFrame, path: str, checkpoint: str, files_per_folder: int | None = None
) -> DataStreamWriter:
    """Stream writer of the curated zone: Snappy Parquet by sensor and event date.

    A folder gets at most ``files_per_folder`` files in each micro-batch, by
    default one for every eight cores and four at least.
    """
    files_per_folder = files_per_folder or max(4, readings.sparkSession.sparkContext.defaultParallelism // 8)
    return (
        _salted(curated_rows(readings), CURATED_PARTITIONS, files_per_folder)
        .writeStream.format("parquet")
        .option("compression", "snappy")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*CURATED_PARTITIONS)
        .outputMode("append")
    )


def raw_stream_writer(readings: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Stream writer of the raw zone: JSON lines by ingest hour.

    A micro-batch has one ingest hour or two, so the tasks that decoded it write
    it as it is, one file each, without a shuffle.
    """
    return (
        raw_rows(readings)
        .writeStream.format("json")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*INGEST_PARTITIONS)
        .outputMode("append")
    )


def consumption_stream_writer(stats_nested: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Stream writer of the consumption zone: closed windows as Parquet by sensor."""
    return (
        foldered_sensors(stats_nested).writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("sensor")
        .outputMode("append")
    )

