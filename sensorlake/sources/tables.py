"""Readers of the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import table_path

# Readings that one task sorts or groups at a time.
READINGS_PER_TASK = 250_000


def spread_input(df: DataFrame, seed: int = 17) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has cores.

    Decoding JSON payloads is the CPU-heavy step of every job. A table stored as
    a few large row groups scans as a few splits; shuffling the raw bytes first
    lets every core decode. The shuffle key is a seeded random number: the
    optimizer does not move filters across a shuffle on a nondeterministic key,
    so the decode stays after it, and the seed makes a recomputed split land
    where it did before. A large table already scans as many splits and is left
    as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.rand(seed))
    return df


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the topic: ``sensor_messages``."""
    return spread_input(spark.read.parquet(table_path(tables_dir, "sensor_messages")))


def shuffle_conf(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Enough shuffle partitions for all readings of the topic, never fewer than the session has.

    A task then holds about as many readings at any size of the table; adaptive
    execution joins partitions that turn out small. Set while a job writes its result.
    """
    total = spark.read.parquet(table_path(tables_dir, "sensor_messages")).count()
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // READINGS_PER_TASK)
    return {"spark.sql.shuffle.partitions": str(partitions)}


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies posted to the readings endpoint: ``reading_submissions``."""
    return spread_input(spark.read.parquet(table_path(tables_dir, "reading_submissions")))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor types and their rules: ``sensor_catalog``."""
    return spark.read.parquet(table_path(tables_dir, "sensor_catalog"))
