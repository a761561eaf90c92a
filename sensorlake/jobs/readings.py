"""Jobs over the message table: decoding, filtering, enrichment and encoding.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import readings as ops
from sensorlake.operators import topic_audit
from sensorlake.session import table_path
from sensorlake.sinks.topic import encode_messages as encode
from sensorlake.sources.tables import read_catalog, read_messages


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the six reading fields, with partition and offset."""
    return ops.parse_readings(read_messages(spark, tables_dir))


def keep_plausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages whose value is present and strictly between -100 and 2000."""
    return ops.keep_plausible(ops.parse_readings(read_messages(spark, tables_dir)))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible readings with their whole-second UTC event time."""
    return ops.with_event_time(ops.keep_plausible(ops.parse_readings(read_messages(spark, tables_dir))))


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible readings with the threshold anomaly flag."""
    return ops.flag_anomalies(ops.keep_plausible(ops.parse_readings(read_messages(spark, tables_dir))))


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated readings: plausible, with event time and anomaly flag, with partition and offset."""
    return ops.enrich_readings(read_messages(spark, tables_dir))


def catalog_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept and flagged by the rules of the sensor catalog table."""
    parsed = ops.parse_readings(read_messages(spark, tables_dir))
    return ops.apply_catalog_rules(parsed, read_catalog(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible readings encoded as keyed JSON topic messages."""
    return encode(ops.keep_plausible(ops.parse_readings(read_messages(spark, tables_dir))))


def dropped_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the ingest drops, counted by reason."""
    return ops.dropped_messages(read_messages(spark, tables_dir))


def topic_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeatedly landed offsets of each topic partition."""
    return topic_audit.topic_completeness(spark.read.parquet(table_path(tables_dir, "sensor_messages")))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload fields and their JSON types: how many messages have them, and since when."""
    return topic_audit.payload_fields(read_messages(spark, tables_dir))


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of two hours or more without a message of a site's sensor."""
    return topic_audit.silent_sensors(read_messages(spark, tables_dir), "2 hours")
