"""Spark schemas of messages, readings and the three lake zones."""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed payload schema of a reading message.
READING_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("anomaly", T.BooleanType()),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]
CURATED_COLUMNS = READING_COLUMNS + ["event_time", "is_anomaly"]
EVENT_PARTITIONS = ["event_year", "event_month", "event_day"]
CURATED_PARTITIONS = ["sensor"] + EVENT_PARTITIONS
INGEST_PARTITIONS = ["ingest_year", "ingest_month", "ingest_day", "ingest_hour"]

# Folder value of an empty sensor name, which would otherwise be stored like a missing one.
EMPTY_SENSOR_FOLDER = "(empty)"
WINDOW_STAT_COLUMNS = ["mean", "min", "max", "obs_count", "anomaly_count"]

# Records of the topic, as the Kafka source delivers them and as a landed table stores them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_INT = T.IntegerType()

CURATED_ZONE_SCHEMA = T.StructType(
    [f for f in READING_SCHEMA.fields if f.name != "sensor"]
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("sensor", T.StringType()),
    ]
    + [T.StructField(c, _INT) for c in EVENT_PARTITIONS]
)

RAW_ZONE_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields)
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
    + [T.StructField(c, _INT) for c in INGEST_PARTITIONS]
)

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

CONSUMPTION_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW_TYPE),
        T.StructField("mean", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("obs_count", T.LongType()),
        T.StructField("anomaly_count", T.LongType()),
        T.StructField("sensor", T.StringType()),
    ]
)

RAW_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
    + [T.StructField(c, _INT) for c in INGEST_PARTITIONS]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("plausible_min", T.DoubleType()),
        T.StructField("plausible_max", T.DoubleType()),
        T.StructField("alert_below", T.DoubleType()),
        T.StructField("alert_above", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)
