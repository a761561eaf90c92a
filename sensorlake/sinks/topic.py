"""Publishing keyed reading messages to the topic.

Producer settings favour durability and per-key order: acknowledgement from all
in-sync replicas, retries, one request in flight, a short linger and 16 KiB
batches. Spark's Kafka sink is at-least-once; readers that need exactly-once
results deduplicate on content (see :mod:`sensorlake.operators.duplicates`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.config import TOPIC
from sensorlake.functions.json import reading_payload, sensor_key
from sensorlake.schemas import READING_COLUMNS


def encode_messages(readings: DataFrame) -> DataFrame:
    """Keyed topic messages: ``key`` = sensor name bytes (null for a null sensor), ``value`` = reading JSON bytes."""
    return readings.select(sensor_key("sensor").alias("key"), reading_payload(*READING_COLUMNS).alias("value"))


def kafka_producer_options(servers: str, topic: str = TOPIC) -> dict[str, str]:
    """Options of Spark's Kafka sink for durable, ordered publishing."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.max.in.flight.requests.per.connection": "1",
        "kafka.linger.ms": "5",
        "kafka.batch.size": "16384",
    }


def publish(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish ``key``/``value`` messages to the topic with a batch write."""
    messages.select("key", "value").write.format("kafka").options(**kafka_producer_options(servers, topic)).save()


def land_messages(messages: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Append ``key``/``value`` messages to a folder of landed topic records (Parquet).

    Used where no broker is reachable; a file stream reads the folder back.
    """
    messages.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
