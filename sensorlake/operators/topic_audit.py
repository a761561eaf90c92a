"""Audits of the landed topic: lost records, changes of the payload's form, senders that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json import JSON_FIELDS, with_json_object
from sensorlake.operators.faults import SERIES, interval_seconds
from sensorlake.operators.readings import PARSED_READINGS_SQL, parse_readings, payload_text
from sensorlake.schemas import READING_COLUMNS

OFFSETS_PER_CHUNK = 1_000_000


def topic_completeness(messages: DataFrame, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Per topic and partition: records found, records landed again, and offsets from 0 on that are missing.

    Offsets are numbered in chunks of ``chunk``, so a topic of few partitions
    still spreads over all tasks. In a chunk without gaps the n-th offset is its
    start plus n; the first one that differs follows a gap. Returns ``[topic,
    partition, last_offset, records, landed_again, missing, first_missing]``.
    """
    keys = ["topic", "partition"]
    start = (F.col("offset") - F.pmod("offset", F.lit(chunk))).alias("start")
    offsets = messages.select(*keys, "offset", start).repartition(*keys, "start").groupBy(*keys, "start", "offset").agg(F.count("*").alias("copies"))
    expected = F.col("start") + F.row_number().over(Window.partitionBy(*keys, "start").orderBy("offset")) - 1
    chunks = (
        offsets.withColumn("expected", expected)
        .groupBy(*keys, "start")
        .agg(
            F.max("offset").alias("last"), F.count("*").alias("records"), F.sum("copies").alias("rows"),
            F.min(F.when(F.col("expected") != F.col("offset"), F.col("expected"))).alias("gap"),
        )
    )
    # A gap at the end of a chunk, or over whole chunks, shows in the chunk that follows.
    before = F.coalesce(F.lag("last").over(Window.partitionBy(*keys).orderBy("start")), F.lit(-1)) + 1
    gap = F.when(before < F.col("start"), before).otherwise(F.col("gap"))
    return (
        chunks.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(F.max("last").alias("last_offset"), F.sum("records").alias("records"), F.sum("rows").alias("rows"), F.min("gap").alias("first_missing"))
        .select(*keys, "last_offset", "records", (F.col("rows") - F.col("records")).alias("landed_again"), (F.col("last_offset") + 1 - F.col("records")).alias("missing"), "first_missing")
    )


def payload_fields(messages: DataFrame) -> DataFrame:
    """Which top-level fields payloads have, with which JSON types, how often and since when.

    Payloads that are not one JSON object are left out. A name that an object
    repeats counts once, with its first value. Returns ``[field, json_type, known,
    messages, first_seen, last_seen]``; ``known`` marks the fields of a reading.
    """
    texts = messages.select(F.col("timestamp").alias("seen"), payload_text().alias("payload"))
    fields = with_json_object(texts, "payload", JSON_FIELDS, "fields")
    names = F.map_keys("fields")
    first = F.filter(F.map_entries("fields"), lambda entry, k: F.array_position(names, entry["key"]) == k + 1)
    found = fields.select("seen", F.explode(first).alias("entry"))
    kind = F.coalesce(F.schema_of_variant("entry.value"), F.lit("VOID"))
    named = F.when(kind == "VOID", "null")
    for name in ("string", "boolean", "object", "array"):
        named = named.when(F.startswith(kind, F.lit(name.upper())), name)
    return (
        found.groupBy(F.col("entry.key").alias("field"), named.otherwise("number").alias("json_type"))
        .agg(F.count("*").alias("messages"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        .select("field", "json_type", F.col("field").isin(READING_COLUMNS).alias("known"), "messages", "first_seen", "last_seen")
    )


def silent_sensors(messages: DataFrame, min_silence: str | int = "2 hours") -> DataFrame:
    """Stretches of at least ``min_silence`` without a message of a site's sensor, by broker time.

    A stretch that lasts until the latest message of the whole table is open:
    ``silent_until`` is null. No silence fits into a stretch of time shorter than
    itself, so the first and last message of each such stretch tell all silences,
    and a busy site is no more work than a quiet one. Returns ``[sensor, source,
    silent_from, silent_until, silent_seconds]``.
    """
    width = interval_seconds(min_silence) * 1_000_000
    latest = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    readings = parse_readings(messages.withColumnRenamed("timestamp", "broker_time"), carry=("broker_time",))
    at = F.unix_micros("broker_time")
    stretches = (
        readings.where(F.col("sensor").isNotNull() & F.col("source").isNotNull())
        .groupBy(*SERIES, (at - F.pmod(at, F.lit(width))).alias("stretch"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )
    silences = stretches.withColumn("next", F.lead("first").over(Window.partitionBy(*SERIES).orderBy("stretch")))
    silent = F.coalesce("next", F.lit(latest).cast("long")) - F.col("last")
    return silences.where(silent >= width).select(
        *SERIES, F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"), ((silent - silent % 1_000_000) / 1_000_000).cast("long").alias("silent_seconds")
    )


# DuckDB SQL over the table sensor_messages: the same audits without chunks.
TOPIC_COMPLETENESS_SQL = """
SELECT topic, "partition", max("offset") AS last_offset, count(*) AS records, sum(copies - 1)::BIGINT AS landed_again,
       max("offset") + 1 - count(*) AS missing, min(expected) FILTER (WHERE expected <> "offset") AS first_missing
FROM (SELECT topic, "partition", "offset", count(*) AS copies,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS expected
      FROM sensor_messages GROUP BY topic, "partition", "offset")
GROUP BY topic, "partition"
"""

PAYLOAD_FIELDS_SQL = """
SELECT e.key AS field,
       CASE WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(e.type) ELSE 'number' END AS json_type,
       e.key IN ('sensor', 'value', 'unit', 'timestamp', 'source', 'anomaly') AS known,
       count(*) AS messages, min(seen) AS first_seen, max(seen) AS last_seen
FROM (SELECT "timestamp" AS seen, CASE WHEN json_valid(p) THEN CASE WHEN json_type(p) = 'OBJECT' THEN p END END AS o
      FROM (SELECT "timestamp", decode(value) AS p FROM sensor_messages)) m, json_each(m.o) e
GROUP BY 1, 2, 3
"""

SILENT_SENSORS_SQL = f"""
SELECT sensor, source, broker_time AS silent_from, following AS silent_until,
       (epoch_us(coalesce(following, latest)) - epoch_us(broker_time)) // 1000000 AS silent_seconds
FROM (SELECT sensor, source, broker_time, lead(broker_time) OVER (PARTITION BY sensor, source ORDER BY broker_time) AS following,
             (SELECT max("timestamp") FROM sensor_messages) AS latest
      FROM ({PARSED_READINGS_SQL}) WHERE sensor IS NOT NULL AND source IS NOT NULL)
WHERE coalesce(following, latest) - broker_time >= INTERVAL 2 HOUR
"""

SILENCE_ALARMS_SQL = f"""
SELECT sensor, source, silent_from, silent_from + INTERVAL 2 HOUR AS alarm_at FROM ({SILENT_SENSORS_SQL})
"""
