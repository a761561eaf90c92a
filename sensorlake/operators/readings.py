"""Row-level operators of the ingest: decode, filter, enrich and flag readings.

All are stateless ``DataFrame -> DataFrame`` functions that work the same on a
batch table and on a stream, and all stay inside Spark's built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import (
    DEFAULT_RULES,
    PLAUSIBLE_MAX,
    PLAUSIBLE_MIN,
    SensorRule,
)
from sensorlake.functions.json import json_kind, with_json_object
from sensorlake.functions.time import (
    event_time_from_millis,
    utc_date,
    utc_hour,
)
from sensorlake.operators.joins import join_small
from sensorlake.schemas import CURATED_COLUMNS, READING_COLUMNS, READING_SCHEMA

MESSAGE_CARRY = ("partition", "offset")


def payload_text(col: str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return F.col(col).cast("string")


def decode_payloads(messages: DataFrame, payload: str = "value", carry: Sequence[str] = MESSAGE_CARRY) -> DataFrame:
    """The columns ``carry``, the text ``_payload`` and ``_reading``, its fields as a struct (null unless it is one object)."""
    texts = messages.select(*[F.col(f"`{c}`") for c in carry], payload_text(payload).alias("_payload"))
    return with_json_object(texts, "_payload", READING_SCHEMA, "_reading")


def parse_readings(
    messages: DataFrame,
    payload: str = "value",
    carry: Sequence[str] = MESSAGE_CARRY,
    keep_text: bool = False,
) -> DataFrame:
    """Decode each payload into the six reading fields with the fixed schema.

    Field names match exactly; extra fields are ignored. A missing field, JSON null
    or a value of another JSON type gives null for that field only. A payload that
    is not one JSON object gives nulls in all six fields. Columns named in ``carry``
    are copied from the message; ``keep_text`` also keeps the payload text as
    ``_payload``. Each payload is decoded once, however many fields are used.
    """
    fields = {c: F.col(f"_reading.{c}") for c in READING_COLUMNS}
    fields |= {"value": strict_number("value")} | {c: strict_text(c) for c in ("sensor", "unit", "source")}
    kept = [F.col(f"`{c}`") for c in (*carry, *(["_payload"] if keep_text else []))]
    return decode_payloads(messages, payload, carry).select(*kept[: len(carry)], *[c.alias(n) for n, c in fields.items()], *kept[len(carry) :])


def strict_number(name: str) -> Column:
    """The parsed number ``name``, or null when it was text: Spark also reads a quoted NaN or Infinity as a number."""
    value = F.col(f"_reading.{name}")
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(special, F.when(json_kind(F.col("_payload"), name) != "STRING", value)).otherwise(value)


# How JSON values that are no text look once Spark's JSON reader has turned them into text.
_OTHER_VALUE = r"^(true|false|[\[{].*|-?[0-9.]+([eE][-+]?[0-9]+)?|[-+]?(NaN|INF|Infinity))$"


def strict_text(name: str) -> Column:
    """The parsed text ``name``, or null when it came from another JSON type; a number may name a sensor.

    The type is looked up only where the text looks like a value of another type. A
    condition joined with ``&`` instead would have Spark parse every payload again.
    """
    value = F.col(f"_reading.{name}")
    kind = json_kind(F.col("_payload"), name)
    fits = ~F.rlike(kind, F.lit("^(BOOLEAN|ARRAY|OBJECT)")) if name == "sensor" else kind == "STRING"
    return F.when(F.rlike(value, F.lit(_OTHER_VALUE)), F.when(fits, value)).otherwise(value)


def plausible(value: Column, lo: Column | float, hi: Column | float) -> Column:
    """Non-null, non-NaN and strictly between ``lo`` and ``hi``."""
    return value.isNotNull() & ~F.isnan(value) & (value > lo) & (value < hi)


def keep_plausible(df: DataFrame, lo: float = PLAUSIBLE_MIN, hi: float = PLAUSIBLE_MAX) -> DataFrame:
    """Keep readings whose value is present and strictly inside ``(lo, hi)``.

    This is the only check of the ingest: unknown sensors, null timestamps and
    mismatched units pass, and every payload that did not parse is removed.
    """
    return df.where(plausible(F.col("value"), lo, hi))


def keep_plausible_by_rule(df: DataFrame, rules: Sequence[SensorRule]) -> DataFrame:
    """Like :func:`keep_plausible`, with the range of a sensor's own rule where it has one."""
    kept = plausible(F.col("value"), PLAUSIBLE_MIN, PLAUSIBLE_MAX)
    for rule in rules:
        if (rule.plausible_min, rule.plausible_max) != (PLAUSIBLE_MIN, PLAUSIBLE_MAX):
            own = plausible(F.col("value"), rule.plausible_min, rule.plausible_max)
            kept = F.when(F.col("sensor") == F.lit(rule.sensor), own).otherwise(kept)
    return df.where(kept)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``: the epoch-millisecond ``timestamp`` at whole seconds, in UTC."""
    return df.withColumn("event_time", event_time_from_millis("timestamp"))


def anomaly_condition(rules: Sequence[SensorRule] = DEFAULT_RULES) -> Column:
    """Never-null flag: the reading's exact sensor name has a rule and the value breaks it."""
    sensor, value = F.col("sensor"), F.col("value")
    cond = F.lit(False)
    for rule in rules:
        breach = F.lit(False)
        if rule.alert_below is not None:
            breach = breach | (value < F.lit(rule.alert_below))
        if rule.alert_above is not None:
            breach = breach | (value > F.lit(rule.alert_above))
        cond = cond | ((sensor == F.lit(rule.sensor)) & breach)
    return F.coalesce(cond, F.lit(False))


def flag_anomalies(df: DataFrame, rules: Sequence[SensorRule] = DEFAULT_RULES) -> DataFrame:
    """Add ``is_anomaly`` from the per-sensor thresholds; the sender's own flag is not used."""
    return df.withColumn("is_anomaly", anomaly_condition(rules))


def enrich_readings(
    messages: DataFrame,
    rules: Sequence[SensorRule] = DEFAULT_RULES,
    carry: Sequence[str] = MESSAGE_CARRY,
) -> DataFrame:
    """The curated readings: plausible readings with ``event_time`` and ``is_anomaly``."""
    return flag_anomalies(with_event_time(keep_plausible_by_rule(parse_readings(messages, carry=carry), rules)), rules)


def curated_readings(messages: DataFrame, rules: Sequence[SensorRule] = DEFAULT_RULES) -> DataFrame:
    """The curated readings without message coordinates: the reading fields, event_time, is_anomaly."""
    return enrich_readings(messages, rules, carry=()).select(*CURATED_COLUMNS)


def with_event_partitions(df: DataFrame) -> DataFrame:
    """Add the UTC year, month and day of ``event_time`` (null when it is null)."""
    day = utc_date("event_time")
    return df.withColumns(
        {"event_year": F.year(day), "event_month": F.month(day), "event_day": F.dayofmonth(day)}
    )


def with_ingest_partitions(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``ingest_time`` (processing time unless ``now`` is given) and its UTC year, month, day, hour."""
    df = df.withColumn("ingest_time", now if now is not None else F.current_timestamp())
    day = utc_date("ingest_time")
    return df.withColumns(
        {
            "ingest_year": F.year(day),
            "ingest_month": F.month(day),
            "ingest_day": F.dayofmonth(day),
            "ingest_hour": utc_hour("ingest_time"),
        }
    )


def catalog_rules_from_table(catalog: DataFrame) -> DataFrame:
    """The rule columns of a sensor catalog table, renamed for joining with readings."""
    return catalog.select(
        "sensor",
        F.col("unit").alias("_rule_unit"),
        F.col("plausible_min").alias("_pmin"),
        F.col("plausible_max").alias("_pmax"),
        F.col("alert_below").alias("_below"),
        F.col("alert_above").alias("_above"),
        F.lit(True).alias("_matched"),
    )


def judge_by_catalog(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """``parsed`` with ``event_time``, ``is_anomaly`` and ``kept``, by the rules of a sensor catalog table.

    A reading's sensor matches a catalog row by exact text. Matched readings are
    kept when strictly inside the row's plausible range and are anomalies when
    below ``alert_below`` or above ``alert_above`` (a null bound is no rule).
    Readings of sensors outside the catalog keep the default range and are never
    anomalies. The catalog is broadcast after its size is checked.
    """
    rules = catalog_rules_from_table(catalog)
    joined = join_small(parsed, rules, on="sensor", how="left")
    value = F.col("value")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    keep = F.when(matched, plausible(value, F.col("_pmin"), F.col("_pmax"))).otherwise(
        plausible(value, F.lit(PLAUSIBLE_MIN), F.lit(PLAUSIBLE_MAX))
    )
    breach = F.coalesce(value < F.col("_below"), F.lit(False)) | F.coalesce(
        value > F.col("_above"), F.lit(False)
    )
    return joined.select(
        *[F.col(f"`{c}`") for c in parsed.columns],
        event_time_from_millis("timestamp").alias("event_time"),
        (matched & breach).alias("is_anomaly"),
        F.coalesce(keep, F.lit(False)).alias("kept"),
    )


def apply_catalog_rules(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The readings that the catalog's rules keep, with event time and anomaly flag."""
    return judge_by_catalog(parsed, catalog).where("kept").drop("kept")


def drop_reason(is_object: Column, value: Column) -> Column:
    """Why the ingest drops a message, or null when it keeps it.

    ``not_object`` for a payload that is null, empty or not one JSON object;
    ``value_missing`` when ``value`` is absent, JSON null, quoted or misnamed;
    ``out_of_range`` for NaN or a value at or beyond the plausible bounds.
    """
    return (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_object"))
        .when(value.isNull(), F.lit("value_missing"))
        .when(~plausible(value, PLAUSIBLE_MIN, PLAUSIBLE_MAX), F.lit("out_of_range"))
    )


def dropped_messages(messages: DataFrame) -> DataFrame:
    """Count the messages the ingest drops, by reason: ``[reason, n]``."""
    decoded = decode_payloads(messages, carry=())
    return (
        decoded.select(drop_reason(F.col("_reading").isNotNull(), strict_number("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# DuckDB SQL computing the curated readings from the table sensor_messages: the same
# decode, plausibility filter, event time and threshold flag written independently
# of Spark. Other oracle queries build on it.
PARSED_READINGS_SQL = """
SELECT "partition", "offset", broker_time,
       json_extract_string(o, '$.sensor') AS sensor,
       CASE WHEN json_type(o, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(o, '$.value') AS DOUBLE) END AS value,
       json_extract_string(o, '$.unit') AS unit,
       CASE WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(o, '$.timestamp') AS BIGINT) END AS timestamp,
       json_extract_string(o, '$.source') AS source,
       CASE WHEN json_type(o, '$.anomaly') = 'BOOLEAN'
            THEN CAST(json_extract(o, '$.anomaly') AS BOOLEAN) END AS anomaly
FROM (
  SELECT "partition", "offset", broker_time,
         CASE WHEN json_valid(p) THEN CASE WHEN json_type(p) = 'OBJECT' THEN p END END AS o
  FROM (SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS p FROM sensor_messages)
)
"""

PLAUSIBLE_READINGS_SQL = f"""
SELECT * FROM ({PARSED_READINGS_SQL})
WHERE value IS NOT NULL AND NOT isnan(value) AND value > -100 AND value < 2000
"""

CURATED_READINGS_SQL = f"""
SELECT "partition", "offset", broker_time, sensor, value, unit, timestamp, source, anomaly,
       CASE WHEN timestamp BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp((timestamp - timestamp % 1000) * 1000) END AS event_time,
       coalesce((sensor = 'temperature' AND value > 35)
                OR (sensor = 'humidity' AND value > 90)
                OR (sensor = 'pressure' AND (value < 990 OR value > 1030)), false) AS is_anomaly
FROM ({PLAUSIBLE_READINGS_SQL})
"""

DROPPED_MESSAGES_SQL = """
SELECT reason, count(*) AS n FROM (
  SELECT CASE WHEN o IS NULL THEN 'not_object'
              WHEN value IS NULL THEN 'value_missing'
              WHEN isnan(value) OR value <= -100 OR value >= 2000 THEN 'out_of_range' END AS reason
  FROM (
    SELECT o, CASE WHEN json_type(o, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN CAST(json_extract(o, '$.value') AS DOUBLE) END AS value
    FROM (SELECT CASE WHEN json_valid(p) THEN CASE WHEN json_type(p) = 'OBJECT' THEN p END END AS o
          FROM (SELECT decode(value) AS p FROM sensor_messages))
  )
) WHERE reason IS NOT NULL GROUP BY reason
"""

_MESSAGE_FIELDS = '"partition", "offset", sensor, value, unit, timestamp, source, anomaly'

PARSE_READINGS_SQL = f"SELECT {_MESSAGE_FIELDS} FROM ({PARSED_READINGS_SQL})"
KEEP_PLAUSIBLE_SQL = f"SELECT {_MESSAGE_FIELDS} FROM ({PLAUSIBLE_READINGS_SQL})"
WITH_EVENT_TIME_SQL = f"SELECT {_MESSAGE_FIELDS}, event_time FROM ({CURATED_READINGS_SQL})"
FLAG_ANOMALIES_SQL = f"SELECT {_MESSAGE_FIELDS}, is_anomaly FROM ({CURATED_READINGS_SQL})"
ENRICH_READINGS_SQL = f"SELECT {_MESSAGE_FIELDS}, event_time, is_anomaly FROM ({CURATED_READINGS_SQL})"

# The curated zone's rows: curated readings with the UTC event date parts.
CURATED_ZONE_SQL = f"""
SELECT sensor, value, unit, timestamp, source, anomaly, event_time, is_anomaly,
       CAST(year(event_time) AS INTEGER) AS event_year, CAST(month(event_time) AS INTEGER) AS event_month,
       CAST(day(event_time) AS INTEGER) AS event_day
FROM ({CURATED_READINGS_SQL})
"""

CATALOG_RULES_SQL = f"""
SELECT p."partition", p."offset", p.sensor, p.value, p.unit, p.timestamp, p.source, p.anomaly,
       CASE WHEN p.timestamp BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp((p.timestamp - p.timestamp % 1000) * 1000) END AS event_time,
       k.sensor IS NOT NULL AND (coalesce(p.value < k.alert_below, false) OR coalesce(p.value > k.alert_above, false))
         AS is_anomaly
FROM ({PARSED_READINGS_SQL}) p LEFT JOIN sensor_catalog k ON p.sensor = k.sensor
WHERE p.value IS NOT NULL AND NOT isnan(p.value)
  AND p.value > coalesce(k.plausible_min, -100) AND p.value < coalesce(k.plausible_max, 2000)
"""
