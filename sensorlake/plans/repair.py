"""A corrected curated zone: known sender mistakes in names, labels, units and times are repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.joins import join_small
from sensorlake.operators.readings import MESSAGE_CARRY, PARSED_READINGS_SQL, apply_catalog_rules
from sensorlake.schemas import CURATED_COLUMNS, CURATED_ZONE_SCHEMA, READING_COLUMNS
from sensorlake.sinks.zones import write_curated
from sensorlake.sources.lake import named_sensors

# Units that senders use instead of the catalog's, as (catalog unit, unit sent), and how their values convert.
UNIT_REPAIRS = {
    ("C", "F"): lambda value: (value - 32) * 5 / 9,
    ("hPa", "kPa"): lambda value: value * 10,
    ("%", "%RH"): lambda value: value,
}
# Epoch times of this range are in seconds instead of milliseconds.
SECONDS_RANGE = (1_000_000_000, 9_999_999_999)

REPAIRED_COLUMNS = [*MESSAGE_CARRY, *CURATED_COLUMNS, "repaired"]
REPAIRED_ZONE_SCHEMA = T.StructType([
    *CURATED_ZONE_SCHEMA.fields, T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("repaired", T.BooleanType())
])


def repair_readings(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """``parsed`` readings with sender mistakes repaired, and ``repaired``: whether anything changed.

    A sensor takes the catalog's spelling if it equals exactly one name but for
    case and outer spaces; the source loses outer spaces; times in seconds become
    milliseconds; Fahrenheit, kPa and %RH become the catalog's unit. Accents still
    tell names apart. Repairing twice changes nothing more.
    """
    spelling = F.lower(F.trim("sensor")).alias("_spelling")
    names = catalog.groupBy(spelling).agg(F.min("sensor").alias("_name"), F.count_distinct("sensor").alias("_names")).where("_names = 1").drop("_names")
    sent = parsed.withColumn("_sent", F.struct(*READING_COLUMNS)).withColumn("_spelling", spelling)
    named = join_small(sent, names, "_spelling", "left").withColumn("sensor", F.coalesce("_name", "sensor"))
    found = join_small(named, catalog.select("sensor", F.col("unit").alias("_unit")), "sensor", "left")
    value, mended = F.col("value"), F.lit(False)
    for (unit, sent_unit), converted in UNIT_REPAIRS.items():
        wrong = F.coalesce((F.col("_unit") == unit) & (F.col("unit") == sent_unit), F.lit(False))
        value = F.when(wrong, converted(F.col("value"))).otherwise(value)
        mended = mended | wrong
    fields = {
        "value": value, "unit": F.when(mended, F.col("_unit")).otherwise(F.col("unit")), "source": F.trim("source"),
        "timestamp": F.when(F.col("timestamp").between(*SECONDS_RANGE), F.col("timestamp") * 1000).otherwise(F.col("timestamp")),
    }
    repaired = found.withColumns(fields).withColumn("repaired", ~F.struct(*READING_COLUMNS).eqNullSafe(F.col("_sent")))
    return repaired.select(*parsed.columns, "repaired")


def write_repaired(spark: SparkSession, parsed: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write the readings that the catalog's rules keep after repair as a new curated zone, and read it back."""
    kept = apply_catalog_rules(repair_readings(parsed, catalog), catalog)
    write_curated(kept, path, extra=[*MESSAGE_CARRY, "repaired"])
    return named_sensors(spark.read.schema(REPAIRED_ZONE_SCHEMA).parquet(path)).select(*REPAIRED_COLUMNS)


# DuckDB SQL over the tables sensor_messages and sensor_catalog.
REPAIR_READINGS_SQL = f"""
WITH n AS (SELECT lower(trim(sensor, ' ')) AS spelling, min(sensor) AS name FROM sensor_catalog GROUP BY 1 HAVING count(DISTINCT sensor) = 1),
     p AS (SELECT r.*, coalesce(n.name, r.sensor) AS name FROM ({PARSED_READINGS_SQL}) r LEFT JOIN n ON lower(trim(r.sensor, ' ')) = n.spelling),
     q AS (SELECT p.*, k.sensor IS NOT NULL AS known, k.plausible_min, k.plausible_max, k.alert_below, k.alert_above,
                  CASE WHEN k.unit = 'C' AND p.unit = 'F' THEN (value - 32) * 5 / 9 WHEN k.unit = 'hPa' AND p.unit = 'kPa' THEN value * 10 ELSE value END AS v,
                  CASE WHEN (k.unit, p.unit) IN (('C', 'F'), ('hPa', 'kPa'), ('%', '%RH')) THEN k.unit ELSE p.unit END AS u,
                  CASE WHEN timestamp BETWEEN 1000000000 AND 9999999999 THEN timestamp * 1000 ELSE timestamp END AS t, trim(source, ' ') AS s
           FROM p LEFT JOIN sensor_catalog k ON p.name = k.sensor)
SELECT "partition", "offset", name AS sensor, v AS value, u AS unit, t AS timestamp, s AS source, anomaly,
       CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp((t - t % 1000) * 1000) END AS event_time,
       known AND (coalesce(v < alert_below, false) OR coalesce(v > alert_above, false)) AS is_anomaly,
       name IS DISTINCT FROM sensor OR u IS DISTINCT FROM unit OR t IS DISTINCT FROM timestamp OR s IS DISTINCT FROM source OR v IS DISTINCT FROM value AS repaired
FROM q WHERE v IS NOT NULL AND NOT isnan(v) AND v > coalesce(plausible_min, -100) AND v < coalesce(plausible_max, 2000)
"""
