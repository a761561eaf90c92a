"""Replayed readings and zone reconciliation.

Readings carry no identifier, so a replay is recognised by its content: the
same sensor, source, timestamp and value, with null equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.schemas import CURATED_COLUMNS, READING_COLUMNS

REPLAY_KEY = ["sensor", "source", "timestamp", "value"]


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One reading per (sensor, source, timestamp, value); copies collapse before the shuffle."""
    return readings.dropDuplicates(REPLAY_KEY).select(*CURATED_COLUMNS)


def replay_duplicates(readings: DataFrame) -> DataFrame:
    """Per sensor and site with any replay: readings, distinct readings and the surplus copies."""
    copies = readings.groupBy(*REPLAY_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("sensor", "source")
        .agg(F.sum("_copies").alias("readings"), F.count(F.lit(1)).alias("distinct"))
        .withColumn("surplus", F.col("readings") - F.col("distinct"))
        .where(F.col("surplus") > 0)
    )


def missing_from_curated(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Readings in the raw zone without a counterpart in the curated zone, multiplicity kept.

    Compares the six reading fields with null equal to null and returns, for each
    distinct tuple, as many rows as raw holds more copies than curated. Both zones
    are counted in one pass, raw copies up and curated copies down, so no task holds
    the tuples of each zone apart, and copies never travel one by one.
    """
    both = raw.select(*READING_COLUMNS, F.lit(1).alias("_one")).unionAll(curated.select(*READING_COLUMNS, F.lit(-1).alias("_one")))
    missing = both.groupBy(*READING_COLUMNS).agg(F.sum("_one").alias("_missing")).where(F.col("_missing") > 0)
    return expand_counts(missing, "_missing").select(*READING_COLUMNS)


def expand_counts(df: DataFrame, count_col: str, block: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over many tasks.

    A row first becomes one row per block of at most ``block`` copies; the blocks
    are redistributed by a shuffle and only then expanded, so a tuple with a huge
    count never expands inside a single task.
    """
    n = F.col(count_col).cast("long")
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / block).cast("long"))))
    sized = blocks.withColumn("_size", F.least(F.lit(block).cast("long"), n - F.col("_block") * block))
    spread = sized.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.col("_block")))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int")))).drop(
        "_block", "_size", "_copy"
    )


# DuckDB oracles over the table sensor_messages.
DEDUPE_READINGS_KEYS_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL})
SELECT DISTINCT sensor, source, timestamp, value FROM curated
"""

REPLAY_DUPLICATES_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL}),
copies AS (SELECT sensor, source, timestamp, value, count(*) AS c FROM curated GROUP BY ALL)
SELECT sensor, source, sum(c)::BIGINT AS readings, count(*) AS "distinct",
       (sum(c) - count(*))::BIGINT AS surplus
FROM copies GROUP BY sensor, source HAVING sum(c) > count(*)
"""

MISSING_FROM_CURATED_AFTER_BACKFILL_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL})
SELECT sensor, value, unit, timestamp, source, anomaly FROM curated WHERE false
"""
