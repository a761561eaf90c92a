"""Stateful stream operators beyond the ingest: replay removal and fault alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.config import WATERMARK_DELAY
from sensorlake.operators.duplicates import REPLAY_KEY
from sensorlake.operators.faults import interval_seconds
from sensorlake.operators.readings import enrich_readings
from sensorlake.schemas import CURATED_COLUMNS


def stream_dedupe_readings(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The curated readings without repeats of (sensor, source, timestamp, value) that arrive within ``delay``.

    The watermark follows the broker's time. What a reading says about its own time
    may be late, in the future or missing, and neither silences it nor others.
    """
    arrived = messages.withColumnRenamed("timestamp", "arrived")
    readings = enrich_readings(arrived, carry=("arrived",)).withWatermark("arrived", delay)
    return readings.dropDuplicatesWithinWatermark(REPLAY_KEY).select(*CURATED_COLUMNS)


# Anomalies that belong to one session are merged in each task before the shuffle,
# so a busy site sends one row per session and task. Set while such a query starts.
ALERT_CONF = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def stream_fault_alerts(
    readings: DataFrame,
    gap: str = "15 minutes",
    min_duration: str = "2 hours",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Sustained-fault alerts, emitted once the episode's session window closes.

    Anomalies of one sensor and site at most ``gap`` apart form a session (a
    reading exactly one gap after the last joins it). A session is emitted
    (append mode) when the watermark passes its end, and kept as an alert when
    its first and last event times are at least ``min_duration`` apart.
    Output: ``[sensor, source, start, end, n]``.
    """
    min_s = interval_seconds(min_duration)
    # The watermark must follow every timed reading, normal ones included, so
    # event time advances and closes episodes even while no anomaly arrives. The
    # optimizer moves filters that do not mention the event time below the
    # watermark, so the anomaly filter is stated as one condition on event_time.
    timed = readings.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    anomalous = F.when(F.col("event_time").isNotNull(), F.col("is_anomaly")).otherwise(F.lit(False))
    sessions = (
        timed.where(anomalous)
        .groupBy("sensor", "source", F.session_window("event_time", f"{interval_seconds(gap)} seconds"))
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return sessions.where(F.unix_seconds("end") - F.unix_seconds("start") >= min_s).select(
        "sensor", "source", "start", "end", "n"
    )
