"""Arrival-order audit: readings that arrive behind an event-time watermark.

The watermark at a message is the largest event time among all messages that
arrived strictly before it, minus a delay. That is a prefix maximum over the
whole topic in arrival order, computed as a two-pass parallel scan:

1. Range-partition the readings by arrival position (broker time, partition,
   offset), so every task holds one contiguous, balanced slice of arrival order,
   even when many messages share a broker time. The slices are checkpointed so
   both passes see the same partitioning.
2. Take the largest event time of each slice: one row per task, combined on the
   driver into the maximum of all earlier slices.
3. Scan each slice in order with numpy, seeded with the maximum of the earlier
   slices, and reduce it to one partial count per sensor.

Landed copies of one record share a position; they are collapsed first and
counted with their weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.config import WATERMARK_DELAY
from sensorlake.operators.faults import interval_seconds
from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.session import work_root

_POSITION = ["_at", "partition", "offset"]
_PARTIAL_FIELDS = [
    T.StructField("readings", T.LongType()),
    T.StructField("behind", T.LongType()),
    T.StructField("max_lag_seconds", T.LongType()),
]
_NONE = np.iinfo(np.int64).min


def _merge_partials(frames: list[pd.DataFrame], by: list[str]) -> pd.DataFrame:
    return (
        pd.concat(frames, ignore_index=True)
        .groupby(by, dropna=False, sort=False)
        .agg(readings=("readings", "sum"), behind=("behind", "sum"), lag=("lag", "max"))
        .reset_index()
    )


def _slice_scanner(prior: dict[int, int], delay_us: int, by: list[str]):
    """Scan one slice in arrival order; memory is bounded by the number of groups, not rows."""

    def scan(batches):
        from pyspark import TaskContext

        best = prior.get(TaskContext.get().partitionId(), _NONE)
        totals = None
        for pdf in batches:
            if pdf.empty:
                continue
            et = pdf["_et"].to_numpy(dtype=np.int64)
            running = np.maximum.accumulate(et)
            before = np.empty_like(et)
            before[0] = best
            before[1:] = running[:-1]
            before = np.maximum(before, best)
            has_horizon = before != _NONE
            horizon = np.where(has_horizon, before - delay_us, 0)
            behind = has_horizon & (et < horizon)
            weight = pdf["_w"].to_numpy(dtype=np.int64)
            frame = pdf[by].copy()
            frame["readings"] = weight
            frame["behind"] = np.where(behind, weight, 0)
            frame["lag"] = np.where(behind, (horizon - et) // 1_000_000, -1)
            batch = _merge_partials([frame], by)
            totals = batch if totals is None else _merge_partials([totals, batch], by)
            best = max(best, int(running[-1]))
        if totals is None:
            return
        out = totals[by].astype(object).where(totals[by].notna(), None)
        out["readings"] = totals["readings"].astype("int64")
        out["behind"] = totals["behind"].astype("int64")
        out["max_lag_seconds"] = totals["lag"].where(totals["lag"] >= 0).astype("Int64")
        yield out

    return scan


def late_readings_audit(
    readings: DataFrame,
    delay: str | int = WATERMARK_DELAY,
    slices: int | None = None,
    by: tuple[str, ...] = ("sensor",),
) -> DataFrame:
    """Per sensor (or ``by`` group): readings with an event time, how many arrive behind the watermark, the worst lag.

    ``readings`` are curated readings carrying their message's ``broker_time``,
    ``partition`` and ``offset``. A reading is behind when its event time is
    earlier than (largest earlier event time - ``delay``). Returns ``[<by>...,
    readings, behind, max_lag_seconds]``. ``slices`` (default: the shuffle
    partition count) sets how many ordered slices the topic is cut into.
    """
    spark = readings.sparkSession
    work_root(spark)
    keys = list(by)
    delay_us = interval_seconds(delay) * 1_000_000
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        readings.where(F.col("event_time").isNotNull())
        .select(
            F.unix_micros("broker_time").alias("_at"),
            "partition",
            "offset",
            *keys,
            F.unix_micros("event_time").alias("_et"),
        )
        .groupBy(*_POSITION, *keys, "_et")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ordered = positioned.repartitionByRange(n, *_POSITION).sortWithinPartitions(*_POSITION).checkpoint(eager=True)
    slice_max = ordered.groupBy(F.spark_partition_id().alias("_slice")).agg(F.max("_et").alias("_max")).collect()
    prior: dict[int, int] = {}
    running = _NONE
    for row in sorted(slice_max, key=lambda r: r["_slice"]):
        prior[row["_slice"]] = running
        running = max(running, row["_max"])
    schema = T.StructType([ordered.schema[k] for k in keys] + _PARTIAL_FIELDS)
    partial = ordered.mapInPandas(_slice_scanner(prior, delay_us, keys), schema)
    return partial.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("behind").alias("behind"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


# DuckDB oracle over the table sensor_messages: one window over the whole arrival order.
LATE_READINGS_AUDIT_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL}),
h AS (
  SELECT sensor, event_time,
         max(event_time) OVER (ORDER BY broker_time, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS horizon
  FROM curated WHERE event_time IS NOT NULL
)
SELECT sensor, count(*) AS readings,
       count(*) FILTER (WHERE event_time < horizon) AS behind,
       max(epoch(horizon)::BIGINT - epoch(event_time)::BIGINT) FILTER (WHERE event_time < horizon) AS max_lag_seconds
FROM h GROUP BY sensor
"""

LATE_READINGS_BY_SITE_SQL = LATE_READINGS_AUDIT_SQL.replace(
    "SELECT sensor, event_time,", "SELECT sensor, source, event_time,"
).replace("SELECT sensor, count(*)", "SELECT sensor, source, count(*)").replace("GROUP BY sensor", "GROUP BY sensor, source")
