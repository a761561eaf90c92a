"""Alarms raised from the stream: sensors that fall silent, and anomalies of two sensors that meet.

Both follow the broker's time, because what a reading says about its own time may be wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorlake.operators.faults import SERIES, interval_seconds
from sensorlake.operators.readings import CURATED_READINGS_SQL, flag_anomalies, keep_plausible, parse_readings

# Keyed state with timers needs the RocksDB state store. Set while such a query starts.
TIMER_CONF = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

# The watermark stays this far behind the latest message, so that others of the same moment still count.
SAME_MOMENT_MS = 1


class SilenceAlarms(StatefulProcessor):
    """Keeps the latest signs of life of one series and raises an alarm once ``min_ms`` pass without another.

    The state is a list of first and last times, one pair for each stretch of
    ``min_ms``: no silence fits into one, so the times between them don't matter.
    Pairs are dropped once the watermark has passed what follows them.
    """

    def __init__(self, min_ms: int):
        self.min_ms = min_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.signs = handle.getValueState("signs", "times array<bigint>, raised bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if None in key:
            return iter(())
        times, raised = self.signs.get() or ([], -1)
        awaited, stretches = next(self._silences(times, raised), None), {}
        for first, last in [*zip(times[::2], times[1::2]), *((row["first"], row["last"]) for row in rows)]:
            low, high = stretches.get(first // self.min_ms, (first, last))
            stretches[first // self.min_ms] = min(low, first), max(high, last)
        return self._raise(key, [t for k in sorted(stretches) for t in stretches[k]], raised, awaited, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        times, raised = self.signs.get()
        return self._raise(key, times, raised, next(self._silences(times, raised), None), timerValues)

    def _silences(self, times: list[int], raised: int) -> Iterator[int]:
        """The last message before each silence that has raised no alarm yet. The first one has the series' only timer."""
        for last, following in zip(times[1::2], [*times[2::2], None]):
            if last > raised and (following is None or following >= last + self.min_ms):
                yield last

    def _timer(self, last: int) -> int:
        return last + self.min_ms - SAME_MOMENT_MS - 1

    def _raise(self, key, times: list[int], raised: int, awaited: int | None, timerValues) -> Iterator[Row]:
        seen_until = timerValues.getCurrentWatermarkInMs() + SAME_MOMENT_MS
        alarms, waiting = [], None
        for last in self._silences(times, raised):
            if last + self.min_ms > seen_until:
                waiting = last
                break
            alarms.append(Row(sensor=key[0], source=key[1], silent_from_ms=last))
        if alarms:
            raised = alarms[-1].silent_from_ms
        while len(times) > 2 and times[2] < seen_until:
            times = times[2:]
        self.signs.update((times, raised))
        # Each call to the state store takes longer than all the rest, so the timer is changed only when it moves.
        if waiting != awaited:
            if awaited is not None:
                self.handle.deleteTimer(self._timer(awaited))
            if waiting is not None:
                self.handle.registerTimer(self._timer(waiting))
        return iter(alarms)


def _signs_of_life(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last message of each series and stretch of time in a batch, so that busy sites shuffle few rows."""
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by([*SERIES, "stretch"]).aggregate([("at", "min"), ("at", "max")])
        found = found.select([*SERIES, "at_min", "at_max"]).rename_columns([*SERIES, "first", "last"])
        yield from found.to_batches()


def stream_silence_alarms(messages: DataFrame, min_silence: str | int = "2 hours", delay: str | int = "0 seconds") -> DataFrame:
    """An alarm as soon as a site's sensor has sent nothing for ``min_silence``, once for each silence.

    ``messages`` come in order of broker time, out of it by ``delay`` at most; alarms
    wait that long. Any message moves time on, so a silent sensor needs no message of
    its own. Returns ``[sensor, source, silent_from, alarm_at]``. Broker times are
    whole milliseconds. Start the query under :data:`TIMER_CONF`.
    """
    min_ms = interval_seconds(min_silence) * 1000
    at = F.unix_millis("broker_time")
    parsed = parse_readings(messages.withColumnRenamed("timestamp", "broker_time"), carry=["broker_time"])
    signs = parsed.select(*SERIES, at.alias("at"), (at - F.pmod(at, F.lit(min_ms))).alias("stretch"))
    signs = signs.mapInArrow(_signs_of_life, "sensor string, source string, first bigint, last bigint")
    timed = signs.withColumn("seen", F.timestamp_millis("last")).withWatermark("seen", f"{interval_seconds(delay) * 1000 + SAME_MOMENT_MS} milliseconds")
    alarms = timed.groupBy(*SERIES).transformWithState(
        statefulProcessor=SilenceAlarms(min_ms), outputStructType="sensor string, source string, silent_from_ms bigint", outputMode="Append", timeMode="EventTime"
    )
    return alarms.select(*SERIES, F.timestamp_millis("silent_from_ms").alias("silent_from"), F.timestamp_millis(F.col("silent_from_ms") + min_ms).alias("alarm_at"))


def stream_joint_anomalies(
    messages: DataFrame, first: str = "temperature", second: str = "pressure", within: str | int = "5 minutes", delay: str = "1 minute"
) -> DataFrame:
    """Pairs of anomalies of two sensors of one site at most ``within`` apart, and anomalies that stay alone.

    Pairs come out at once; an anomaly without a partner comes out, with nulls for
    the other sensor, once the watermark rules out one. Repeats of a reading with the
    same broker time count once. Returns ``[source, first_at, first_value, second_at, second_value]``.

    Every anomaly looks for partners in its own stretch of time, and is copied to
    the stretches in which it can be a partner. So a busy site's backlog is spread over tasks.
    """
    seconds = interval_seconds(within)
    width, reach = 2 * seconds, F.expr(f"INTERVAL {seconds} SECONDS")
    # The watermark stands before the decoding: filters cannot move below it, and every message moves time on.
    timed = messages.withColumnRenamed("timestamp", "seen").withWatermark("seen", delay)
    readings = flag_anomalies(keep_plausible(parse_readings(timed, carry=["seen"])))
    chosen = F.col("is_anomaly") & F.col("source").isNotNull() & F.col("sensor").isin(first, second)
    anomalies = readings.where(chosen).select("source", "seen", "sensor", "value").dropDuplicates(["source", "seen", "sensor", "value"])

    at = F.unix_seconds("seen")
    own = anomalies.withColumn("stretch", F.floor(at / width))
    stretches = F.explode(F.sequence(F.floor((at - seconds) / width), F.floor((at + seconds + 1) / width)))
    others = anomalies.select(F.col("source").alias("_source"), F.col("seen").alias("_seen"), F.col("sensor").alias("_sensor"), F.col("value").alias("_value"), stretches.alias("_stretch"))
    meet = (
        (F.col("source") == F.col("_source")) & (F.col("stretch") == F.col("_stretch")) & (F.col("sensor") != F.col("_sensor"))
        & (F.col("_seen") >= F.col("seen") - reach) & (F.col("_seen") <= F.col("seen") + reach)
    )
    is_first = F.col("sensor") == first
    # Each pair is found from both sides; it is reported from the side of the first sensor.
    return own.join(others, meet, "leftOuter").where(is_first | F.col("_seen").isNull()).select(
        "source",
        F.when(is_first, F.col("seen")).alias("first_at"), F.when(is_first, F.col("value")).alias("first_value"),
        F.when(is_first, F.col("_seen")).otherwise(F.col("seen")).alias("second_at"), F.when(is_first, F.col("_value")).otherwise(F.col("value")).alias("second_value"),
    )


# DuckDB SQL over the table sensor_messages: the same pairs and lone anomalies, for temperature and pressure.
JOINT_ANOMALIES_SQL = f"""
WITH a AS (SELECT DISTINCT sensor, source, broker_time AS seen, value FROM ({CURATED_READINGS_SQL}) WHERE is_anomaly AND source IS NOT NULL)
SELECT coalesce(f.source, s.source) AS source, f.seen AS first_at, f.value AS first_value, s.seen AS second_at, s.value AS second_value
FROM (SELECT * FROM a WHERE sensor = 'temperature') f FULL JOIN (SELECT * FROM a WHERE sensor = 'pressure') s
  ON f.source = s.source AND s.seen BETWEEN f.seen - INTERVAL 5 MINUTE AND f.seen + INTERVAL 5 MINUTE
"""
