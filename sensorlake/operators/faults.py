"""Sustained faults: runs of consecutive anomalies and gap-based fault episodes.

Both are ordered computations over each (sensor, source) series. A single site
can send a large share of all readings, so a series is never sorted in one task.
Each series is cut into time chunks; runs or sessions are found inside every
chunk in parallel, and only the pieces that touch a chunk edge are stitched
across chunks. The stitching works on one summary row per chunk, so its size is
bounded by the time span divided by the chunk length, not by the data volume.
Exact copies of a reading are collapsed first, with their count kept as a weight.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import event_time_from_millis
from sensorlake.operators.joins import join_small
from sensorlake.operators.readings import CURATED_READINGS_SQL
from sensorlake.schemas import CURATED_COLUMNS
from sensorlake.session import work_root

SERIES = ["sensor", "source"]
EPISODE = [*SERIES, "start", "end", "n"]
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(interval: str | int) -> int:
    """Seconds in an interval given as seconds or text such as ``'15 minutes'`` or ``'2 hours'``."""
    if isinstance(interval, int):
        return interval
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", interval.lower())
    if not m:
        raise ValueError(f"unsupported interval {interval!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def _trunc_div(c: Column, d: int) -> Column:
    """Integer division toward zero; non-decreasing in ``c``, which is all chunking needs."""
    return ((c - c % d) / d).cast("long")


def _chain_numbers(chunks: DataFrame, link_prev: Column, internal_break: Column) -> DataFrame:
    """Number the edge pieces of consecutive chunks so that linked pieces share a chain.

    A chunk's first piece joins the chain of the previous chunk's last piece when
    ``link_prev`` holds; a chunk whose pieces are separated inside it
    (``internal_break``) starts a new chain for its last piece. The first piece of
    a chunk belongs to chain ``_chain`` and its last piece to ``_chain + break``.
    """
    order = Window.partitionBy(*SERIES).orderBy("_chunk")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("_link", link_prev)
    brk = internal_break.cast("long")
    return chunks.withColumn(
        "_chain",
        F.sum((~F.col("_link")).cast("long")).over(running) + F.sum(brk).over(running) - brk,
    ).withColumn("_break", brk)


def _merge_edges(chunks: DataFrame) -> DataFrame:
    """Explode chunk edges into pieces with chain numbers and merge each chain."""
    first = F.when(
        F.col("_first_n").isNotNull(),
        F.struct(F.col("_chain").alias("chain"), F.col("_first_n").alias("n"),
                 F.col("_first_start").alias("start"), F.col("_first_end").alias("end")),
    )
    last = F.when(
        F.col("_last_n").isNotNull() & (F.col("_break") > 0),
        F.struct((F.col("_chain") + 1).alias("chain"), F.col("_last_n").alias("n"),
                 F.col("_last_start").alias("start"), F.col("_last_end").alias("end")),
    )
    pieces = chunks.select(*SERIES, F.explode(F.array(first, last)).alias("_p")).where(F.col("_p").isNotNull())
    return pieces.groupBy(*SERIES, F.col("_p.chain")).agg(
        F.sum("_p.n").alias("n"), F.min("_p.start").alias("start"), F.max("_p.end").alias("end")
    ).drop("chain")


def _edge_stats(is_first: Column, is_last: Column) -> list[Column]:
    return [
        F.sum(F.when(is_first, F.col("n"))).alias("_first_n"),
        F.min(F.when(is_first, F.col("start"))).alias("_first_start"),
        F.max(F.when(is_first, F.col("end"))).alias("_first_end"),
        F.sum(F.when(is_last, F.col("n"))).alias("_last_n"),
        F.min(F.when(is_last, F.col("start"))).alias("_last_start"),
        F.max(F.when(is_last, F.col("end"))).alias("_last_end"),
    ]


def anomaly_run_pieces(readings: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """All maximal anomaly runs per series: ``[sensor, source, start, end, n]`` with epoch-ms bounds."""
    rows = (
        readings.where(F.col("sensor").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*SERIES, "timestamp", "value", "is_anomaly")
        .agg(F.count(F.lit(1)).alias("_w"))
        .withColumn("_chunk", _trunc_div(F.col("timestamp"), chunk_ms))
    )
    in_chunk = Window.partitionBy(*SERIES, "_chunk").orderBy("timestamp", "value")
    normal = (~F.col("is_anomaly")).cast("long")
    rows = rows.withColumn(
        "_nb", F.sum(normal).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        "_tn", F.sum(normal).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    # One piece per local run of anomalies, plus one lump of the chunk's normal readings.
    pieces = rows.groupBy(
        *SERIES, "_chunk", F.when(F.col("is_anomaly"), F.col("_nb")).otherwise(F.lit(-1)).alias("_key")
    ).agg(
        F.sum("_w").alias("n"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.max("_tn").alias("_tn"),
        F.max(F.col("is_anomaly").cast("int")).alias("_anom"),
    )
    anom = F.col("_anom") == 1
    touches_start = anom & (F.col("_key") == 0)
    touches_end = anom & (F.col("_key") == F.col("_tn"))
    interior = pieces.where(anom & ~(F.col("_key") == 0) & ~(F.col("_key") == F.col("_tn"))).select(
        *SERIES, "start", "end", "n"
    )
    chunks = pieces.groupBy(*SERIES, "_chunk").agg(
        F.max("_tn").alias("_tn"), *_edge_stats(touches_start, touches_end)
    )
    prev_last_open = F.lag(F.col("_last_n").isNotNull()).over(Window.partitionBy(*SERIES).orderBy("_chunk"))
    chunks = _chain_numbers(
        chunks,
        link_prev=F.coalesce(prev_last_open, F.lit(False)) & F.col("_first_n").isNotNull(),
        internal_break=F.col("_tn") > 0,
    )
    return interior.unionByName(_merge_edges(chunks).select(*SERIES, "start", "end", "n"))


def anomaly_runs(readings: DataFrame, min_len: int = 3, chunk_ms: int = 60_000) -> DataFrame:
    """Runs of at least ``min_len`` consecutive anomalous readings per sensor and site.

    Each series is ordered by timestamp, then value; any normal reading ends a run.
    Copies of a reading count each time. Returns ``[sensor, source,
    start_timestamp, end_timestamp, start, end, n]``.
    """
    runs = anomaly_run_pieces(readings, chunk_ms).where(F.col("n") >= min_len)
    return runs.select(
        *SERIES,
        F.col("start").alias("start_timestamp"),
        F.col("end").alias("end_timestamp"),
        event_time_from_millis("start").alias("start"),
        event_time_from_millis("end").alias("end"),
        F.col("n").cast("long").alias("n"),
    )


def fault_sessions(readings: DataFrame, gap: str | int = "15 minutes", chunk: str | int = "1 hour") -> DataFrame:
    """All maximal gap-sessions of anomalies per series: ``[sensor, source, start, end, n]``.

    Consecutive anomalies (by event time) at most ``gap`` apart share a session;
    normal readings do not break sessions.
    """
    gap_s, chunk_s = interval_seconds(gap), interval_seconds(chunk)
    secs = F.unix_seconds("event_time")
    rows = (
        readings.where(F.col("is_anomaly") & F.col("event_time").isNotNull())
        .groupBy(*SERIES, "event_time")
        .agg(F.count(F.lit(1)).alias("_w"))
        .withColumn("_chunk", _trunc_div(secs, chunk_s))
    )
    in_chunk = Window.partitionBy(*SERIES, "_chunk").orderBy("event_time")
    prev = F.lag(secs).over(in_chunk)
    starts = F.when(prev.isNull() | (secs - prev > gap_s), 1).otherwise(0)
    rows = rows.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        "_ns", F.max("_sid").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    sessions = rows.groupBy(*SERIES, "_chunk", "_sid").agg(
        F.sum("_w").alias("n"),
        F.min("event_time").alias("start"),
        F.max("event_time").alias("end"),
        F.max("_ns").alias("_ns"),
    )
    is_first, is_last = F.col("_sid") == 1, F.col("_sid") == F.col("_ns")
    interior = sessions.where(~is_first & ~is_last).select(*SERIES, "start", "end", "n")
    chunks = sessions.groupBy(*SERIES, "_chunk").agg(F.max("_ns").alias("_ns"), *_edge_stats(is_first, is_last))
    prev_end = F.lag("_last_end").over(Window.partitionBy(*SERIES).orderBy("_chunk"))
    link = F.coalesce(F.unix_seconds("_first_start") - F.unix_seconds(prev_end) <= gap_s, F.lit(False))
    chunks = _chain_numbers(chunks, link_prev=link, internal_break=F.col("_ns") > 1)
    return interior.unionByName(_merge_edges(chunks).select(*SERIES, "start", "end", "n"))


def fault_episodes(
    readings: DataFrame,
    gap: str | int = "15 minutes",
    min_duration: str | int = "2 hours",
    chunk: str | int = "1 hour",
) -> DataFrame:
    """Sustained-fault episodes: gap-sessions of anomalies spanning at least ``min_duration``.

    Returns ``[sensor, source, start, end, n]`` with the first and last event time.
    """
    min_s = interval_seconds(min_duration)
    sessions = fault_sessions(readings, gap, chunk)
    return sessions.where(F.unix_seconds("end") - F.unix_seconds("start") >= min_s).select(
        *SERIES, "start", "end", F.col("n").cast("long").alias("n")
    )


def _episode_spans(episodes: DataFrame, bucket: int) -> DataFrame:
    """A row for each bucket of ``bucket`` seconds that an episode touches, its columns prefixed with ``_e_``.

    Episodes derive from all readings; checkpointing the spans once lets the size
    check and the join read them instead of recomputing them.
    """
    work_root(episodes.sparkSession)
    buckets = F.sequence(_floor_seconds(F.col("start"), bucket), _floor_seconds(F.col("end"), bucket))
    return episodes.select(*[F.col(c).alias(f"_e_{c}") for c in EPISODE], F.explode(buckets).alias("_e_bucket")).checkpoint(eager=True)


def fault_context(readings: DataFrame, episodes: DataFrame, bucket: str | int = "1 hour") -> DataFrame:
    """Each fault episode with what the site's other sensors reported between its start and end.

    Adds ``other_readings``, ``other_anomalies`` among them, and ``other_sensors``,
    the number of sensors with an anomaly: none speaks for a faulty sensor, several
    for a real event. Episodes and readings meet by site and hour, and counts are
    combined by sensor before they are moved.
    """
    b = interval_seconds(bucket)
    spans = _episode_spans(episodes, b)
    episode = [f"_e_{c}" for c in EPISODE]
    keyed = readings.withColumn("_bucket", _floor_seconds(F.col("event_time"), b))
    cond = (
        keyed["source"].eqNullSafe(spans["_e_source"])
        & (keyed["_bucket"] == spans["_e_bucket"])
        & (keyed["sensor"] != spans["_e_sensor"])
        & keyed["event_time"].between(spans["_e_start"], spans["_e_end"])
    )
    others = join_small(keyed, spans, on=cond, how="inner").groupBy(*episode, "sensor").agg(F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies"))
    alone = spans.select(*episode, F.lit(None).cast("string").alias("sensor"), F.lit(0).alias("readings"), F.lit(0).alias("anomalies")).distinct()
    counts = others.union(alone).groupBy(*episode).agg(
        F.sum("readings").alias("other_readings"), F.sum("anomalies").alias("other_anomalies"), F.count_if(F.col("anomalies") > 0).alias("other_sensors")
    )
    return counts.withColumnsRenamed({f"_e_{c}": c for c in EPISODE})


def tag_quality_episodes(
    readings: DataFrame,
    episodes: DataFrame,
    bucket: str | int = "1 hour",
) -> DataFrame:
    """Mark readings inside a fault episode of their series; nothing is removed.

    Adds ``in_episode`` and ``quality`` (``anomaly`` when flagged or inside an
    episode, else ``ok``). Episodes are cut into hourly buckets and joined on
    (sensor, source, bucket), so a hot site's readings spread over many join keys.
    Episodes of one series never overlap, so each reading matches at most one.
    """
    b = interval_seconds(bucket)
    spans = _episode_spans(episodes, b)
    keyed = readings.withColumn("_bucket", _floor_seconds(F.col("event_time"), b))
    cond = (
        keyed["sensor"].eqNullSafe(spans["_e_sensor"])
        & keyed["source"].eqNullSafe(spans["_e_source"])
        & (keyed["_bucket"] == spans["_e_bucket"])
        & (keyed["event_time"] >= spans["_e_start"])
        & (keyed["event_time"] <= spans["_e_end"])
    )
    joined = join_small(keyed, spans, on=cond, how="left")
    in_episode = F.col("_e_start").isNotNull()
    return joined.select(
        *CURATED_COLUMNS,
        in_episode.alias("in_episode"),
        F.when(F.col("is_anomaly") | in_episode, F.lit("anomaly")).otherwise(F.lit("ok")).alias("quality"),
    )


def fault_summary(episodes: DataFrame) -> DataFrame:
    """Per sensor and site: number of fault episodes, total and longest duration, readings inside them."""
    seconds = F.unix_seconds("end") - F.unix_seconds("start")
    return episodes.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(seconds).alias("fault_seconds"),
        F.max(seconds).alias("longest_fault_seconds"),
        F.sum("n").alias("readings"),
    )


def _floor_seconds(ts: Column, width: int) -> Column:
    secs = F.unix_seconds(ts)
    return ((secs - F.pmod(secs, F.lit(width))) / width).cast("long")


# DuckDB oracles over the table sensor_messages: the plain single-window forms.
ANOMALY_RUNS_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL}),
ordered AS (
  SELECT sensor, source, timestamp, is_anomaly,
         sum(CASE WHEN is_anomaly THEN 0 ELSE 1 END) OVER (
           PARTITION BY sensor, source ORDER BY timestamp, value
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM curated WHERE sensor IS NOT NULL AND timestamp IS NOT NULL
)
SELECT sensor, source, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp,
       CASE WHEN min(timestamp) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp((min(timestamp) - min(timestamp) % 1000) * 1000) END AS start,
       CASE WHEN max(timestamp) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp((max(timestamp) - max(timestamp) % 1000) * 1000) END AS "end",
       count(*) AS n
FROM ordered WHERE is_anomaly GROUP BY sensor, source, grp HAVING count(*) >= 3
"""

FAULT_EPISODES_SQL = f"""WITH curated AS ({CURATED_READINGS_SQL}),
a AS (
  SELECT sensor, source, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM curated WHERE is_anomaly AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY sensor, source ORDER BY event_time)
),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY sensor, source ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM a
)
SELECT sensor, source, min(event_time) AS start, max(event_time) AS "end", count(*) AS n
FROM s GROUP BY sensor, source, sid
HAVING max(event_time) - min(event_time) >= INTERVAL 2 HOUR
"""

TAG_QUALITY_EPISODES_SQL = f"""WITH episodes AS ({FAULT_EPISODES_SQL}),
curated AS ({CURATED_READINGS_SQL})
SELECT c.sensor, c.value, c.unit, c.timestamp, c.source, c.anomaly, c.event_time, c.is_anomaly,
       e.sensor IS NOT NULL AS in_episode,
       CASE WHEN c.is_anomaly OR e.sensor IS NOT NULL THEN 'anomaly' ELSE 'ok' END AS quality
FROM curated c LEFT JOIN episodes e
  ON c.sensor IS NOT DISTINCT FROM e.sensor AND c.source IS NOT DISTINCT FROM e.source
 AND c.event_time BETWEEN e.start AND e."end"
"""

FAULT_SUMMARY_BY_SITE_SQL = f"""WITH e AS ({FAULT_EPISODES_SQL})
SELECT sensor, source, count(*) AS episodes,
       sum(epoch("end")::BIGINT - epoch(start)::BIGINT) AS fault_seconds,
       max(epoch("end")::BIGINT - epoch(start)::BIGINT) AS longest_fault_seconds,
       sum(n) AS readings
FROM e GROUP BY sensor, source
"""

FAULT_CONTEXT_SQL = f"""WITH e AS ({FAULT_EPISODES_SQL}), curated AS ({CURATED_READINGS_SQL})
SELECT e.sensor, e.source, e.start, e."end", e.n, count(c.sensor) AS other_readings,
       count(*) FILTER (WHERE c.is_anomaly) AS other_anomalies,
       count(DISTINCT c.sensor) FILTER (WHERE c.is_anomaly) AS other_sensors
FROM e LEFT JOIN curated c
  ON c.source IS NOT DISTINCT FROM e.source AND c.sensor <> e.sensor AND c.event_time BETWEEN e.start AND e."end"
GROUP BY e.sensor, e.source, e.start, e."end", e.n
"""
