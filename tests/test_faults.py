"""Anomaly runs, fault episodes and the arrival audit: chunked Spark plans against plain window SQL.

Small chunks force runs and sessions across many chunk edges, so the stitching
is exercised on every series.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.jobs import analytics as jobs
from sensorlake.operators import arrival, faults
from sensorlake.operators.readings import curated_readings, enrich_readings
from sensorlake.sources.tables import read_messages
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk_ms", [1_000, 60_000, 3_600_000, 10**13])
def test_anomaly_runs_any_chunk(spark, data_dir, dataset, chunk_ms):
    tables = f"{data_dir}/{dataset}"
    readings = curated_readings(read_messages(spark, tables))
    assert_same(faults.anomaly_runs(readings, 3, chunk_ms), duck(tables), faults.ANOMALY_RUNS_SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", ["1 minute", "15 minutes", "1 hour", "30 days"])
def test_fault_episodes_any_chunk(spark, data_dir, dataset, chunk):
    tables = f"{data_dir}/{dataset}"
    readings = curated_readings(read_messages(spark, tables))
    got = faults.fault_episodes(readings, "15 minutes", "2 hours", chunk)
    assert_same(got, duck(tables), faults.FAULT_EPISODES_SQL)


def _rows(spark, series):
    schema = "sensor string, value double, unit string, timestamp bigint, source string, anomaly boolean, " \
             "event_time timestamp, is_anomaly boolean"
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for source, minute, flag in series:
        t = base + dt.timedelta(minutes=minute)
        rows.append(("temperature", 40.0 if flag else 20.0, "C", int(t.timestamp() * 1000), source, False, t, flag))
    return spark.createDataFrame(rows, schema)


def test_runs_brute_force_small(spark):
    # A made-up series: runs cross chunk edges, copies repeat, a null source is its own series.
    series = [("a", m, True) for m in range(0, 7)] + [("a", 7, False)] + [("a", m, True) for m in (8, 9, 10)]
    series += [("a", 3, True)]
    series += [(None, m, True) for m in (1, 2, 3)] + [(None, 4, False), (None, 5, True)]
    readings = _rows(spark, series)
    got = sorted((r["source"] or "", r["n"]) for r in faults.anomaly_runs(readings, 3, 120_000).collect())
    assert got == [("", 3), ("a", 3), ("a", 8)]


def test_episodes_gap_is_inclusive(spark):
    # Made-up anomalies exactly 15 minutes apart over 2 hours join one episode; a 16-minute gap splits.
    series = [("s", m, True) for m in range(0, 121, 15)] + [("s", 121 + 16, True)]
    readings = _rows(spark, series)
    got = faults.fault_episodes(readings, "15 minutes", "2 hours", "10 minutes").collect()
    assert len(got) == 1 and got[0]["n"] == 9


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tag_quality_episodes(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    got = jobs.tag_quality_episodes(spark, tables)
    assert_same(got, duck(tables), faults.TAG_QUALITY_EPISODES_SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("slices", [1, 3, 16])
def test_late_readings_audit(spark, data_dir, dataset, slices):
    tables = f"{data_dir}/{dataset}"
    messages = read_messages(spark, tables).withColumnRenamed("timestamp", "broker_time")
    readings = enrich_readings(messages, carry=("broker_time", "partition", "offset"))
    got = arrival.late_readings_audit(readings, "2 minutes", slices)
    assert_same(got, duck(tables), arrival.LATE_READINGS_AUDIT_SQL)


def test_late_readings_counts_copies(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    # Made-up arrivals: the third arrives 10 minutes behind; its landed copy shares its position.
    rows = [
        (base, 0, 0, "temperature", base),
        (base + dt.timedelta(seconds=1), 0, 1, "temperature", base + dt.timedelta(minutes=20)),
        (base + dt.timedelta(seconds=2), 0, 2, "temperature", base + dt.timedelta(minutes=8)),
        (base + dt.timedelta(seconds=2), 0, 2, "temperature", base + dt.timedelta(minutes=8)),
    ]
    df = spark.createDataFrame(
        rows, "broker_time timestamp, partition int, offset bigint, sensor string, event_time timestamp"
    )
    got = arrival.late_readings_audit(df, "2 minutes", 2).collect()
    assert [(r["readings"], r["behind"], r["max_lag_seconds"]) for r in got] == [(4, 2, 600)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_site_level_audits(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    con = duck(tables)
    assert_same(jobs.late_readings_by_site(spark, tables), con, arrival.LATE_READINGS_BY_SITE_SQL)
    assert_same(jobs.fault_summary_by_site(spark, tables), con, faults.FAULT_SUMMARY_BY_SITE_SQL)


def test_hot_site_runs_across_many_chunks(spark):
    """Made-up hot site: long runs span many one-second chunks, with copies, against a plain scan."""
    import random

    rng = random.Random(7)
    base_ms = 1_772_323_200_000
    rows = []
    for i in range(4_000):
        flag = (i // 37) % 3 != 0
        ts = base_ms + i * 250
        row = ("temperature", 40.0 if flag else 20.0, "C", ts, "hot-site", False,
               dt.datetime.fromtimestamp(ts // 1000, UTC), flag)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    schema = ("sensor string, value double, unit string, timestamp bigint, source string, anomaly boolean, "
              "event_time timestamp, is_anomaly boolean")
    readings = spark.createDataFrame(rows, schema)
    expected, run = [], []
    for row in sorted(rows, key=lambda r: (r[3], r[1])):
        if row[7]:
            run.append(row[3])
        else:
            if len(run) >= 3:
                expected.append((run[0], run[-1], len(run)))
            run = []
    if len(run) >= 3:
        expected.append((run[0], run[-1], len(run)))
    got = sorted(
        (r["start_timestamp"], r["end_timestamp"], r["n"])
        for r in faults.anomaly_runs(readings, 3, chunk_ms=1_000).collect()
    )
    assert got == sorted(expected) and len(expected) > 20


def test_hot_site_episodes_across_many_chunks(spark):
    """Made-up anomalies of one site with gaps of 5 to 25 minutes, against a plain scan."""
    import random

    rng = random.Random(11)
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for _ in range(600):
        t += dt.timedelta(minutes=rng.choice([5, 10, 15, 15, 25]))
        rows.append(("pressure", 1050.0, "hPa", int(t.timestamp() * 1000), "hot-site", False, t, True))
    schema = ("sensor string, value double, unit string, timestamp bigint, source string, anomaly boolean, "
              "event_time timestamp, is_anomaly boolean")
    readings = spark.createDataFrame(rows, schema)
    expected, session = [], [rows[0][6]]
    for prev, cur in zip(rows, rows[1:]):
        if cur[6] - prev[6] <= dt.timedelta(minutes=15):
            session.append(cur[6])
        else:
            expected.append(session)
            session = [cur[6]]
    expected.append(session)
    want = sorted((s[0], s[-1], len(s)) for s in expected if s[-1] - s[0] >= dt.timedelta(hours=2))
    got = sorted(
        (r["start"].astimezone(UTC), r["end"].astimezone(UTC), r["n"])
        for r in faults.fault_episodes(readings, "15 minutes", "2 hours", "20 minutes").collect()
    )
    assert got == want and len(want) > 3


def test_arrival_burst_on_one_broker_time(spark):
    """Made-up burst: thousands of records share one broker time; slices split it by partition and offset."""
    import random

    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for offset in range(3_000):
        broker = base if offset < 2_500 else base + dt.timedelta(seconds=offset)
        event = base + dt.timedelta(seconds=rng.randint(-900, 900))
        rows.append((broker, offset % 3, offset, "temperature", event))
    df = spark.createDataFrame(
        rows, "broker_time timestamp, partition int, offset bigint, sensor string, event_time timestamp"
    )
    behind, lag, best = 0, None, None
    for broker, part, offset, _, event in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if best is not None and event < best - dt.timedelta(minutes=2):
            behind += 1
            gap = int((best - dt.timedelta(minutes=2) - event).total_seconds())
            lag = gap if lag is None else max(lag, gap)
        best = event if best is None else max(best, event)
    got = arrival.late_readings_audit(df, "2 minutes", 16).collect()
    assert [(r["readings"], r["behind"], r["max_lag_seconds"]) for r in got] == [(3_000, behind, lag)]


def test_larger_tables_are_sorted_by_more_tasks(spark, odd, monkeypatch):
    """Runs stay the same when the table is cut into many more partitions than the session has."""
    from sensorlake.sources import tables

    monkeypatch.setattr(tables, "READINGS_PER_TASK", 500)
    total = spark.read.parquet(f"{odd}/sensor_messages.parquet").count()
    assert int(tables.shuffle_conf(spark, odd)["spark.sql.shuffle.partitions"]) == total // 500 > 8
    assert_same(jobs.anomaly_runs(spark, odd), duck(odd), faults.ANOMALY_RUNS_SQL)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
