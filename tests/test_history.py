"""Sensors over time: as-of values, percentiles, drift, learned limits, hourly series, forecasts, repaired and clustered zones."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import history, lake
from sensorlake.operators import asof, drift, limits, series, summaries
from sensorlake.operators.readings import curated_readings
from sensorlake.plans import repair
from sensorlake.sources.tables import read_catalog, read_messages
from tests.oracle import assert_same, assert_same_frames, duck

CASES = [
    (history.humidity_with_temperature, asof.HUMIDITY_WITH_TEMPERATURE_SQL),
    (history.site_turnover, summaries.SITE_TURNOVER_SQL),
    (history.learned_limits, limits.LEARNED_LIMITS_SQL),
    (history.hourly_series, series.HOURLY_SERIES_SQL),
    (lake.repair_readings, repair.REPAIR_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_latest_value_across_chunks_of_time(spark):
    """Made-up series against a plain search: values are carried over empty chunks, ties take the largest, null sites match."""
    rng = random.Random(5)
    asked = [(site, rng.randrange(-50, 300)) for site in ("a", "b", None) for _ in range(60)] + [("none", 5)]
    known = [(site, rng.randrange(0, 200) * 3, float(rng.randrange(9))) for site in ("a", "b", None) for _ in range(12)]
    found = asof.with_latest_before(
        spark.createDataFrame(asked, "site string, at long"), spark.createDataFrame(known, "site string, at long, v double"), ["site"], "at", ["v"], chunk=10
    )
    expected = [(s, t, max(((k, v) for site, k, v in known if site == s and k <= t), default=None)) for s, t in asked]
    assert sorted(((r["site"], r["at"], r["_latest"] and tuple(r["_latest"])) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_percentiles_within_one_point_of_rank(spark, sf001):
    readings = curated_readings(read_messages(spark, sf001)).where("event_time is not null").select("sensor", "event_time", "value").collect()
    values = defaultdict(list)
    for r in readings:
        day = r["event_time"].date()
        values[r["sensor"], "day", day].append(r["value"])
        values[r["sensor"], "month", day.replace(day=1)].append(r["value"])
    found = history.value_percentiles(spark, sf001).collect()
    assert {(r["sensor"], r["period"], r["start"]): r["readings"] for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        group = values[r["sensor"], r["period"], r["start"]]
        assert r["p05"] <= r["p50"] <= r["p95"]
        for p in (5, 50, 95):
            value = r[f"p{p:02d}"]
            assert min(group) <= value <= max(group)
            assert sum(v < value for v in group) <= (p + 1) / 100 * len(group)
            assert sum(v <= value for v in group) >= (p - 1) / 100 * len(group)


def _drifts(rows, slack=0.5, peak=8.0):
    """Stretches of one series by a plain loop over [(timestamp, value, z)]."""
    found = []
    for direction, sign in (("up", 1), ("down", -1)):
        total, run = 0.0, []
        for at, _, z in [*sorted(rows), (None, None, sign * -1e9)]:
            total = max(0.0, total + sign * z - slack)
            if total > 0:
                run.append((at, total))
            elif run:
                if max(t for _, t in run) > peak:
                    found.append((direction, run[0][0], run[-1][0], len(run), round(max(t for _, t in run), 6)))
                run = []
    return found


def test_drift_equals_a_plain_loop(spark, sf001):
    readings = curated_readings(read_messages(spark, sf001))
    plain = defaultdict(list)
    for r in drift.standard_deviations(readings).collect():
        plain[r["sensor"], r["source"]].append((r["timestamp"], r["value"], r["z"]))
    for peak, chunk in ((8.0, 3_600_000), (2.0, 40_000_000)):
        expected = {(*key, *stretch) for key, rows in plain.items() for stretch in _drifts(rows, peak=peak)}
        found = {(*r[:6], round(r["peak"], 6)) for r in drift.sensor_drift(readings, min_peak=peak, chunk=chunk).collect()}
        assert found == expected and expected


def test_standard_deviations(spark):
    """Made-up readings in two hours of the day; a series that never varies is left out."""
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("t", None, k, v, day + dt.timedelta(hours=h), False) for k, (h, v) in enumerate([(1, 1.0), (1, 3.0), (2, 10.0), (2, 14.0)])]
    rows += [("t", "flat", 0, 5.0, day, False), ("t", "flat", 1, 5.0, day, False), ("t", None, 9, 99.0, day, True)]
    readings = spark.createDataFrame(rows, "sensor string, source string, timestamp long, value double, event_time timestamp, is_anomaly boolean")
    spread = ((1 + 1 + 4 + 4) / 4) ** 0.5
    assert sorted(r["z"] * spread for r in drift.standard_deviations(readings).collect()) == pytest.approx([-2, -1, 1, 2])


def test_middle_of_large_and_tied_groups(spark):
    rng = random.Random(3)
    groups = {"ties": [1.0] * 500 + [2.0] * 501, "even": [4.0, 1.0, 3.0, 2.0], "one": [7.0], "many": [rng.gauss(0, 1) for _ in range(30_001)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(7)
    found = {r["g"]: (r["n"], r["middle"]) for r in limits.middle_values(rows, "g", "v").collect()}
    assert found == {g: (len(v), sorted(v)[(len(v) - 1) // 2]) for g, v in groups.items()}


def test_forecast_beats_the_overall_median(spark, sf001):
    """The mean error of hourly forecasts stays below nine tenths of that of each series' median, also when later readings change."""
    found = history.forecast_readings(spark, sf001)
    assert found.where("forecast is null").count() == 0
    rows = [r for r in found.collect() if r["sensor"] == "temperature"]
    flat = {key: sum(1 for r in rows if r["source"] == key) for key in {r["source"] for r in rows}}
    assert set(flat.values()) == {24}
    messages = read_messages(spark, sf001)
    start = messages.agg(F.date_trunc("day", F.max("timestamp"))).first()[0]
    history_rows = curated_readings(messages.where(F.col("timestamp") < start)).where((F.col("event_time") < start) & (F.col("sensor") == "temperature"))
    medians = {r[0]: r[1] for r in history_rows.groupBy("source").agg(F.median("value")).collect()}
    came = [r for r in rows if r["readings"]]
    error = sum(r["readings"] * abs(r["forecast"] - r["actual"]) for r in came)
    assert error <= 0.9 * sum(r["readings"] * abs(medians[r["source"]] - r["actual"]) for r in came)


def test_repair_twice_changes_nothing(spark, odd):
    catalog = read_catalog(spark, odd)
    once = repair.repair_readings(lake.parse_readings(read_messages(spark, odd)), catalog)
    twice = repair.repair_readings(once.drop("repaired"), catalog)
    assert once.where("repaired").count() > 0 and twice.where("repaired").count() == 0
    assert_same_frames(twice.drop("repaired"), once.drop("repaired"))


def test_drift_decodes_payloads_once(spark, odd, capsys):
    """Deviations are read from stored readings, not from the payloads again."""
    from sensorlake.operators.drift import standard_deviations
    from sensorlake.operators.readings import curated_readings
    from sensorlake.sources.tables import read_messages

    standard_deviations(curated_readings(read_messages(spark, odd))).explain()
    assert "from_json" not in capsys.readouterr().out
