"""Lake zones: round trips, partition pruning, reports, serving and maintenance."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from sensorlake.jobs import lake as jobs
from sensorlake.operators.duplicates import missing_from_curated
from sensorlake.operators.readings import CURATED_ZONE_SQL, curated_readings
from sensorlake.operators.windows import WINDOW_STATS_SQL
from sensorlake.plans import layout, maintenance
from sensorlake.plans.serving import sensor_stats_lookup
from sensorlake.session import new_run_dir
from sensorlake.sinks.zones import write_curated, write_raw
from sensorlake.sources import lake as zones
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_messages
from tests.oracle import assert_same, duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_documented_layout_keeps_empty_sensor_names(spark):
    target = layout.DocumentedLake(new_run_dir(spark, "test-documented"))
    rows = spark.createDataFrame([(b'{"sensor":"","value":1}',), (b'{"value":1}',), (b'{"sensor":"a","value":1}',)], "value binary")
    layout.write_documented(curated_readings(rows), target)
    assert {r["sensor_type"] for r in layout.read_documented_curated(spark, target).collect()} == {"", None, "a"}


def test_documented_layout(spark, odd):
    target = layout.DocumentedLake(new_run_dir(spark, "test-documented"))
    layout.write_documented(curated_readings(read_messages(spark, odd)), target)
    assert_same(layout.read_documented_curated(spark, target), duck(odd), layout.DOCUMENTED_CURATED_SQL)
    assert os.path.isdir(target.raw)
    assert any(d.startswith("domain=iot") for d in os.listdir(target.curated))
    assert any(d.startswith("use_case=sensor_averages") for d in os.listdir(target.consumption))


def test_reports(spark, odd):
    stats = jobs.analytics_reports(spark, odd)
    from sensorlake.operators.analytics import SENSOR_STATS_SQL

    assert_same(stats, duck(odd), SENSOR_STATS_SQL)


def test_csv_export_round_trip(spark, odd):
    assert_same(jobs.csv_export(spark, odd), duck(odd), WINDOW_STATS_SQL)


def test_raw_write_keeps_readings(spark, odd):
    target = new_run_dir(spark, "test-raw")
    readings = curated_readings(read_messages(spark, odd))
    write_raw(readings, target)
    assert zones.read_raw(spark, target).count() == readings.count()


def test_empty_sensor_name_and_zone_without_years(spark):
    """Made-up readings: an empty name stays apart from a missing one, and no event year means no match."""
    from sensorlake.operators.readings import curated_readings
    from sensorlake.session import new_run_dir

    messages = spark.createDataFrame([(b'{"sensor":"","value":1}',), (b'{"value":2}',), (b'{"sensor":"temperature","value":3}',)], "value binary")
    lake = Lake(new_run_dir(spark, "test-names"))
    write_curated(curated_readings(messages), lake.curated)
    zone = zones.read_curated(spark, lake.curated)
    assert {(r["sensor"], r["value"]) for r in zone.collect()} == {("", 1.0), (None, 2.0), ("temperature", 3.0)}
    assert zones.pruned_count(zone).first()["n"] == 0
    assert {r["scope"]: r["rows"] for r in zones.pruning_report(zone).collect()} == {"all": 3, "selected": 0}


def test_raw_archive_holds_every_payload(spark, odd):
    from sensorlake.jobs import lake as jobs

    found = jobs.raw_archive_verbatim(spark, odd).groupBy("partition", "offset", "payload").count()
    sent = spark.read.parquet(f"{odd}/sensor_messages.parquet").selectExpr("partition", "offset", "cast(value as string) payload")
    assert found.exceptAll(sent.groupBy("partition", "offset", "payload").count()).isEmpty()
    assert found.agg({"count": "sum"}).first()[0] == sent.count()


def test_missing_readings_are_counted_in_one_pass(spark, capsys):
    """Made-up readings: copies, nulls and a reading of the curated zone alone; the zones are not joined."""
    from sensorlake.operators.duplicates import missing_from_curated

    fields = "sensor string, value double, unit string, timestamp bigint, source string, anomaly boolean"
    a, b, c = ("a", 1.0, None, 1, None, True), (None, None, None, None, None, None), ("c", 3.0, "C", 3, "s", False)
    missing = missing_from_curated(spark.createDataFrame([a, a, a, b, b], fields), spark.createDataFrame([a, b, b, b, c], fields))
    assert [tuple(row) for row in missing.collect()] == [a, a]
    missing.explain()
    assert "Join" not in capsys.readouterr().out
