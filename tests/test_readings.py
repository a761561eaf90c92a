"""Decoding, plausibility, event time and anomaly flags."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import readings as jobs
from sensorlake.operators import readings as ops
from sensorlake.schemas import CATALOG_SCHEMA, MESSAGE_SCHEMA
from sensorlake.sources.tables import read_messages
from tests.oracle import assert_same, assert_same_frames, duck

UTC = dt.timezone.utc


def messages(spark, payloads):
    rows = [
        (None if p is None else p.encode("utf-8"), "sensor-events", 0, i, dt.datetime(2026, 3, 1, tzinfo=UTC), 0)
        for i, p in enumerate(payloads)
    ]
    df = spark.createDataFrame(
        rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    return df.withColumn("key", F.lit(None).cast("binary")).select(*[f.name for f in MESSAGE_SCHEMA.fields])


def reading(sensor, value, ts=1704067200999, **extra):
    body = {"sensor": sensor, "value": value, "unit": "C", "timestamp": ts, "source": "site-0", "anomaly": False}
    body.update(extra)
    return json.dumps(body)


@pytest.mark.parametrize(
    "sensor,value,kept,flag",
    [
        ("temperature", 35.0, True, False),
        ("temperature", 35.01, True, True),
        ("temperature", -99.99, True, False),
        ("temperature", 0.0, True, False),
        ("humidity", 90.0, True, False),
        ("humidity", 10.0, True, False),
        ("humidity", 90.01, True, True),
        ("humidity", 114.91, True, True),
        ("pressure", 990.0, True, False),
        ("pressure", 1030.0, True, False),
        ("pressure", 989.99, True, True),
        ("pressure", 1030.01, True, True),
        ("pressure", 1999.99, True, True),
        ("co2", 500.0, True, False),
        ("Temperature", 500.0, True, False),
        (" pressure", 500.0, True, False),
        (None, 500.0, True, False),
        ("temperature", -100.0, False, None),
        ("temperature", 2000.0, False, None),
        ("temperature", None, False, None),
    ],
)
def test_threshold_boundaries(spark, sensor, value, kept, flag):
    df = ops.enrich_readings(messages(spark, [reading(sensor, value)])).collect()
    assert (len(df) == 1) == kept
    if kept:
        assert df[0]["is_anomaly"] is flag


def test_nan_is_dropped(spark):
    payload = '{"sensor": "temperature", "value": NaN, "unit": "C", "timestamp": 1, "source": "s", "anomaly": false}'
    parsed = ops.parse_readings(messages(spark, [payload])).collect()[0]
    assert parsed["value"] != parsed["value"]
    assert ops.keep_plausible(ops.parse_readings(messages(spark, [payload]))).count() == 0


def test_event_time_truncates_milliseconds(spark):
    row = ops.enrich_readings(messages(spark, [reading("temperature", 36.5)])).collect()[0]
    assert row["event_time"].astimezone(UTC) == dt.datetime(2024, 1, 1, tzinfo=UTC)
    assert row["is_anomaly"] is True


@pytest.mark.parametrize(
    "ts,expected_seconds",
    [
        (1704067200999, 1704067200),
        (-1500, -1),
        (-62135596800000, -62135596800),
        (253402300799999, 253402300799),
        (253402300800000, None),
        (-62135596800001, None),
        (12345678901234567, None),
        (None, None),
    ],
)
def test_event_time_range(spark, ts, expected_seconds):
    """Milliseconds are dropped toward zero; outside the representable range the time is null."""
    df = ops.with_event_time(ops.parse_readings(messages(spark, [reading("humidity", 50.0, ts)])))
    assert df.select(F.unix_seconds("event_time")).first()[0] == expected_seconds


def test_bad_payloads(spark):
    payloads = [
        reading("temperature", 21.5, extra="ignored"),
        '{"sensor": "temperature", "value": 21, "unit": "C", "timestamp": 5, "source": "s", "anomaly": true}',
        '{"sensor": "temperature", "value": "1.5", "unit": "C", "timestamp": 5, "source": "s", "anomaly": true}',
        '{"sensor": "temperature", "value": "NaN", "unit": "C", "timestamp": 5}',
        '{"sensor": "temperature", "value": 1.5, "timestamp": "2026-03-01T00:00:00Z"}',
        '{"sensor": "temperature", "value": 1.5, "timestamp": 1772368666363.5}',
        '{"sensor": 7, "value": 1.5}',
        '{"sensor": "temperature", "Value": 1.5}',
        '{"sensor": "temperature", "value": 1.',
        "sensor=temperature value=1.5",
        '[{"sensor": "temperature", "value": 1.5}]',
        "",
        None,
    ]
    rows = ops.parse_readings(messages(spark, payloads)).orderBy("offset").collect()
    assert rows[0]["value"] == 21.5 and rows[0]["unit"] == "C"
    assert rows[1]["value"] == 21.0
    assert rows[2]["value"] is None and rows[2]["anomaly"] is True
    assert rows[3]["value"] is None
    assert rows[4]["timestamp"] is None and rows[4]["value"] == 1.5
    assert rows[5]["timestamp"] is None and rows[5]["value"] == 1.5
    assert rows[6]["sensor"] == "7"
    assert rows[7]["value"] is None and rows[7]["sensor"] == "temperature"
    for r in rows[8:]:
        assert all(r[c] is None for c in ("sensor", "value", "unit", "timestamp", "source", "anomaly"))


def test_drop_reasons(spark):
    payloads = [
        reading("temperature", 21.5),
        reading("temperature", None),
        reading("temperature", 2000.0),
        '{"sensor": "temperature", "value": NaN}',
        "not json",
        '["a"]',
        "",
        None,
    ]
    got = {r["reason"]: r["n"] for r in ops.dropped_messages(messages(spark, payloads)).collect()}
    assert got == {"value_missing": 1, "out_of_range": 2, "not_object": 4}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.parse_readings, ops.PARSE_READINGS_SQL),
        (jobs.keep_plausible, ops.KEEP_PLAUSIBLE_SQL),
        (jobs.with_event_time, ops.WITH_EVENT_TIME_SQL),
        (jobs.flag_anomalies, ops.FLAG_ANOMALIES_SQL),
        (jobs.enrich_readings, ops.ENRICH_READINGS_SQL),
        (jobs.catalog_rules, ops.CATALOG_RULES_SQL),
        (jobs.dropped_messages, ops.DROPPED_MESSAGES_SQL),
    ],
)
def test_against_sql(spark, data_dir, dataset, job, sql):
    tables = f"{data_dir}/{dataset}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_catalog_rules_match_defaults_for_core_sensors(spark, sf001):
    core = ("temperature", "humidity", "pressure")
    by_catalog = jobs.catalog_rules(spark, sf001).where(F.col("sensor").isin(*core))
    by_defaults = jobs.enrich_readings(spark, sf001).where(F.col("sensor").isin(*core))
    assert_same_frames(by_catalog, by_defaults)


def test_co2_from_catalog(spark):
    catalog = spark.createDataFrame(
        [("co2", "ppm", 0.0, 10000.0, None, 1000.0, "carbon dioxide")], CATALOG_SCHEMA
    )
    parsed = ops.parse_readings(messages(spark, [reading("co2", 1200.0), reading("co2", -5.0), reading("co2", 900.0)]))
    rows = sorted(ops.apply_catalog_rules(parsed, catalog).collect(), key=lambda r: r["value"])
    assert [(r["value"], r["is_anomaly"]) for r in rows] == [(900.0, False), (1200.0, True)]


def test_encode_decode_round_trip(spark, odd):
    from sensorlake.sinks.topic import encode_messages

    kept = ops.keep_plausible(ops.parse_readings(read_messages(spark, odd), carry=()))
    encoded = encode_messages(kept)
    decoded = ops.parse_readings(encoded, carry=())
    assert_same_frames(decoded, kept)
    keys = encoded.select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"))
    for row in keys.limit(200).collect():
        body = json.loads(row["v"])
        assert set(body) <= {"sensor", "value", "unit", "timestamp", "source", "anomaly"}
        assert body.get("sensor") == row["k"]


def test_only_one_object_and_text_in_text_fields(spark):
    """Made-up payloads: text after the object, two objects, and other types where text belongs."""
    from sensorlake.operators.readings import parse_readings

    payloads = [
        '{"sensor":"a","value":1} xyz', '{"sensor":"a","value":1}{"sensor":"b","value":2}', '{"sensor":"a","value":1},{"sensor":"b"}',
        '{"sensor":true,"value":1,"unit":{"x":1},"source":[1]}', '{"sensor":7,"value":1,"unit":7,"source":"true"}',
        '{"sensor":"}{","value":1,"more":[{"a":1},{"b":2}]} \n', '{"sensor":"a","value":1}}', '{"sensor":"a","value":1} xyz}',
        '{"sensor":"a","value":1}],[{"a":1}', '{"sensor":"a","value":1},', '{"source":"3rd floor","x":{"source":5}}', '{"source":"5","x":{"source":5}}',
        '{"value":"NaN","unit":"NaN","source":5.5}', "null",
    ]
    rows = parse_readings(spark.createDataFrame([(p.encode(),) for p in payloads], "value binary"), carry=()).collect()
    assert [(r["sensor"], r["value"], r["unit"], r["source"]) for r in rows] == [
        (None, None, None, None), (None, None, None, None), (None, None, None, None),
        (None, 1.0, None, None), ("7", 1.0, None, "true"), ("}{", 1.0, None, None),
        *[(None, None, None, None)] * 4, (None, None, None, "3rd floor"), (None, None, None, "5"), (None, None, "NaN", None), (None, None, None, None),
    ]


def test_rules_bring_their_own_range(spark):
    """A made-up rule for co2 allows values that the default range drops."""
    from sensorlake.config import SensorRule
    from sensorlake.operators.readings import enrich_readings

    messages = spark.createDataFrame([(b'{"sensor":"co2","value":5000}',), (b'{"sensor":"x","value":5000}',)], "value binary")
    kept = enrich_readings(messages, rules=[SensorRule("co2", "ppm", 0.0, 10000.0, alert_above=1000.0)], carry=()).collect()
    assert [(r["sensor"], r["is_anomaly"]) for r in kept] == [("co2", True)]
