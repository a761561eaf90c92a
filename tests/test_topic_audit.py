"""Audits of the landed topic, fault context and reprocessing, against SQL and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from sensorlake.operators import topic_audit
from sensorlake.operators.faults import FAULT_CONTEXT_SQL
from sensorlake.schemas import MESSAGE_SCHEMA


def _messages(spark, rows):
    """Made-up topic records given as (partition, offset, minute, payload)."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, p and p.encode(), "t", part, offset, start + dt.timedelta(minutes=m), 0) for part, offset, m, p in rows], MESSAGE_SCHEMA)


def test_gaps_in_offsets(spark):
    """Gaps inside a chunk of three offsets, at its end, over whole chunks and at the start."""
    offsets = {0: [0, 1, 2, 3, 4, 4], 1: [0, 2, 3], 2: [0, 1, 3], 3: [0, 1, 2, 9], 4: [5], 5: [0, 1, 2, 4]}
    found = topic_audit.topic_completeness(_messages(spark, [(p, o, 0, None) for p, own in offsets.items() for o in own]), chunk=3)
    rows = {r["partition"]: (r["records"], r["landed_again"], r["missing"], r["first_missing"]) for r in found.collect()}
    assert rows == {0: (5, 1, 0, None), 1: (3, 0, 1, 1), 2: (3, 0, 1, 2), 3: (4, 0, 6, 3), 4: (1, 0, 5, 0), 5: (4, 0, 1, 3)}


def test_kinds_of_payload_fields(spark):
    payloads = ['{"a": 1, "\\u0062": "x", "c": null, "d": {"e": 1}, "f": [1], "g": true, "value": NaN}', '{"a": 2.5, "a": 3}', "[1]", "x", None, '{"a": 1} {"a": 1}']
    found = topic_audit.payload_fields(_messages(spark, [(0, k, k, p) for k, p in enumerate(payloads)])).collect()
    kinds = {(r["field"], r["json_type"], r["known"], r["messages"]) for r in found}
    assert kinds == {
        ("a", "number", False, 2), ("b", "string", False, 1), ("c", "null", False, 1), ("d", "object", False, 1),
        ("f", "array", False, 1), ("g", "boolean", False, 1), ("value", "number", True, 1),
    }


def test_silences_of_exactly_the_least_length(spark):
    one, two = '{"sensor": "a", "source": "s"}', '{"sensor": "b", "source": "s"}'
    rows = [(0, 0, 0, one), (0, 1, 119, one), (0, 2, 239, one), (0, 3, 358, one), (0, 4, 0, two), (0, 5, 400, "x")]
    found = topic_audit.silent_sensors(_messages(spark, rows)).collect()
    assert {(r["sensor"], r["silent_until"] is None, r["silent_seconds"]) for r in found} == {("a", False, 7_200), ("b", True, 24_000)}
