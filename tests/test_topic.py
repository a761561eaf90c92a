"""Kafka source and sink options (no broker is reachable in tests, so the options are checked)."""

from __future__ import annotations

from sensorlake.sinks.topic import kafka_producer_options


def test_producer_options_are_durable_and_ordered():
    options = kafka_producer_options("b1:9092")
    assert options["topic"] == "sensor-events"
    assert options["kafka.acks"] == "all"
    assert options["kafka.retries"] == "5"
    assert options["kafka.max.in.flight.requests.per.connection"] == "1"
    assert options["kafka.linger.ms"] == "5"
    assert options["kafka.batch.size"] == "16384"
