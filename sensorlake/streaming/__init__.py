"""Structured Streaming: the three-zone ingest and stateful stream operators."""
