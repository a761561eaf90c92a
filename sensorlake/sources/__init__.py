"""Readers: the landed tables, the topic (Kafka or landed files) and the lake zones."""
