"""sensorlake: sensor telemetry ingest and analytics on Apache Spark.

Readings arrive as JSON messages on a topic. The library decodes them, drops
implausible values, flags anomalies with per-sensor rules, keeps a three-zone
data lake (raw, curated, consumption) with batch jobs or Structured Streaming,
and answers analytics and lookup questions over it. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"
