"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from sensorlake.__main__ import main


def test_run_job_to_parquet(spark, sf001, tmp_path):
    target = str(tmp_path / "hours")
    main(["top_anomaly_hours", sf001, "--out", target])
    assert spark.read.parquet(target).count() == 5
