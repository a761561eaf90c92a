"""Session helpers: the shared work folder and per-run output locations.

Jobs that write lake zones put them under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster must be shared storage that every
executor can reach (HDFS, S3, ABFS, ...). Only a local session without that
setting, as in a test, gets a local folder from :func:`work_root`.
"""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When ``spark.checkpoint.dir`` is unset, a local session gets a new local
    folder; any other session raises, because a folder on one machine is not
    visible to the executors of a cluster.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    root = tempfile.mkdtemp(prefix="sensorlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark)}/sensorlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new table in the session's shared folder and read back.

    It cuts the lineage: a lost executor never makes Spark repeat what went
    before, and each later use reads the table instead of computing it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
