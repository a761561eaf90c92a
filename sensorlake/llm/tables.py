"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import new_run_dir, table_path, written

__all__ = ["free_name", "read_table", "spread_over", "written", "written_in_blocks"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _partitions(spark: SparkSession, groups: int) -> int:
    """One partition for each group, up to the most buckets that Spark allows; beyond that, groups share them."""
    return min(groups, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def spread_over(df: DataFrame, column: str, groups: int) -> DataFrame:
    """``df`` dealt by ``column``, which has ``groups`` values, so that a task gets few of them however large the table is."""
    return df.repartition(_partitions(df.sparkSession, groups), column)


def written_in_blocks(df: DataFrame, name: str, blocks: int) -> DataFrame:
    """``df`` with its column ``block`` written as a table bucketed by it, and read back.

    Grouping or joining the result by ``block`` then moves none of its rows again.
    There may be more blocks than Spark allows buckets; a bucket then holds several.
    The table is entered in the catalog only to be read; its files stay in the
    shared folder like those of :func:`written`.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    table = path.rpartition("/")[2].replace("-", "_")
    buckets = _partitions(spark, blocks)
    df.repartition(buckets, "block").write.bucketBy(buckets, "block").option("path", path).format("parquet").saveAsTable(table)
    found = spark.table(table)
    found.schema  # resolved while the table is known
    spark.sql(f"DROP TABLE {table}")
    return found
