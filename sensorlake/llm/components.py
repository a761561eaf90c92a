"""Connected components of a graph whose edges are rows, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import written


def _least(edges: DataFrame) -> DataFrame:
    """Rows (u, v, m): each edge with the least node m among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _mark(edges: DataFrame) -> tuple:
    """Count and checksum of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(u, v)``; ``root`` is the least node of its component.

    Each round hangs a node's larger neighbours, then its smaller ones, below the
    least node it knows, until every component is one star. The minimum is
    combined before the shuffle, so a node with very many neighbours is no
    bottleneck. Edges with a null end are ignored. An empty graph has no rows.
    """
    edges = written(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before, now = None, _mark(edges)
    while now != before:
        large = _least(_both_ways(edges)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _least(large.distinct())
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = written(small.where("u != v").distinct(), "edges")
        before, now = now, _mark(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
