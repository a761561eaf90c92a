"""Shards of nearly equal size, cut like a k-d tree over the metadata of documents.

The table is halved again and again: each part at the weighted median of the
column that is widest in it, until there are as many shards as asked for. Rows of
one shard so resemble each other in size, source and language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import written

DIGIT_BITS = 10
CHUNK_ROWS = 100_000

#: A rank is the column's place in its range, then as many bits of hash, so that a value which many rows share can be cut.
HASH_BITS = 20


def _widest(rows: DataFrame, columns: list[str]) -> dict[int, tuple[str, float, float]]:
    """For each part its widest column, relative to the column's range in the whole table, and the range there."""
    ends = [f(c).alias(f"{n}_{c}") for c in columns for n, f in (("low", F.min), ("high", F.max))]
    parts = {r["part"]: r for r in rows.groupBy("part").agg(*ends).collect()}
    if not parts:
        return {}
    whole = {c: max(r[f"high_{c}"] for r in parts.values()) - min(r[f"low_{c}"] for r in parts.values()) or 1.0 for c in columns}
    best = {p: max(columns, key=lambda c: (r[f"high_{c}"] - r[f"low_{c}"]) / whole[c]) for p, r in parts.items()}
    return {p: (c, parts[p][f"low_{c}"], parts[p][f"high_{c}"]) for p, c in best.items()}


def _cuts(ranked: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """The rank below which a part holds its share of bytes, found digit by digit from sums over all rows."""
    found = dict.fromkeys(shares, 0)
    left = None
    for shift in range(2 * HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        above = F.shiftright("rank", shift + DIGIT_BITS)
        known = F.create_map(*(F.lit(x) for p, r in found.items() for x in (p, r)))
        digit = F.shiftright("rank", shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        sums = ranked.where(above == known[F.col("part")]).groupBy("part", digit.alias("digit")).agg(F.sum("size").alias("size")).collect()
        sizes: dict[int, dict[int, int]] = {p: {} for p in found}
        for part, at, size in sums:
            sizes[part][at] = size
        if left is None:
            left = {p: sum(sizes[p].values()) * share for p, share in shares.items()}
        for part, own in sizes.items():
            at = 0
            for at in sorted(own):
                if left[part] < own[at]:
                    at += shift == 0 and 2 * left[part] > own[at]  # the row at the cut goes where it does less harm
                    break
                left[part] -= own[at]
            else:
                at += 1
            found[part] = (found[part] << DIGIT_BITS) + at
    return found


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows(shard, hash, ...)`` with ``slot``, which counts those of a shard from 0 without gaps.

    A shard is numbered in chunks by hash, each of which starts where the one
    before it ends, so no task sorts a whole shard.
    """
    chunks = max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // CHUNK_ROWS + 1)
    rows = rows.withColumn("chunk", F.pmod("hash", F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").count().select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("hash"))
    return rows.join(starts, ["shard", "chunk"]).withColumn("slot", F.col("start") + own - 1)


def kd_shards(docs: DataFrame, dimensions: list[str], size: str, shards: int = 8, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with ``shard``, 0 to ``shards - 1``, and ``slot``, which counts the rows of a shard from 0.

    ``dimensions`` are numeric SQL expressions over the columns, ``size`` is one for
    the bytes of a row. With ``target_bytes`` there are as many shards as it takes for
    each to have about that size at most. The sizes of shards differ by about one row. A null
    dimension counts as 0, a null size as nothing. Where many rows share a value, a
    hash of the row parts them; only rows equal in all columns stay together.
    Columns named ``shard`` or ``slot`` are replaced; an empty table gives no rows.

    The rows are written once for each level of the tree, so pass ids and numbers
    rather than texts. Only sums for 1,024 digits of a part at a time reach the driver.
    """
    docs = docs.drop("shard", "slot")
    columns = [f"dimension_{k}" for k in range(len(dimensions))]
    numbers = [F.coalesce(F.expr(e).cast("double"), F.lit(0.0)).alias(c) for c, e in zip(columns, dimensions, strict=True)]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *numbers, F.coalesce(F.expr(size), F.lit(0)).cast("long").alias("size"))
    rows = written(rows.withColumns({"hash": F.xxhash64("row"), "part": F.lit(0)}), "rows")
    if target_bytes:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    parts = {0: shards}
    while max(parts.values()) > 1 and (wide := {p: w for p, w in _widest(rows, columns).items() if parts[p] > 1}):
        rank = F.lit(None).cast("long")
        for part, (column, low, high) in wide.items():
            place = F.floor((F.col(column) - low) / ((high - low) or 1.0) * (2**HASH_BITS - 1)).cast("long")
            rank = F.when(F.col("part") == part, F.shiftleft(place, HASH_BITS).bitwiseOR(F.col("hash").bitwiseAND(2**HASH_BITS - 1))).otherwise(rank)
        cuts = _cuts(rows.withColumn("rank", rank), {p: parts[p] // 2 / parts[p] for p in wide})
        moved = F.lit(0)
        for part, cut in cuts.items():
            moved = F.when((F.col("part") == part) & (rank >= cut), parts[part] // 2).otherwise(moved)
        rows = written(rows.withColumn("part", F.col("part") + moved), "rows")
        parts = {q: n for p, count in parts.items() for q, n in ((p, max(1, count // 2)), (p + count // 2, count - count // 2))}
    return _numbered(rows.withColumnRenamed("part", "shard")).select("row.*", "shard", "slot")
