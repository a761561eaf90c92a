"""Allow and block rules for URLs, matched by a sweep over sorted hosts.

A rule is a host and the start of a path, such as ``example.org/news/``; it holds
for the host and all its subdomains. With their labels reversed, the hosts below
a rule form one interval of sorted keys. A sweep over sorted URLs and rules keeps
the rules that are open at a key on a stack: each lies within the one below it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SPLIT_SAMPLE = 20_000

_LAST = "\U0010ffff"


def with_host_and_path(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """``urls`` with ``host``, A-Z lower-cased, and ``path``; both are empty for null or without ``://``."""
    at = F.instr(F.col(url_column), "://")
    rest = F.when(at > 0, F.substr(F.col(url_column), at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(host, upper, upper.lower()), "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _reversed(host: Column) -> Column:
    """The labels of a host from last to first, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


class _Sweep:
    """The open rules at one place in the sorted rows; each lies within the one before it."""

    def __init__(self) -> None:
        self.part: int | None = None
        self.open: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move(self, part: int, key: str) -> None:
        if part != self.part:
            self.part, self.open = part, []
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, {}))
        self.open[-1][1].setdefault(path, (rule, verdict))

    def longest(self, path: str) -> tuple[str | None, str | None]:
        """The longest open rule whose path starts ``path``, and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        for _, paths in reversed(self.open):
            for length in {len(p) for p in paths}:
                found = paths.get(path[:length]) if length <= len(path) else None
                if found and (best[0] is None or len(found[0]) > len(best[0])):
                    best = found
        return best


def filter_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules(rule, verdict)`` may be of any number. The longest rule that fits wins,
    the one of the longer host if two are equally long, and the first verdict in
    the alphabet if a rule is given twice. A URL that none fits gets ``default``
    and a null rule. A rule without a slash fits any path; null rules are left
    out. Every row of ``urls`` stays; its columns of those names are replaced.

    Keys are cut into parts at a sample of at most ``SPLIT_SAMPLE`` of them, which
    decides only how even the parts are. A row's hash is part of the order, so the
    URLs of one busy host can fill many parts; a rule goes to each part it meets.
    """
    urls = urls.drop("host", "path", "rule", "verdict")
    names = urls.columns
    found = with_host_and_path(urls, url_column).select(F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    found = found.withColumns({"key": _reversed(F.col("host")), "spread": F.xxhash64(F.to_json("row"))})
    rule_host = F.lower(F.substring_index("rule", "/", 1))
    ruled = rules.where("rule is not null").select(
        F.lit(None).cast(found.schema["row"].dataType).alias("row"), rule_host.alias("host"), F.substr(F.col("rule"), F.length(rule_host) + 1).alias("path"), "rule", "verdict",
        _reversed(rule_host).alias("key"), F.lit(None).cast("long").alias("spread"),
    )

    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = found.select("key", "spread").where(F.pmod("spread", F.lit(urls.count() // SPLIT_SAMPLE + 1)) == 0)  # so that no task sends a whole sample
    sample = sorted(tuple(r) for r in drawn.orderBy("spread", "key").limit(SPLIT_SAMPLE).collect())
    cuts = [sample[k * len(sample) // parts] for k in range(1, parts)] if sample else []

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, place = [], []
            for k, (key, spread) in enumerate(zip(batch["key"].to_pylist(), batch["spread"].to_pylist(), strict=True)):
                first = bisect_left(cuts, (key,)) if spread is None else bisect_right(cuts, (key, spread))
                last = bisect_right(cuts, (key + _LAST,)) if spread is None else first
                rows += [k] * (last - first + 1)
                place += range(first, last + 1)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(place, pa.int64())], [*taken.schema.names, "part"])

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = _Sweep()
        for batch in batches:
            best = []
            for part, key, path, rule, verdict in zip(*(batch[n].to_pylist() for n in ("part", "key", "path", "rule", "verdict")), strict=True):
                sweep.move(part, key)
                if rule is None:
                    best.append(sweep.longest(path))
                else:
                    sweep.add(key, path, rule, verdict)
            own = batch.filter(pc.is_null(batch["rule"]))
            values = [pa.array([b[0] for b in best], pa.string()), pa.array([b[1] or default for b in best], pa.string())]
            yield pa.RecordBatch.from_arrays([own["row"], own["host"], own["path"], *values], ["row", "host", "path", "rule", "verdict"])

    events = found.unionByName(ruled)
    schema = events.schema
    events = events.mapInArrow(placed, StructType([*schema.fields, StructField("part", LongType())]))
    events = events.repartition(parts, "part").sortWithinPartitions("part", "key", F.col("rule").isNull(), "rule", "verdict")
    texts = [StructField(n, StringType()) for n in ("host", "path", "rule", "verdict")]
    return events.mapInArrow(swept, StructType([schema["row"], *texts])).select("row.*", "host", "path", "rule", "verdict")
