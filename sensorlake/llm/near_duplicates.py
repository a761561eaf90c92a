"""Near-duplicate documents: similarity sketches, banding, exact confirmation, components.

A document is its set of distinct word shingles. Two documents are linked when
their sets have a Jaccard similarity of at least the threshold.

1. Every document gets a sketch: in round after round, each shingle is hashed to
   one bin and the least value of a bin stays, until all bins are full. A round
   costs one pass over the set and few rounds are needed, so a sketch of hundreds
   of coordinates costs hardly more than one of a few.
2. Documents that agree on all coordinates of a band fall into one bucket.
   Buckets that share documents form a group; linked documents share a group
   (a pair just at 0.85 is missed with a chance of 3 in a million).
3. Within each group, sets are compared exactly. A group beyond ``BLOCK_SHINGLES``
   is cut into blocks, and each two blocks meet in a task of their own.

Equal sets are compared once, however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.memory import give_back_memory
from sensorlake.llm.tables import written
from sensorlake.llm.words import distinct, mix, shingle_hashes, small_batches, text_blocks, word_hashes, words_by_text

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
BANDS = 48
BAND_ROWS = 9
BLOCK_SHINGLES = 500_000

_EMPTY = np.uint64(2**64 - 1)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_LOW = np.uint64(2**32 - 1)


@lru_cache(maxsize=4)
def _factors(rounds: int) -> np.ndarray:
    return mix(np.arange(1, rounds + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def _hashed(items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A new hash of each (already well mixed) item for each factor."""
    product = items * factors
    return product ^ (product >> _HALF)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a non-empty set of 64-bit hashes.

    Two sets agree on a coordinate with a chance equal to their similarity.
    Rounds up to ``size`` deal items to bins by hash; should bins still be empty
    then, each of them takes the least of all items in a round of its own.
    """
    result = np.full(size, _EMPTY)
    factors = _factors(2 * size)
    at_once = -(-3 * size // len(items))
    for first in range(0, size, at_once):
        last = min(size, first + at_once)
        hashed = _hashed(items, factors[first:last])
        bins = ((hashed >> _HALF) * np.uint64(size)) >> _HALF
        values = (hashed & _LOW) | (np.arange(first, last, dtype=np.uint64)[:, None] << _HALF)
        np.minimum.at(result, bins.ravel().view(np.int64), values.ravel())
        if result.max() != _EMPTY:
            return result
    for own in np.flatnonzero(result == _EMPTY):
        result[own] = (_hashed(items, factors[size + own]) & _LOW).min() | np.uint64((size + own) << 32)
    return result


def band_keys(items: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key for each band of the set's sketch."""
    parts = sketch(items, bands * rows).reshape(bands, rows)
    return mix((mix(parts) * _factors(rows).T).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * _ODD)


def set_id(items: np.ndarray) -> int:
    """A 64-bit identifier of a set of hashes."""
    return int(mix(np.array([mix(items ^ _ODD).sum(dtype=np.uint64) + np.uint64(len(items))])).view(np.int64)[0])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_blocks(texts):
        hashes, starts = word_hashes(data, offsets)
        bounds = words_by_text(starts, offsets)
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield distinct(shingle_hashes(hashes[a:b], size))


def linked(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets whose similarity reaches ``threshold`` percent, through others or not.

    Sets are visited from neighbour to neighbour; a set that is reached is not
    compared again, so close copies cost about one comparison each.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(ids.max()) + 1, np.int64)
    left = np.arange(len(sets))
    flat, links, queue = ids, [], []
    while len(left) > 1 or queue:
        if queue:
            at = queue.pop()
        else:
            at = int(left[0])
            flat, left = flat[sizes[at] :], left[1:]
        if not len(left):
            break
        marked[own[at]] = 1
        common = np.add.reduceat(marked[flat], np.concatenate(([0], np.cumsum(sizes[left])[:-1])))
        marked[own[at]] = 0
        near = 100 * common >= threshold * (sizes[left] + sizes[at] - common)
        if near.any():
            found = left[near].tolist()
            links += [(at, x) for x in found]
            queue += found
            flat, left = flat[~np.repeat(near, sizes[left])], left[~near]
    return links


def _fingerprints(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = [(len(s), set_id(s), band_keys(s, bands, rows).view(np.int64)) if len(s) else (0, None, None) for s in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], *(pa.array([s[k] for s in sets], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64()))))],
                ["id", "text_key", "n_shingles", "set_id", "bands"],
            )
        give_back_memory()

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, text_key bigint, n_shingles bigint, set_id bigint, bands array<bigint>")


def _confirmed(members: DataFrame, words: int, threshold: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        sets = {set_id(s): s for chunk in table["text"].chunks for s in shingle_sets(chunk, words) if len(s)}
        ids = list(sets)
        links = linked(list(sets.values()), threshold) if len(ids) > 1 else []
        return pa.table({"u": pa.array([ids[i] for i, _ in links], pa.int64()), "v": pa.array([ids[j] for _, j in links], pa.int64())})

    return members.groupBy("root", "part_a", "part_b").applyInArrow(run, "u bigint, v bigint")


def _judged(docs: DataFrame, id_column: str, text_column: str, words: int, threshold: int, bands: int, band_rows: int, block_shingles: int) -> DataFrame:
    """``[id, text_key, n_shingles, keeper]`` for each document; ``keeper(no_id, id, text_key)`` is the first of its component."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("text_key", F.xxhash64("text"))
    prints = written(_fingerprints(docs, words, bands, band_rows), "fingerprints")
    keeper = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    sets = written(
        prints.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct("id", "text_key", "bands")).alias("first"), F.min(keeper).alias("keeper"), F.max("n_shingles").alias("size")
        ),
        "sets",
    )

    buckets = sets.select("set_id", F.explode("first.bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("set_id").alias("u"), F.max("set_id").alias("last")).where("u != last")
    groups = connected_components(buckets.join(shared, "bucket").select("u", F.col("set_id").alias("v")))

    members = groups.join(sets.select(F.col("set_id").alias("node"), "first.id", "first.text_key", "size"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    members = (
        members.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .select("root", "id", "text_key", "block", other.alias("other"))
        .select("root", "id", "text_key", F.least("block", "other").alias("part_a"), F.greatest("block", "other").alias("part_b"))
    )
    texts = docs.alias("d").join(members.alias("m"), F.col("d.id").eqNullSafe(F.col("m.id")) & (F.col("d.text_key") == F.col("m.text_key")))
    links = _confirmed(texts.select("root", "part_a", "part_b", "text"), words, threshold)

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    classes = sets.select("set_id", "keeper").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = classes.groupBy("root").agg(F.min("keeper").alias("keeper"))
    classes = classes.drop("keeper").join(first, "root").select("set_id", "keeper")
    return prints.join(classes, "set_id", "left").select("id", "text_key", "n_shingles", F.coalesce("keeper", keeper).alias("keeper"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    threshold: int = THRESHOLD_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the least id it is linked to.

    Links pass on: documents joined by a chain of links share a component. A
    text of fewer words than a shingle is one shingle. A null, empty or blank
    text has no shingles and is linked with nothing. Repeated rows stay; equal
    ids with different texts are judged text by text. A null id is never the
    least one. An empty table gives no rows; other columns are ignored.
    """
    found = _judged(docs, id_column, text_column, words, threshold, bands, band_rows, block_shingles)
    return found.select(F.col("id").alias(id_column), "n_shingles", F.col("keeper.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD_PERCENT, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` that stay: one document of each component, exact repeats once.

    The one with the least id stays, a null id counting as the largest. Documents
    of equal id are told apart by their text. Other columns may have any name.
    """
    found = _judged(docs, "doc_id", "text", SHINGLE_WORDS, threshold, bands, band_rows, BLOCK_SHINGLES)
    gone = found.where(~(F.col("id").eqNullSafe(F.col("keeper.id")) & (F.col("text_key") == F.col("keeper.text_key")))).select("id", F.col("text_key")).distinct().alias("gone")
    same = F.col("docs.doc_id").eqNullSafe(F.col("gone.id")) & (F.xxhash64("docs.text") == F.col("gone.text_key"))
    return docs.alias("docs").join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])
