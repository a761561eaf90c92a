"""Exact passages that repeat across documents, found by suffix sorting, and their removal.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document of smaller id. Strings are judged on the texts as given, so what goes
from one document never depends on what went from another.

1. Every window of ``LENGTH`` bytes has an anchor: the least hash among its
   stretches of ``ANCHOR`` bytes. Neighbouring windows mostly share one. An
   anchor that occurs in one document only rules out all of its windows.
2. Windows of other anchors travel as pieces of text to the shard of their
   anchor, which so receives every copy of each of them. Equal pieces of a block
   of documents travel once, so a passage that very many documents hold is no
   more work for a shard than there are blocks. Where the different pieces of one
   anchor are too many for a shard, each of their windows travels alone, to a
   shard drawn from its own hash.
3. Equal windows always meet in one shard, so only the stretches of its pieces
   whose windows have a hash that occurs again need sorting. The shard sorts their
   suffixes; those with a common prefix of ``LENGTH`` bytes are neighbours then.
   The least document id of each such run goes back to the blocks, where it
   decides what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sensorlake.llm.memory import sparing
from sensorlake.llm.suffix_sorting import equal_prefixes, suffix_array
from sensorlake.llm.tables import spread_over, written_in_blocks
from sensorlake.llm.words import mix, powers, text_bytes

LENGTH = 50
ANCHOR = 20
BLOCK_BYTES = 8 << 20

_STEP = 1 << 20
_LAST = np.iinfo(np.int64).max
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with one anchor: (anchor, start of the first window, windows, hash of the run's bytes).

    No window crosses an offset, where a text ends.
    """
    anchor = min(ANCHOR, length)
    up, down = powers(_STEP + length)
    for low in range(0, len(data) - length + 1, _STEP):
        part = data[low : low + _STEP + length - 1]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * up[: len(part)])))
        least = mix((total[anchor:] - total[:-anchor]) * down[: len(part) - anchor + 1])
        width, reach = length - anchor + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        n = len(least)
        edges = offsets[(offsets > low) & (offsets < low + n + length)] - low
        crossing = np.bincount(np.clip(edges - length + 1, 0, n), minlength=n + 1) - np.bincount(np.minimum(edges, n), minlength=n + 1)
        inside = np.cumsum(crossing[:n]) == 0
        other = least[1:] != least[:-1]
        starts = np.flatnonzero(inside & np.append(True, ~inside[:-1] | other))
        ends = np.flatnonzero(inside & np.append(~inside[1:] | other, True)) + 1
        stop = ends + length - 1
        yield least[starts], starts + low, ends - starts, mix((total[stop] - total[starts]) * down[starts] + stop.astype(np.uint64) - starts.astype(np.uint64))


def _place(anchors: np.ndarray, shards: int) -> np.ndarray:
    """A shard in the upper half of the number, 32 bits of hash in the lower one."""
    mixed = mix(anchors)
    return (((mixed >> np.uint64(32)) * np.uint64(shards)) & np.uint64(0xFFFFFFFF00000000)) | (mixed & np.uint64(0xFFFFFFFF))


def _among(places: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which places occur in ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, places), len(known) - 1)] == places if len(known) else np.zeros(len(places), bool)


def _sent_runs(data: np.ndarray, offsets: np.ndarray, length: int, shards: int, split: np.ndarray, whole: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs as shards receive them: (place, start of the first window, windows, hash of the run's bytes).

    Under the places ``split`` every window is a run with a place of its own. The
    other runs are all there, or those under the places ``whole``.
    """
    up, _ = powers(_STEP + length)
    for anchors, starts, windows, keys in _anchored_runs(data, offsets, length):
        places = _place(anchors, shards)
        alone = _among(places, split)
        chosen = ~alone if whole is None else _among(places, whole)
        yield places[chosen], starts[chosen], windows[chosen], keys[chosen]
        if alone.any():
            n = windows[alone]
            starts = np.repeat(starts[alone] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            total = np.zeros(len(starts), np.uint64)
            for k in range(length):
                total += _VALUES[data[starts + k]] * up[k]
            keys = mix(total)
            yield _place(keys, shards), starts, np.ones(len(starts), np.int64), keys


def _block(table: pa.Table, text: str, order: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(table[text].combine_chunks() if table.num_rows else pa.array([], pa.string()))
    return data[offsets[0] : offsets[-1]], offsets - offsets[0], table[order].fill_null(_LAST).to_numpy()


def _by_shard(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of sorted places that lie in one shard."""
    shard = (places >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(shard)) if len(cuts) else [], strict=True):
        yield int(shard[a]), slice(int(a), int(b))


@sparing
def _submitted(table: pa.Table, text: str, order: str, length: int, shards: int) -> pa.Table:
    """The anchors of a block for each shard, whether they already occur in two of its documents, and the size of their different pieces.

    A size is given as the power of two above it.
    """
    data, offsets, ids = _block(table, text, order)
    found = [(_place(a, shards), ids[np.searchsorted(offsets, s, "right") - 1], n + length - 1, k) for a, s, n, k in _anchored_runs(data, offsets, length)]
    rows = []
    if found:
        places, owners, sizes, keys = (np.concatenate(x) for x in zip(*found, strict=True))
        by = np.lexsort((keys, places))
        places, owners, keys = places[by], owners[by], keys[by]
        first = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else np.zeros(0, np.int64)
        if len(first):
            several = np.minimum.reduceat(owners, first) < np.maximum.reduceat(owners, first)
            new = np.append(True, (places[1:] != places[:-1]) | (keys[1:] != keys[:-1]))
            powers_of_two = np.frexp(np.add.reduceat(sizes[by] * new, first))[1].astype(np.uint8)
            places = places[first]
            rows = [(shard, places[at].astype(np.uint32).tobytes(), np.packbits(several[at]).tobytes(), powers_of_two[at].tobytes()) for shard, at in _by_shard(places)]
    block = table["block"][0].as_py()
    names = ("anchors", "several", "sizes")
    return pa.table({"shard": pa.array([r[0] for r in rows], pa.int64()), "block": pa.array([block] * len(rows), pa.int64())} | {n: pa.array([r[k] for r in rows], pa.binary()) for k, n in enumerate(names, 1)})


@sparing
def _repeated(table: pa.Table, most: int) -> pa.Table:
    """Of the anchors each block sent to a shard, those that occur in more than one document.

    Those whose pieces may have more than ``most`` bytes in all are in ``split``, not in ``anchors``.
    """
    sent = [np.frombuffer(x, np.uint32) for x in table["anchors"].to_pylist()]
    several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(s)) for x, s in zip(table["several"].to_pylist(), sent, strict=True)])
    pieces = np.exp2(np.concatenate([np.frombuffer(x, np.uint8) for x in table["sizes"].to_pylist()]).astype(np.float64))
    every = np.concatenate(sent)
    by = np.argsort(every, kind="stable")
    first = np.flatnonzero(np.append(True, every[by][1:] != every[by][:-1]))
    sizes = np.diff(np.append(first, len(every)))
    repeats, large = np.empty(len(every), bool), np.empty(len(every), bool)
    repeats[by] = np.repeat((sizes > 1) | (np.maximum.reduceat(several[by], first) > 0), sizes)
    large[by] = np.repeat(np.add.reduceat(pieces[by], first) > most, sizes)
    cuts = np.cumsum([len(s) for s in sent])[:-1]
    kept, split = (pa.array([s[r].tobytes() for s, r in zip(sent, np.split(chosen, cuts), strict=True)], pa.binary()) for chosen in (repeats & ~large, repeats & large))
    return pa.table({"shard": table["shard"], "block": table["block"], "anchors": kept, "split": split})


@sparing
def _pieces(texts: pa.Table, repeated: pa.Table, text: str, order: str, length: int, shards: int) -> pa.Table:
    """The different pieces of a block under repeated anchors, each with the least id that holds it, by shard.

    The first row names the places whose windows travel alone.
    """
    data, offsets, ids = _block(texts, text, order)
    known, split = (
        np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(a, np.uint32) | np.uint64(s << 32) for s, a in zip(repeated["shard"].to_pylist(), repeated[c].to_pylist(), strict=True))]))
        for c in ("anchors", "split")
    )
    found = []
    for places, starts, windows, keys in _sent_runs(data, offsets, length, shards, split, known) if len(known) + len(split) else ():
        found.append((places, starts, windows, keys, ids[np.searchsorted(offsets, starts, "right") - 1]))
    rows = []
    if found and sum(len(f[0]) for f in found):
        places, starts, windows, keys, owners = (np.concatenate(x) for x in zip(*found, strict=True))
        by = np.lexsort((owners, keys, places >> np.uint64(32)))
        first = by[np.append(True, keys[by][1:] != keys[by][:-1])]
        places, starts, sizes, keys, owners = places[first], starts[first], windows[first] + length - 1, keys[first], owners[first]
        for shard, at in _by_shard(places):
            ends = np.cumsum(sizes[at])
            content = data[np.arange(ends[-1]) + np.repeat(starts[at] - ends + sizes[at], sizes[at])]
            rows.append((shard, keys[at].tobytes(), sizes[at].tobytes(), owners[at].tobytes(), content.tobytes(), b"" if rows else split.tobytes()))
    block = texts["block"][0].as_py() if texts.num_rows else 0
    names = ("shard", "keys", "sizes", "owners", "content", "split")
    return pa.table({"block": pa.array([block] * len(rows), pa.int64())} | {n: pa.array([r[k] for r in rows], pa.binary() if k else pa.int64()) for k, n in enumerate(names)})


def _may_repeat(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which windows have the hash of another one, or share a bit of it with such a window; equal windows always do."""
    up, down = powers(_STEP + length)
    hashes = []
    for low in range(0, len(data), _STEP):
        part = data[low : low + _STEP + length]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * up[: len(part)])))
        own = starts[slice(*np.searchsorted(starts, [low, low + _STEP]))] - low
        hashes.append(mix((total[own + length] - total[own]) * down[own]))
    found = np.concatenate(hashes)
    ordered = np.sort(found)
    marked = np.zeros(1 << 24, bool)
    marked[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(40)] = True
    return marked[found >> np.uint64(40)]


def _share_owners(data: np.ndarray, starts: np.ndarray, holder: np.ndarray, length: int) -> None:
    """Give equal windows among those at ``starts`` the least of their holders, by sorting the suffixes of the stretches they cover."""
    if not len(starts):
        return
    first = np.flatnonzero(np.append(True, starts[1:] != starts[:-1] + 1))
    windows = np.diff(np.append(first, len(starts)))
    size = windows + length - 1
    ends = np.cumsum(size + 1)
    inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    stretches = np.zeros(int(ends[-1]), np.uint8)
    stretches[np.repeat(ends - size - 1, size) + inside] = data[np.repeat(starts[first], size) + inside]
    symbols = stretches.astype(np.uint16) + np.uint16(1)
    symbols[ends - 1] = 0
    origin = np.full(len(stretches), -1, np.int64)
    origin[np.repeat(ends - size - 1 - np.cumsum(windows) + windows, windows) + np.arange(len(starts))] = starts
    suffixes = suffix_array(symbols, length)
    suffixes = suffixes[origin[suffixes] >= 0]
    runs = np.flatnonzero(np.append(True, ~equal_prefixes(stretches, suffixes, length)))
    own = origin[suffixes]
    holder[own] = np.repeat(np.minimum.reduceat(holder[own], runs), np.diff(np.append(runs, len(own))))


@sparing
def _least_owners(table: pa.Table, length: int) -> pa.Table:
    """For every window of a shard's pieces, the least id of a document that holds it, for each block that sent the piece."""
    keys, sizes, owners = ([np.frombuffer(x, t) for x in table[c].to_pylist()] for c, t in (("keys", np.uint64), ("sizes", np.int64), ("owners", np.int64)))
    every, size, owner = np.concatenate(keys), np.concatenate(sizes), np.concatenate(owners)
    by = np.lexsort((owner, every))
    new = np.append(True, every[by][1:] != every[by][:-1])
    piece = np.empty(len(every), np.int64)
    piece[by] = np.cumsum(new) - 1
    first = by[new]
    size, owner, all_ends = size[first], owner[first], np.cumsum(size)

    content = np.frombuffer(b"".join(table["content"].to_pylist()), np.uint8)
    ends = np.cumsum(size + 1)
    begins = ends - size - 1
    data = np.zeros(int(ends[-1]), np.uint8)
    inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    data[np.repeat(begins, size) + inside] = content[np.repeat(all_ends[first] - size, size) + inside]
    windows = size - length + 1
    starts = np.repeat(begins, windows) + np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    holder = np.full(len(data), -1, np.int64)
    holder[starts] = np.repeat(owner, windows)
    _share_owners(data, starts[_may_repeat(data, starts, length)], holder, length)

    found, at = [], 0
    for sent in keys:
        own = piece[at : at + len(sent)]
        at += len(sent)
        n = windows[own]
        place = np.repeat(begins[own] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        found.append((n.tobytes(), holder[place].tobytes()))
    return pa.table({"block": table["block"], "keys": table["keys"], "windows": pa.array([f[0] for f in found], pa.binary()), "owners": pa.array([f[1] for f in found], pa.binary()), "split": table["split"]})


@sparing
def _cut(texts: pa.Table, found: pa.Table, text: str, order: str, length: int, shards: int, names: list[str], whole_characters: bool) -> pa.Table:
    """The rows of a block with what is left of their texts."""
    data, offsets, ids = _block(texts, text, order)
    keys, windows, owners = (np.concatenate([np.zeros(0, t), *(np.frombuffer(x, t) for x in found[c].to_pylist())]) for c, t in (("keys", np.uint64), ("windows", np.int64), ("owners", np.int64)))
    split = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in found["split"].to_pylist())]))
    by = np.argsort(keys)
    keys, begins = keys[by], (np.cumsum(windows) - windows)[by]
    change = np.zeros(len(data) + 1, np.int32)
    for _, starts, n, own in _sent_runs(data, offsets, length, shards, split) if len(keys) else ():
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        chosen = keys[at] == own
        starts, n, at = starts[chosen], n[chosen], at[chosen]
        step = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        window = np.repeat(starts, n) + step
        earlier = owners[np.repeat(begins[at], n) + step] < ids[np.searchsorted(offsets, window, "right") - 1]
        window = window[earlier]
        change[window] += 1
        change[window + length] -= 1
    gone = np.cumsum(change, out=change)[:-1] > 0
    del change
    kept, removed, spans = [], [], []
    for a, b in zip(offsets, offsets[1:], strict=False):
        own = gone[a:b]
        removed.append(int(np.count_nonzero(own)))
        spans.append(int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum()))
        kept.append((data[a:b][~own] if removed[-1] else data[a:b]).tobytes())
        if removed[-1] and whole_characters:
            kept[-1] = kept[-1].decode("utf-8", "ignore").encode()
    added = [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
    return pa.Table.from_arrays([*(texts[c] for c in names), *added], [*names, "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, block_bytes: int = BLOCK_BYTES, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain of the text.

    Every row comes back once. A null text is an empty one and loses nothing, like
    any text shorter than ``length``. Rows of equal id never count as earlier than
    each other; a null id counts as later than all others, and ids must be whole
    numbers. Columns of the names above are replaced and one named
    ``block`` is left out; others stay as they are.
    ``kept`` may begin or end within a character, unless ``whole_characters`` drops what a cut leaves of one.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "block")
    names = docs.columns
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // block_bytes + 1)
    texts = written_in_blocks(docs.withColumn("block", F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).cast("long")), "texts", blocks)

    anchors = texts.select(id_column, text_column, "block").groupBy("block").applyInArrow(
        lambda t: _submitted(t, text_column, id_column, length, blocks), "shard bigint, block bigint, anchors binary, several binary, sizes binary"
    )
    repeated = spread_over(anchors, "shard", blocks).groupBy("shard").applyInArrow(
        lambda t: _repeated(t, block_bytes // 8), "shard bigint, block bigint, anchors binary, split binary"
    ).where("octet_length(anchors) + octet_length(split) > 0")
    pieces = texts.select(id_column, text_column, "block").groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        lambda t, r: _pieces(t, r, text_column, id_column, length, blocks), "block bigint, shard bigint, keys binary, sizes binary, owners binary, content binary, split binary"
    )
    owners = spread_over(pieces, "shard", blocks).groupBy("shard").applyInArrow(lambda t: _least_owners(t, length), "block bigint, keys binary, windows binary, owners binary, split binary")
    longs = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    return texts.groupBy("block").cogroup(owners.groupBy("block")).applyInArrow(
        lambda t, f: _cut(t, f, text_column, id_column, length, blocks, names, whole_characters), StructType([*(texts.schema[n] for n in names), *longs, StructField("kept", BinaryType())])
    )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with shortened texts; a character that lost some of its bytes goes whole."""
    others = F.struct(F.lit(0), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")))
    cut = cut_repeated_passages(docs.select("doc_id", "text", others.alias("others")), whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    cut = cut.select("doc_id", text.alias("text"), "others")
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cut.select(*(own.get(c, F.col(f"others.`{c}`")) for c in docs.columns))
