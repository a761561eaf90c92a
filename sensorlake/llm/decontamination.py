"""Passages of benchmark items in documents, found by one automaton over all of them.

Texts are compared as words: runs of letters, digits and all characters beyond
ASCII, with A-Z as a-z. A benchmark item is cut into windows of ten words. The
automaton of all windows (Aho-Corasick) reads each normalised text once, and what
it finds is mapped back to the words and bytes of the original.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from typing import BinaryIO

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sensorlake.llm.tables import free_name
from sensorlake.llm.words import small_batches

WINDOW = 10
PART_BYTES = 256 << 10

_WORD = [48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)]
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if _WORD[b] else 32 for b in range(256))
SPAN = StructType([StructField("begin", LongType()), StructField("end", LongType())])
_SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])
FOUND = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("spans", ArrayType(SPAN))]


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = text.encode().translate(_NORMAL).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for k in range(max(1, len(words) - window + 1)) if words else ():
            part = words[k : k + window]
            found.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key, value)
    if found:
        automaton.make_automaton()
    return automaton


def _parts(benchmark: DataFrame, item_column: str, text_column: str, part_bytes: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in parts whose automata fit a task."""
    part, size = [], 0
    rows = benchmark.select(F.col(item_column).cast("string"), text_column).where(F.col(text_column).isNotNull() & F.col(item_column).isNotNull())
    for item, text in rows.toLocalIterator():
        part.append((item, text))
        size += len(text.encode())
        if size > part_bytes:
            yield tuple(sorted(part))
            part, size = [], 0
    if part:
        yield tuple(sorted(part))


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Sorted spans without overlap; spans that touch become one."""
    result: list[list[int]] = []
    for begin, end in sorted(spans):
        if result and begin <= result[-1][1]:
            result[-1][1] = max(result[-1][1], end)
        else:
            result.append([begin, end])
    return result


def _scan(text: str | None, before: dict | None, automaton: ahocorasick.Automaton) -> dict:
    """Words, hit words, items and byte spans of a text, together with what earlier parts of the benchmark found."""
    data = (text or "").encode().translate(_NORMAL)
    words = data.split()
    found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} ")) if words and len(automaton) else []
    if not found:
        return before or {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    ends = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(ends, [end for end, _ in found])
    hits = [(int(k) - size + 1, int(k) + 1) for k, (_, (size, _)) in zip(last, found, strict=True)]
    full = np.frombuffer(data, np.uint8) != 32
    starts = np.flatnonzero(full & np.append(True, ~full[:-1]))
    items = set().union(*(items for _, (_, items) in found))
    if before:
        hits += [tuple(np.searchsorted(starts, (s["begin"], s["end"])).tolist()) for s in before["spans"]]
        items |= set(before["items"])
    hits = _merged(hits)
    spans = [{"begin": int(starts[a]), "end": int(starts[b - 1]) + len(words[b - 1])} for a, b in hits]
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in hits), "items": sorted(items), "spans": spans}


def _kept(batches: Iterable[pa.RecordBatch]) -> BinaryIO:
    """Batches in a temporary file of the task."""
    file, writer = tempfile.TemporaryFile(), None
    for batch in batches:
        writer = writer or pa.ipc.new_stream(file, batch.schema)
        writer.write_batch(batch)
    if writer:
        writer.close()
    return file


def _read(file: BinaryIO) -> Iterator[pa.RecordBatch]:
    if file.seek(0, 2):
        file.seek(0)
        yield from pa.ipc.open_stream(file)


def _one_part(
    batches: Iterable[pa.RecordBatch], before: Iterable[pa.RecordBatch | None], text_column: str, items: tuple[tuple[str, str], ...], window: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Each batch with what this part of the benchmark and those before it found."""
    automaton = _automaton(items, window)
    for batch, earlier in zip(batches, before, strict=False):
        rows = zip(batch[text_column], earlier["found"] if earlier else repeat(None), strict=False)
        found = [_scan(t.as_py(), e and e.as_py(), automaton) for t, e in rows]
        yield batch, pa.RecordBatch.from_arrays([pa.array(found, _FOUND)], ["found"])


def _all_parts(batches: Iterator[pa.RecordBatch], text_column: str, parts: list[tuple[tuple[str, str], ...]], window: int) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Each batch with what the whole benchmark found; the automaton of a part goes before the next one is made."""
    rows, before = small_batches(batches, text_column), repeat(None)
    if len(parts) > 1:
        stored = _kept(rows)
        for items in parts[:-1]:
            _automaton.cache_clear()
            before = _read(_kept(found for _, found in _one_part(_read(stored), before, text_column, items, window)))
        _automaton.cache_clear()
        rows = _read(stored)
    yield from _one_part(rows, before, text_column, parts[-1] if parts else (), window)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES, found_column: str = "found"
) -> DataFrame:
    """``docs`` with a column ``found_column``: ``n_words``, ``n_hit`` words inside a benchmark window, the ``items``
    whose windows occur (as text, sorted) and the byte ``spans`` that they cover in the UTF-8 text.

    An item of fewer words than ``window`` is one window; one without words is
    none. Null texts have no words, items without id or text are left out. Every
    row stays; a column of that name is replaced. A benchmark beyond
    ``part_bytes`` of text is handled in parts: each task keeps its rows in a
    temporary file and reads them once for each part, with one automaton in
    memory at a time. The benchmark's plain text reaches every task.
    """
    docs = docs.drop(found_column)
    parts = list(_parts(benchmark, item_column, item_text, part_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _all_parts(batches, text_column, parts, window):
            yield pa.RecordBatch.from_arrays([*batch.columns, found["found"]], [*batch.schema.names, found_column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(found_column, StructType(FOUND))]))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs(text, ...)`` that hold no benchmark window, whatever else their columns are called."""
    found = free_name(docs, "found")
    return benchmark_passages(docs, benchmark, found_column=found).where(F.col(found)["n_hit"] == 0).select(docs.columns)
