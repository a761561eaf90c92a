"""Vectorised word and shingle hashes over Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z unless asked otherwise. Texts are handled as their
UTF-8 bytes, in blocks of about a megabyte, so memory does not depend on the
size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_VALUES[list(SPACES)] = 0
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text's start plus the end; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def small_batches(batches: Iterator[pa.RecordBatch], text_column: str, limit: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that results made from one stay small."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text_column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (index of the first text, bytes, offsets from 0)."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _piece_hashes(data: np.ndarray, breaks: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    full = ~_IS_SPACE[data]
    begins = full.copy()
    begins[1:] &= ~full[:-1]
    breaks = breaks[breaks < len(data)]
    begins[breaks] = full[breaks]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, down = powers(1 << max(20, int(len(data) - 1).bit_length()))
    sums = np.add.reduceat(values[data] * up[: len(data)], starts)
    return mix(sums * down[starts]), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block of texts, and the byte offset at which it starts.

    No word crosses an offset. A text beyond the block size is hashed in pieces
    that end at white space.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + 2 * BLOCK_BYTES)
        while end < len(data) and not _IS_SPACE[data[end]]:
            step = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(step[0]) if len(step) else min(len(data), end + BLOCK_BYTES)
        h, s = _piece_hashes(data[at:end], offsets[(offsets >= at) & (offsets < end)] - at, _FOLDED if fold_case else _VALUES)
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def word_endings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The last two bytes of every word of a block as one number, A-Z as a-z; a single byte has 0 before it."""
    full = ~_IS_SPACE[data]
    last = full.copy()
    last[:-1] &= ~full[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    last[inner - 1] = full[inner - 1]
    ends = np.flatnonzero(last)
    folded = np.frombuffer(LOWER, np.uint8)[data].astype(np.int64)
    inside = (ends > 0) & full[ends - 1] & ~last[ends - 1] if len(ends) else np.zeros(0, bool)
    return np.where(inside, folded[ends - 1], 0) * 256 + folded[ends]


def words_by_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of each text's first word, plus the number of words at the end."""
    return np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words of one text; a shorter text is one run, no words give none."""
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : len(words) - n + 1 + k]
    return mix(total)
