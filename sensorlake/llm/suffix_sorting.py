"""Induced suffix sorting with queues that move to disk when memory runs short."""

from __future__ import annotations

import tempfile

import numpy as np

from sensorlake.llm.words import mix

MEMORY_BYTES = 256 << 20


class BucketQueues:
    """A priority queue of text positions: least symbol first, then first come, first served.

    Induced sorting inserts positions in the order they leave, so one queue for
    each symbol does. Beyond ``memory`` bytes all queues are moved to a temporary
    file of the task, in runs that are read back in order.
    """

    def __init__(self, symbols: int, memory: int = MEMORY_BYTES):
        self.waiting: list[list] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None

    def push(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        for part in np.split(positions, cuts) if len(positions) else []:
            self.waiting[symbols[0]].append(part)
            symbols = symbols[len(part) :]
        self.held += positions.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for queue in self.waiting:
            for k, part in enumerate(queue):
                if isinstance(part, np.ndarray):
                    queue[k] = (self.file.tell(), part.dtype, len(part))
                    self.file.write(part.tobytes())
        self.held = 0

    def take(self, symbol: int) -> np.ndarray | None:
        """All positions that wait at ``symbol`` now, in order; None without any."""
        queue, self.waiting[symbol] = self.waiting[symbol], []
        parts = []
        for part in queue:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1].itemsize * part[2]), part[1])
            else:
                self.held -= part.nbytes
            parts.append(part)
        return np.concatenate(parts) if parts else None


def _induced(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, memory: int) -> np.ndarray:
    """All suffixes in order, given the order of those at local minima (``seeds``)."""
    symbols = int(text.max()) + 1
    bounds = np.searchsorted(text[seeds], np.arange(symbols + 1))
    queues, falling = BucketQueues(symbols, memory), []

    def forward(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~rising[before]]
        queues.push(text[before], before)

    for symbol in range(symbols):
        own = []
        while (found := queues.take(symbol)) is not None:
            own.append(found)
            forward(found)
        falling.append(np.concatenate(own) if own else seeds[:0])
        forward(seeds[bounds[symbol] : bounds[symbol + 1]])

    queues, result = BucketQueues(symbols, memory), []

    def backward(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[rising[before]]
        queues.push(text[before], before)

    last = np.array([len(text) - 1], seeds.dtype)
    queues.push(text[last], last)
    for symbol in range(symbols - 1, -1, -1):
        while (found := queues.take(symbol)) is not None:
            result.append(found)
            backward(found)
        result.append(falling[symbol][::-1])
        backward(result[-1])
    return np.concatenate(result)[::-1]


def suffix_array(text: np.ndarray, depth: int, memory: int = MEMORY_BYTES) -> np.ndarray:
    """Start positions of the suffixes of ``text``, sorted by their first ``depth`` symbols at least.

    ``text`` is an array of small unsigned integers that ends with 0. Suffixes at
    local minima are sorted first: the stretches between them by one round of
    induction, then whole runs of stretches, twice as many each time, until they
    differ or cover ``depth``. A second round of induction places all others.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    n, kind = len(text), np.int32 if len(text) < 2**31 else np.int64
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    up = np.append(text[changes[:-1]] < text[changes[:-1] + 1], True)
    rising = np.repeat(up, np.diff(changes, prepend=-1))
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]).astype(kind) + 1
    if len(minima) < 2:
        return _induced(text, rising, minima, memory)

    first = _induced(text, rising, minima[np.argsort(text[minima], kind="stable")], memory)
    number = np.full(n, -1, kind)
    number[minima] = np.arange(len(minima))
    order = number[first]
    order = order[order >= 0]
    ends = np.append(minima[1:], n - 1)
    spread = mix(np.arange(1, int(text.max()) + 2, dtype=np.uint64))
    weights = np.multiply.accumulate(np.full(int((ends - minima).max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(n) - np.repeat(np.append(0, minima), np.diff(np.concatenate(([0], minima, [n]))))
    place[: minima[0]] = 0
    place[minima[-1] :] = np.minimum(place[minima[-1] :], len(weights) - 1)
    content = np.add.reduceat(spread[text] * weights[place], minima) + spread[text[ends]] * weights[ends - minima]
    same = (content[order[1:]] == content[order[:-1]]) & ((ends - minima)[order[1:]] == (ends - minima)[order[:-1]])
    rank = np.empty(len(minima), np.int64)
    rank[order] = np.cumsum(np.append(0, ~same))

    covered = 1
    while rank.max() < len(rank) - 1 and covered < depth:
        following = np.zeros(len(rank), np.int64)
        following[:-covered] = rank[covered:] + 1
        pair = rank * (len(rank) + 1) + following
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.append(0, pair[order[1:]] != pair[order[:-1]]))
        covered *= 2
    return _induced(text, rising, minima[np.argsort(rank, kind="stable")], memory)


def equal_prefixes(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """For each suffix after the first: does it share ``length`` (8 or more) bytes with the one before?"""
    eights = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    equal = np.ones(max(0, len(suffixes) - 1), bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        found = eights[suffixes + at]
        equal &= found[1:] == found[:-1]
    return equal
