"""What a Python worker keeps after a step, since it stays for other tasks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from sensorlake.llm.repeated_passages import _least_owners


def _held_mb() -> int:
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"\nPss_Anon:\s+(\d+)", file.read())[1]) // 1024


def _shard(pieces: int) -> pa.Table:
    """Made-up pieces of 100 random bytes, sent to a shard by eight blocks."""
    rng = np.random.default_rng(5)
    columns = {
        "block": range(8),
        "keys": [rng.integers(0, 2**63, pieces, np.uint64).tobytes() for _ in range(8)],
        "sizes": [np.full(pieces, 100).tobytes()] * 8,
        "owners": [np.arange(pieces).tobytes()] * 8,
        "content": [rng.bytes(100 * pieces) for _ in range(8)],
        "split": [b""] * 8,
    }
    return pa.table({name: list(values) for name, values in columns.items()})


def test_a_step_leaves_no_freed_memory_behind():
    """The process grows by the result at most, not by what was needed on the way."""
    _least_owners(_shard(10), 50)
    shard = _shard(10_000)
    before = _held_mb()
    owners = _least_owners(shard, 50)
    assert _held_mb() - before < owners.nbytes / 2**20
