"""Memory of Spark's Python workers, which stay for other tasks once one is done."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda pad: 0)


def give_back_memory() -> None:
    """Return memory that Arrow and NumPy have freed but still hold to the system."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def sparing(step: Callable) -> Callable:
    """``step``, started and left without freed memory that the process still holds."""

    @wraps(step)
    def run(*args):
        give_back_memory()
        result = step(*args)
        give_back_memory()
        return result

    return run
