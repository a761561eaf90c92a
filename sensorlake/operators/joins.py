"""Joins against small tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import BROADCAST_ROW_LIMIT


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    The row count is checked first. Beyond the limit the join is a shuffle join,
    where adaptive execution splits partitions of hot keys on the large side.
    """
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
