"""Bounded samples that depend on the keys alone, not on how the rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 64


def smallest_hashes(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest hashes of their key, or all rows if there are no more.

    Only the range of hashes that holds about four times as many rows is ranked, so
    the task that ranks them reads a bounded number whatever the size of the table.
    """
    place, total = F.xxhash64(key), rows.count()
    if total > 4 * most:
        rows = rows.where(place < 4 * most * HASHES // total - HASHES // 2)
    return rows.orderBy(place, key).limit(most)
