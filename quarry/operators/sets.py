"""Set operations and reuse of one scan across several actions."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates (rows in both appear twice)."""
    return a.union(b)


@contextmanager
def cached_scan(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` in executor memory (spilling to disk) for the actions in the block.

    Lost blocks are recomputed from the lineage; the cache is released on exit.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
