"""Versions and copies.

Picking the latest version per key is a ``max`` over a struct whose leading
fields are the ordering: an aggregate with a map-side partial step, so a key
with many versions is reduced inside each task, and no window buffers a key.
Copies are found by grouping the full rows, which also reduces them map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    ``order`` is compared left to right; NULL ranks lowest.  Rows tied on every
    order value but differing elsewhere resolve to the greatest remaining
    values, so the result is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"__order{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in payload])
    )


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Every distinct full row occurring at least twice, with its count.

    NULLs compare equal to NULLs; text is compared exactly.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) >= 2)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` and whether all copies agree.

    The distinct full rows of each key are counted (NULLs equal); a key whose
    copies all agree has one variant.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy(key)
        .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__variants"))
        .filter(F.col("copies") > 1)
        .select(key, "copies", (F.col("__variants") == 1).alias("identical"))
    )
