"""Sorts, limits and top-k.

``orderBy(...).limit(k)`` plans as a take-ordered step: every task keeps its
own k best rows and only those are merged, so the full input is never sorted.
Ties are always broken explicitly so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_by


def latest_rows(df: DataFrame, ts: str, n: int, tie_break: Sequence[Column]) -> DataFrame:
    """The ``n`` rows with the latest ``ts``, ties broken by ``tie_break``."""
    return df.orderBy(F.col(ts).desc_nulls_last(), *tie_break).limit(n)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def with_rank(top: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already-limited result 1, 2, ...

    Only for small, bounded inputs (the output of a top-k): the window has no
    partition key.
    """
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_by_count(df: DataFrame, key: str, k: int, rank: str | None = "rank") -> DataFrame:
    """The ``k`` most frequent values of ``key``.

    Ties go to the smaller key in binary order, NULL last.
    """
    order = [F.col("count").desc(), F.col(key).asc_nulls_last()]
    top = count_by(df, key).orderBy(*order).limit(k)
    return with_rank(top, order, rank) if rank else top


def sorted_distinct(df: DataFrame, column: str, nulls_first: bool = True) -> DataFrame:
    """Distinct values in ascending binary order."""
    order = F.col(column).asc_nulls_first() if nulls_first else F.col(column).asc_nulls_last()
    return df.select(column).distinct().orderBy(order)


def sort_by_count(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """All groups by descending count, then ascending key with NULL last."""
    return counts.orderBy(F.col(count).desc(), F.col(key).asc_nulls_last())
