"""Intermediate tables in the shared folder, and expressions evaluated once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources import sinks


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder, among this package's tables, and read it back."""
    return sinks.staged(df, f"llm/{name}")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """An array of what ``join`` makes of each element and all before it, such as running sums.

    Each pass joins elements twice as far apart, so n of them take n log n steps.
    """

    def reach(so_far: Column, step: Column) -> Column:
        joined = F.transform(so_far, lambda x, i: F.when(i < step, x).otherwise(join(F.get(so_far, i - step), x)))
        return F.when(F.size(so_far) > step, joined).otherwise(so_far)

    return F.aggregate(F.lit([1 << bit for bit in range(30)]), values, reach)


def same_text(a: DataFrame, b: DataFrame) -> Column:
    """Join condition: equal ``doc_id`` (NULL equals NULL) and ``text_hash``."""
    return a["text_hash"].eqNullSafe(b["text_hash"]) & a["doc_id"].eqNullSafe(b["doc_id"])
