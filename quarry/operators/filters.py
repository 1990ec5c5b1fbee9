"""Row filters.

Filters on plain columns are pushed into the Parquet scan by Catalyst; filters
on parsed values run right after the scan in the same code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``withColumns`` whose values are computed once per row, even under later filters.

    Catalyst pushes a filter on a derived column below the projection that
    derives it, so a costly expression (text to timestamp, JSON parsing) would
    run in the Filter and again in the Project.  Emitting the values from a
    one-row generator (``inline`` over a one-element array) keeps filters on
    them above it, while filters on the other columns still reach the scan and
    unused columns are still pruned.  Column order is that of ``withColumns``.
    """
    kept = [c for c in df.columns if c not in columns]
    derived = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    order = list(df.columns) + [name for name in columns if name not in df.columns]
    return df.select(*kept, derived).select(*order)


def filter_until(df: DataFrame, ts: str, cutoff: str) -> DataFrame:
    """Keep rows whose timestamp is at or before ``cutoff`` (NULL times drop out).

    A date-only cutoff means midnight of that day: midnight is kept, one second
    later is not.
    """
    return df.filter(F.col(ts) <= F.lit(cutoff).cast("timestamp"))


def day_bounds(day: str) -> tuple[Column, Column]:
    """Midnight of ``day`` and midnight of the next day, as timestamps."""
    start = F.lit(day).cast("date").cast("timestamp")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
    return start, end


def filter_on_day(df: DataFrame, ts: str, day: str, whole_day: bool = False) -> DataFrame:
    """Rows stamped exactly at midnight of ``day``, or anywhere in that day."""
    start, end = day_bounds(day)
    if whole_day:
        return df.filter((F.col(ts) >= start) & (F.col(ts) < end))
    return df.filter(F.col(ts) == start)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact equality (case- and blank-sensitive for text)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_any(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows matching at least one predicate."""
    return df.filter(reduce(lambda a, b: a | b, predicates))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose key is one of ``values`` (exact match, no padding)."""
    return df.filter(F.col(column).isin(list(values)))


def filter_at_least(df: DataFrame, column: str, bound: str) -> DataFrame:
    """Text ``>=`` in binary string order: ``'Headquarters' >= '7'`` holds, ``'10'`` does not."""
    return df.filter(F.col(column) >= F.lit(bound))


def filter_contains(df: DataFrame, column: str, term: str) -> DataFrame:
    """Literal, case-sensitive substring match (no regular expression)."""
    return df.filter(F.col(column).contains(F.lit(term)))


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop every line equal to the header, wherever it occurs."""
    return lines.filter(~F.col(column).eqNullSafe(F.lit(header)))
