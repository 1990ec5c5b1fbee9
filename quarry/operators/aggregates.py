"""Aggregations.

All of them are hash aggregates with a map-side partial step, so a hot key
(one district, one city) is pre-aggregated inside each task before the
shuffle and never gathers its rows in one place.  Several measures over the
same input are computed in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.documents import nan_to_null
from quarry.functions.times import weekday_name


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_weekday(df: DataFrame, ts: str, name: str = "weekday") -> DataFrame:
    """Rows per short weekday name of a timestamp."""
    return df.groupBy(weekday_name(ts).alias(name)).agg(F.count(F.lit(1)).alias("count"))


def sum_by(df: DataFrame, key: str, value: str, key_name: str = "Name", sum_name: str = "Sum") -> DataFrame:
    """64-bit integer sum per key, as ``Name`` and ``Sum``."""
    return df.groupBy(F.col(key).alias(key_name)).agg(
        F.sum(F.col(value).cast("bigint")).alias(sum_name)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included once."""
    return df.select(column).distinct()


def value_range(df: DataFrame, column: str, low: str = "earliest", high: str = "latest") -> DataFrame:
    """Global minimum and maximum (both NULL for an empty input)."""
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


def padded_date_range(df: DataFrame, ts: str, days: int = 3) -> DataFrame:
    """The date ``days`` before the earliest value and ``days`` after the latest."""
    return df.agg(
        F.date_sub(F.to_date(F.min(ts)), days).alias("start_date"),
        F.date_add(F.to_date(F.max(ts)), days).alias("end_date"),
    )


def share_where(df: DataFrame, predicate: Column, hits: str = "hits", total: str = "total", share: str = "share") -> DataFrame:
    """Matching rows, all rows and their ratio in one pass.

    Rows where the predicate is NULL count in the denominator only.  The ratio
    is NULL for an empty input.
    """
    return df.agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).alias(hits),
        F.count(F.lit(1)).alias(total),
    ).withColumn(share, F.try_divide(F.col(hits), F.col(total)))


def share_by(df: DataFrame, keys: Iterable[str], predicate: Column, hits: str, total: str, share: str | None = None) -> DataFrame:
    """:func:`share_where` per group."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias(hits),
    )
    if share:
        out = out.withColumn(share, F.try_divide(F.col(hits), F.col(total)))
    return out


def count_lines_with(lines: DataFrame, terms: Mapping[str, str] | Iterable[str], column: str = "value") -> DataFrame:
    """Lines containing each term, as literal substrings, in a single scan.

    A line counts once per term however often the term occurs, and may count
    for several terms.  Returns one row per term: ``term`` and ``lines``.
    """
    terms = list(terms)
    counts = lines.agg(
        *[F.count_if(F.col(column).contains(F.lit(t))).alias(f"t{i}") for i, t in enumerate(terms)]
    )
    rows = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"t{i}").alias("lines")) for i, t in enumerate(terms)])
    return counts.select(F.inline(rows))


def age_stats(age: Column | str) -> list[Column]:
    """``rows``, ``ages`` (non-NULL, non-NaN values) and ``mean_age`` of them."""
    clean = nan_to_null(age)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(clean).alias("ages"),
        F.avg(clean).alias("mean_age"),
    ]


def segment_mean(df: DataFrame, key: str, segment: str, value: str) -> DataFrame:
    """Mean of ``value`` over rows whose ``key`` equals ``segment`` exactly.

    Missing and NaN values are skipped.  Always one row, with a NULL mean when
    nothing is left.
    """
    return df.filter(F.col(key) == F.lit(segment)).agg(
        F.lit(segment).alias(key), *age_stats(value)
    )


def branch_means(df: DataFrame, key: str, routes: Mapping[str, str], value: str, branch: str = "branch") -> DataFrame:
    """Route each segment value to a labelled branch and aggregate all branches in one pass.

    ``routes`` maps a segment value (exact match) to a branch label; rows whose
    value is not routed go nowhere.  One row per branch that received rows.
    """
    label = None
    for seg, name in routes.items():
        cond = F.col(key) == F.lit(seg)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (
        df.select(label.alias(branch), F.col(key), F.col(value))
        .filter(F.col(branch).isNotNull())
        .groupBy(branch, key)
        .agg(*age_stats(value))
    )
