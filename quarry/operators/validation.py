"""Row validation with reasons.

Validation is a projection, not a filter pair over two scans: each row gets a
``valid`` flag and the names of the failing columns, and callers split on
the flag (reading the input once when it is persisted or written first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failing_columns(columns: Sequence[str], nan_checked: Sequence[str] = ()) -> Column:
    """Comma-joined names of columns that are NULL (or NaN, for ``nan_checked``), in order.

    NULL when nothing fails.
    """
    parts = []
    for c in columns:
        bad = F.col(c).isNull()
        if c in nan_checked:
            bad = bad | F.isnan(F.col(c))
        parts.append(F.when(bad, F.lit(c)))
    joined = F.concat_ws(",", *parts)
    return F.when(joined != F.lit(""), joined)


def mark_valid(
    df: DataFrame,
    columns: Sequence[str],
    nan_checked: Sequence[str] = (),
    valid: str = "valid",
    reason: str = "reason",
) -> DataFrame:
    """Add ``valid`` (no NULL, no NaN among ``columns``) and ``reason``."""
    return df.withColumn(reason, failing_columns(columns, nan_checked)).withColumn(
        valid, F.col(reason).isNull()
    )


def split_valid(df: DataFrame, valid: str = "valid") -> tuple[DataFrame, DataFrame]:
    """Complementary halves of a marked frame: valid rows and rejects."""
    return df.filter(F.col(valid)), df.filter(~F.col(valid))


def split_by_status(df: DataFrame, status: str = "status_code", ok: int = 200) -> tuple[DataFrame, DataFrame]:
    """Responses with exactly status ``ok``, and all others (NULL status included)."""
    good = F.col(status).eqNullSafe(F.lit(ok))
    return df.filter(good), df.filter(~good)
