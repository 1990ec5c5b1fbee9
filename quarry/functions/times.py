"""Time parsing and calendar expressions.

Parsing never fails a job: text that does not match a pattern as a whole, or
names an impossible time, gives NULL.  Field widths are as written in the
pattern, so ``3/4/2017`` does not match ``MM/dd/yyyy``.  Times are wall-clock
values; sessions run in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report-time formats used by the incident exports.
US_12H_FORMAT = "MM/dd/yyyy hh:mm:ss a"
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_MONTH_FORMAT = "dd/MMM/yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = US_12H_FORMAT) -> Column:
    """Text to timestamp under one pattern; NULL when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_timestamp_first(
    c: Column | str, formats: Sequence[tuple[str, str]]
) -> tuple[Column, Column]:
    """Try ``(label, pattern)`` pairs in order.

    Returns the first successful parse and the label of the pattern that gave
    it (both NULL when none matches).
    """
    parsed = [(label, parse_timestamp(c, fmt)) for label, fmt in formats]
    value = F.coalesce(*[p for _, p in parsed])
    label = None
    for name, p in parsed:
        label = (F.when(p.isNotNull(), F.lit(name))) if label is None else label.when(
            p.isNotNull(), F.lit(name)
        )
    return value, label


def parse_date(c: Column | str, fmt: str | None = None) -> Column:
    """ISO (or patterned) text to a date; NULL when invalid."""
    if fmt is None:
        return F.try_to_date(_col(c))
    return F.try_to_date(_col(c), F.lit(fmt))


def shift_date(c: Column | str, days: int) -> Column:
    """The calendar date of ``c`` moved by ``days`` (negative goes back).

    Returns a date even when ``c`` is a timestamp.
    """
    return F.date_add(F.to_date(_col(c)), days)


def weekday_number(c: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(c))


def weekday_name(c: Column | str) -> Column:
    """Short English weekday name: Sun, Mon, ..., Sat."""
    return F.date_format(_col(c), "E")


def stamp_run_date(run_date: str | Column) -> Column:
    """The processing date: one literal date, or a date column for a multi-day backfill."""
    if isinstance(run_date, str):
        return F.lit(run_date).cast("date")
    return run_date.cast("date")
