"""Numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_number(c: Column | str) -> Column:
    """The decimal number that a text consists of: optional sign, digits, optional fraction; else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))
