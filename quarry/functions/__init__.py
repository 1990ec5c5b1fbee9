"""Column expressions: every function takes and returns ``Column`` objects.

They compose into JVM-side expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""
from quarry.functions.times import (
    ISO_FORMAT,
    DAY_MONTH_FORMAT,
    US_12H_FORMAT,
    parse_date,
    parse_timestamp,
    parse_timestamp_first,
    shift_date,
    stamp_run_date,
    weekday_name,
    weekday_number,
)
from quarry.functions.documents import array_element, is_nan, json_field, nan_to_null

__all__ = [
    "DAY_MONTH_FORMAT",
    "ISO_FORMAT",
    "US_12H_FORMAT",
    "array_element",
    "is_nan",
    "json_field",
    "nan_to_null",
    "parse_date",
    "parse_timestamp",
    "parse_timestamp_first",
    "shift_date",
    "stamp_run_date",
    "weekday_name",
    "weekday_number",
]
