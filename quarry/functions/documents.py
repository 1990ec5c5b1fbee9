"""Expressions over nested documents and numeric edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(c: Column | str, name: str, data_type: T.DataType | str = "string") -> Column:
    """One top-level field of a JSON text column.

    NULL when the text is not a JSON object, the key is absent, or the value
    is of another kind.
    """
    schema = T.StructType([T.StructField(name, T.StringType() if data_type == "string" else data_type)])
    return F.from_json(_col(c), schema, {"allowNonNumericNumbers": "true"})[name]


def array_element(c: Column | str, index: int) -> Column:
    """0-based element; NULL when out of range (never an error)."""
    return F.get(_col(c), index)


def is_nan(c: Column | str) -> Column:
    """NaN test; false for NULL."""
    return F.isnan(_col(c))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing, so ``avg`` and ``count`` skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def variant_text(value: Column) -> Column:
    """The text in a variant; NULL when it holds any other kind of value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def variant_number(value: Column) -> Column:
    """The number in a variant as a double (a bare ``NaN`` included); NULL for any other kind, quoted numbers too."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))
