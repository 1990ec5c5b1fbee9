"""Profiles of whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that one task counts, repeats included; more input means more tasks, not larger ones.
VALUES_PER_TASK = 3_000_000


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``column_name, value, n``: how often each column of a batch has each value."""
    for batch in batches:
        for name, values in zip(batch.schema.names, batch.columns, strict=True):
            value, n = pc.value_counts(values).flatten()
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), value, n], ["column_name", "value", "n"])


def value_counts(df: DataFrame) -> DataFrame:
    """``column_name, value, n``: each value of each column, as text, and how often it occurs.

    Equal values are counted in each small batch of rows first, so a frequent one
    costs a row per batch and no task has to hold all values it reads.
    """
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    tasks = 1 + df.count() * len(df.columns) // VALUES_PER_TASK
    counted = texts.mapInArrow(_count_batches, "column_name string, value string, n long")
    return counted.repartition(tasks, "column_name", "value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: missing, blank, distinct and most frequent values.

    Values are compared as text, exactly.  Of equally frequent values the
    smallest in code point order is the top one.
    """
    counted = value_counts(df)
    # A row per column that counts nothing, so that an empty table has a profile too.
    names = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
    value, none = F.col("value"), F.lit(0).cast("long")
    return (
        counted.union(names)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), none).alias("nulls"),
            F.coalesce(F.sum(F.when(F.trim(value) == "", F.col("n"))), none).alias("blanks"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("shortest"),
            F.max(F.length(value)).alias("longest"),
            F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("less"), "value"))).alias("top"),
        )
        .select(
            "column_name", "rows", "nulls", "blanks", "distinct_values", "shortest", "longest",
            F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), none).alias("top_count"),
        )
    )
