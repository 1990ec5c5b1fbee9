"""Database tables over JDBC, and the same operations on file-backed tables.

Endpoints and credentials always come from the caller.  Reads can be split
into ranges of a numeric column so several tasks fetch in parallel; writes are
batched inserts, one transaction per partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.sinks import align_to


@dataclass(frozen=True)
class RangeSplit:
    """Read a table in ``partitions`` ranges of ``column`` between ``lower`` and ``upper``."""

    column: str
    lower: int
    upper: int
    partitions: int


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split: RangeSplit | None = None,
) -> DataFrame:
    """Read a whole database table.

    The frame stays lazy: every action reads the table again, so rows
    appended in between are seen.
    """
    properties = dict(properties or {})
    if split is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=split.column,
        lowerBound=split.lower,
        upperBound=split.upper,
        numPartitions=split.partitions,
        properties=properties,
    )


def id_ranges(ids: DataFrame, column: str, partitions: int) -> list[str]:
    """Disjoint conditions on a numeric column that together hold for every row, NULLs included.

    The bounds are approximate quantiles, so each range holds about as many
    rows, however unevenly the ids are spread.
    """
    shares = [k / partitions for k in range(1, partitions)]
    bounds = sorted({int(b) for b in ids.approxQuantile(column, shares, 0.1 / partitions)}) if shares else []
    if not bounds:
        return ["1 = 1"]
    middle = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *middle, f"{column} >= {bounds[-1]}"]


def sink_jdbc_create(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create and fill a table; fail if it already exists."""
    df.write.jdbc(url, table, mode="errorifexists", properties=dict(properties or {}))


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows by column name; columns left out (such as a serial id) are filled by the database."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def ensure_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict | None = None) -> None:
    """Create an empty table with ``schema`` unless it exists; existing rows are kept."""
    spark.createDataFrame([], schema).write.jdbc(url, table, mode="ignore", properties=dict(properties or {}))


@dataclass(frozen=True)
class TableRef:
    """A load target: a table behind a JDBC URL, or a Parquet folder.

    ``identity`` names a column the store assigns when an appended frame
    leaves it out: a database fills it itself (a serial column); for a folder
    new values are taken above the current maximum.  ``split`` makes several
    tasks read a database table, each a range of a numeric column; a folder is
    read in parallel anyway.
    """

    location: str
    url: str | None = None
    properties: dict = field(default_factory=dict)
    identity: str | None = None
    split: RangeSplit | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            return scan_jdbc(spark, self.url, self.location, self.properties, self.split)
        return spark.read.parquet(self.location)

    def read_ranges(self, spark: SparkSession, conditions: list[str]) -> DataFrame:
        """Read the rows of each condition by themselves: a database runs one query, in one task, for each."""
        if self.url:
            return spark.read.jdbc(self.url, self.location, predicates=conditions, properties=dict(self.properties))
        return reduce(DataFrame.union, [self.read(spark).where(condition) for condition in conditions])

    def create(self, df: DataFrame) -> None:
        """Create and fill; fail if the table exists."""
        if self.url:
            sink_jdbc_create(df, self.url, self.location, self.properties)
        else:
            df.write.mode("errorifexists").parquet(self.location)

    def append(self, df: DataFrame) -> None:
        """Append by column name; an omitted identity column is assigned by the store."""
        if self.url:
            sink_jdbc_append(df, self.url, self.location, self.properties)
            return
        spark = df.sparkSession
        existing = spark.read.parquet(self.location)
        if self.identity and self.identity not in df.columns:
            df = df.withColumn(self.identity, _next_ids(existing, self.identity))
        align_to(df, existing.schema).write.mode("append").parquet(self.location)


def _next_ids(existing: DataFrame, column: str):
    """Unique ids above the current maximum, assigned without a global sort.

    ``monotonically_increasing_id`` is unique across partitions (not dense);
    offsetting it by the current maximum keeps new ids distinct from old ones.
    """
    top = existing.agg(F.max(column).alias("m")).first()["m"]
    start = (top or 0) + 1
    return (F.lit(start) + F.monotonically_increasing_id()).cast(existing.schema[column].dataType)
