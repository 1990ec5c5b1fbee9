"""Writers: published datasets, dated landing zones and file-backed tables.

Every writer goes through Spark's data source API, so files are written by
the executors in parallel and committed atomically per job; nothing passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import job_dir, session_conf


def publish_dataset(df: DataFrame, uri: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` under ``uri``, replacing whatever was there, and return it read back.

    ``uri`` may be any Hadoop-compatible location (``file://``, ``s3a://``,
    ``hdfs://``).  Running twice gives the same dataset.
    """
    df.write.format(fmt).mode("overwrite").save(uri)
    reader = df.sparkSession.read.format(fmt)
    if fmt in ("json", "csv"):
        reader = reader.schema(df.schema)
    return reader.load(uri)


def land_by_date(df: DataFrame, path: str, date_col: str, fmt: str = "json") -> None:
    """Land rows in one folder per date; a rerun replaces only the dates it writes.

    By default rows are written as JSON Lines, so text fields (including
    documents with line breaks) round-trip byte for byte.  Dynamic partition
    overwrite leaves every date not present in ``df`` untouched.
    """
    # Rebalance on the date first: each date is written by few tasks (few
    # files per folder instead of one per task), while AQE splits a date that
    # holds a large share of the rows across several tasks.  Coalescing is off
    # for this write: a backfill of many small dates costs per file, not per
    # byte, so the writers must stay parallel.
    with session_conf(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (
            df.hint("rebalance", date_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(date_col)
            .format(fmt)
            .save(path)
        )


def _date_folder(date_col: str, day: date | str | None) -> str:
    """Spark's folder name for one date; rows without a date have a folder of their own."""
    return f"{date_col}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"


def empty_dates(
    df: DataFrame,
    path: str,
    date_col: str,
    covered: Iterable[date | str | None],
    written: Iterable[date | str | None],
) -> None:
    """Leave no rows for the ``covered`` dates that :func:`land_by_date` had nothing to write for.

    Dynamic partition overwrite keeps the earlier rows of a date that got no
    new ones.  Each such date that has a Parquet folder under ``path`` gets an
    empty file of ``df``'s columns in their place.
    """
    spark = df.sparkSession
    stale = {_date_folder(date_col, d) for d in covered} - {_date_folder(date_col, d) for d in written}
    nothing = spark.createDataFrame([], df.drop(date_col).schema)
    for name in sorted(stale & child_folders(spark, path)):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def read_landed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    date_col: str,
    dates: str | Iterable[date | str | None] | None = None,
) -> DataFrame:
    """Read landed rows back: all dates, or only the folders of ``dates`` (None: rows without a date).

    ``schema`` describes the landed fields (without the date); the date comes
    from the folder name.  Naming the dates means only their folders are
    listed and read, however many other dates the landing zone holds.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(date_col, T.DateType())])
    reader = spark.read.schema(full).option("basePath", path)
    if dates is None:
        return reader.json(path)
    if isinstance(dates, str):
        dates = [dates]
    root = path.rstrip("/")
    present = child_folders(spark, root)
    names = [_date_folder(date_col, d) for d in dates]
    folders = [f"{root}/{name}" for name in names if name in present]
    if not folders:
        return spark.createDataFrame([], full)
    return reader.json(folders)


def child_folders(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist), in one listing."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()}


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists.

    Existing rows are kept (the ``ignore`` mode writes nothing when the
    folder is already there).
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their types; absent ones are NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to the Parquet table at ``path`` by column name."""
    align_to(df, schema).write.mode("append").parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    What follows no longer depends on the tasks before it, so a lost executor
    costs no recomputation, and Spark knows the size of the written table when
    it picks a join.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
