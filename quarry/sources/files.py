"""File and in-memory sources.

All readers return lazy DataFrames; Catalyst prunes their columns and pushes
filters into the scan.  CSV and JSON are read with declared schemas (type
inference is opt-in) so no extra pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import job_dir
from quarry.sources.sinks import staged


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` stored under folder ``root``.

    With ``schema`` the columns are read as declared (and missing ones come
    back as NULL) instead of trusting the file footer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files at ``path`` (a file, folder or glob)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """CSV with a header and quoted fields.

    Without ``schema`` every column is text, named from the header.  Set
    ``multi_line`` for files whose quoted fields contain line breaks; such
    files cannot be split across tasks, so keep it for small tables.
    Surrounding blanks are kept.  Empty fields are NULL unless ``null_value``
    names another marker for missing values (then ``""`` is empty text).
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null_value: str | None = None) -> None:
    """Write CSV with a header that :func:`scan_csv` reads back.

    Surrounding blanks are kept (the writer trims them by default) and fields
    with commas, quotes or line breaks are quoted.  CSV cannot tell empty
    text from a missing value unless NULL has its own marker: with the same
    ``null_value`` on both sides (``\\N`` is customary) the round trip is exact.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


#: Marks missing fields while a CSV is parsed; a character that Unicode never assigns.
_MISSING = "\uffff"


def scan_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV as spreadsheets and open-data portals write it: header, quotes doubled, backslashes plain.

    Text comes back unchanged, line breaks and surrounding blanks included.  An
    empty field is NULL and a quoted empty one is empty text.  Files can't be
    split across tasks.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"', emptyValue="", nullValue=_MISSING)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
        .csv(path)
    )


def write_quoted_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files that :func:`scan_quoted_csv` reads back exactly."""
    (
        df.write.options(header=True, lineSep="\n", quote='"', escape='"', emptyValue='""', nullValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=rows_per_file)
        .csv(path)
    )


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename header names such as ``Case Number`` to ``case_number``."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with types inferred from the data; blank fields are NULL.

    Inference reads the input an extra time; prefer :func:`scan_csv` with a
    declared schema for recurring loads.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with the file it came from (``file_name``, ``value``)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def scan_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line with ``file_name``, 1-based ``line_no`` and ``value``.

    Lines end at a line feed, a carriage return, or both; a final line break does
    not start an extra empty line, and a byte order mark is no part of the text.
    Large files are read in blocks by many tasks.  A line's number is its place in
    its block plus the lines of all earlier blocks of the file, of which there is
    one short row each.  The lines are written to the work folder on the way, so
    they keep their places even if a task is run again.  In folders partitioned by
    ``file_name``, that is the name; otherwise it is the path.
    """
    lines = spark.read.text(path)
    name = F.col("file_name") if "file_name" in lines.columns else F.col("_metadata.file_path")
    folder = job_dir(spark, "numbered_lines")
    lines.select(
        name.cast("string").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),  # in order within a block
        "value",
    ).write.parquet(folder)
    lines = spark.read.schema("file_name string, block long, row long, value string").parquet(folder)
    blocks = lines.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    blocks = staged(blocks, "line_blocks")  # counted once, and of known size when the lines are joined to it
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "value"
    )


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def scan_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    multi_line: bool = False,
) -> DataFrame:
    """Nested JSON documents with a declared schema.

    JSON Lines by default.  ``multi_line`` reads one (pretty-printed) document
    per file; it keeps only the first record of a JSON Lines file, so it is
    opt-in.  Bare ``NaN`` tokens are read as numbers.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("allowNonNumericNumbers", True)
        .json(path)
    )


def table_from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence] | Iterable[dict],
    schema: T.StructType | str | Sequence[str] | None = None,
) -> DataFrame:
    """A small table from literal rows: tuples with names or a schema, or Rows.

    Meant for lookups and parameters, not for data: the rows pass through the
    driver.
    """
    return spark.createDataFrame(list(rows), schema=schema)
