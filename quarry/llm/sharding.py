"""Shards below a byte limit: extendible hashing.

Documents are hashed to 64 bits and a directory maps hash prefixes to shards.
All start in one bucket; only a bucket over the limit is split, on the next bit,
until each fits.  The directory is worked out on sums per prefix, some bits at a
time, so no bucket's documents ever have to meet in one place.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import staged
from quarry.sources.files import read_table

MAX_SHARD_BYTES = 64 << 20


def _prefix(bits: Column) -> Column:
    """The first ``bits`` bits of the column ``hash`` as text of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), bits)


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard``, ``depth`` for every row of ``docs``.

    ``shard`` is the hash prefix of the row's bucket and ``depth`` its number of
    bits.  No shard holds more than ``max_bytes`` of text, except that a single
    longer text has a shard for itself.  A NULL text has no bytes.  Rows that are
    equal in id and text share all bits; where they exceed the limit, their
    shard is cut into numbered parts.  Other columns are ignored.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id", "text").alias("hash"),
        F.spark_partition_id().alias("part"),
    )
    rows = staged(rows, "text-sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(4, math.ceil(math.log2(total / max_bytes + 1)) + 4)

    placed, low = [], 0
    while True:
        high = min(low + step, 64)
        cells = rows.groupBy(_prefix(F.lit(high)).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("first"), F.max("hash").alias("last"), F.max("n_bytes").alias("longest")
        )
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
        bucket = F.substring("cell", F.lit(1), F.col("depth")).alias("shard")
        buckets = levels.groupBy("depth", bucket).agg(
            F.sum("n_bytes").alias("bucket_bytes"), (F.min("first") == F.max("last")).alias("single"), F.max("longest").alias("longest")
        )
        fitting = buckets.where((F.col("bucket_bytes") <= max_bytes) | F.col("single"))
        chosen = levels.select("cell", "depth", bucket).join(fitting, ["depth", "shard"])
        directory = chosen.groupBy("cell").agg(F.min_by(F.struct("depth", "shard", "bucket_bytes", "longest"), "depth").alias("bucket"))
        directory = staged(cells.select("cell").join(directory, "cell", "left").select("cell", "bucket.*"), "directory")
        located = rows.withColumn("cell", _prefix(F.lit(high))).join(directory, "cell")
        placed.append(located.where("depth IS NOT NULL"))
        if high == 64 or directory.where("depth IS NULL").isEmpty():
            break
        rows, low = located.where("depth IS NULL").select(rows.columns), high

    found = reduce(DataFrame.union, placed)
    fits = found.where(F.col("bucket_bytes") <= max_bytes)
    copies = found.where(F.col("bucket_bytes") > max_bytes)
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("hash")) - 1
    number = F.floor(place / F.greatest(F.floor(F.lit(max_bytes) / F.col("longest")), F.lit(1)))
    copies = copies.withColumn("shard", F.concat_ws("-", "shard", "part", number))
    return fits.union(copies).select("doc_id", "n_bytes", "shard", "depth")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of at most 64 MB of text for the whole ``documents`` table."""
    return assign_shards(read_table(spark, data_dir, "documents"))
