"""Benchmark items inside documents: size-partitioned MinHash containment search.

An item leaks into a document when at least 80 % of its distinct five-word
shingles occur there.  Comparing minhashes of both sides would fail, as a long
document's minhashes come from its other text.  Instead every item keeps the
shingles with its smallest hashes, and a document is a candidate when it holds
one of them:

* Items are partitioned by size.  An item of n shingles may lose a fifth of them
  and still count, so any ``n / 5 + 1`` of its shingles include one that is left.
  Each partition keeps that many for its largest item, but not over twelve;
  beyond that, a qualifying document is missed with a chance below 0.2^12.
* Candidates are verified by exact containment of the full shingle sets.

Items are looked up in blocks of a fixed number of shingles, so what is
broadcast stays bounded however many items there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import let, same_text, staged
from quarry.sources.files import read_table

SHINGLE = 5
MIN_PERCENT = 80
MAX_MINHASHES = 12
#: Shingles broadcast at a time: at most some 20 MB.
LOOKUP_ROWS = 500_000


def text_shingles(text: Column) -> Column:
    """Distinct hashed shingles of a text's words (letters and digits, in any case); under five words make one."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def shingles(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - SHINGLE)
        rolled = F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w))))
        return F.when(F.size(w) >= SHINGLE, F.array_distinct(rolled)).otherwise(whole)

    return let(words, shingles)


def _holding(shingles: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``shingles`` joined with those of ``wanted`` with the same ``shingle``, one bounded block at a time.

    A hash of item and shingle deals ``wanted`` to blocks of about ``LOOKUP_ROWS`` rows.
    """
    blocks = -(-wanted.count() // LOOKUP_ROWS) or 1
    block = F.pmod(F.xxhash64("shingle", "item_id", "item_hash"), F.lit(blocks))
    parts = [shingles.join(F.broadcast(wanted.where(block == k)), "shingle") for k in range(blocks)]
    return reduce(DataFrame.union, parts)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id``, ``text_hash``, ``item_id``, ``n_found``, ``n_item``, ``containment``.

    Needs ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    items; other columns are ignored.  Repeated rows give one result row.  NULL
    and empty texts contain nothing and are contained in nothing.  Documents
    without an id are told apart by ``text_hash``.  Every different text of the
    benchmark is an item of its own, also if it has no id or shares one; a
    document that contains several texts of one id has a result row for each.  An
    item of under five words is found only as a whole document.
    """
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_hash"), text_shingles(F.col("text")).alias("shingles"))
    items = items.select("item_id", "item_hash", F.size("shingles").cast("long").alias("n_item"), F.explode("shingles").alias("shingle"))
    items = staged(items.distinct(), "benchmark-shingles")

    largest = F.pow(F.lit(2), F.ceil(F.log2("n_item")))  # upper bound of the item's size partition
    kept = F.least(F.floor(largest * (100 - MIN_PERCENT) / 100) + 1, F.lit(MAX_MINHASHES)).cast("int")
    least = F.slice(F.array_sort(F.collect_list(F.struct(F.xxhash64("shingle").alias("hash"), "shingle"))), 1, MAX_MINHASHES)
    minhashes = (
        items.groupBy("item_id", "item_hash", "n_item").agg(least.alias("least"))
        .select("item_id", "item_hash", F.explode(F.slice("least", F.lit(1), kept)).alias("least"))
        .select("item_id", "item_hash", F.col("least.shingle").alias("shingle"))
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    shingles = texts.select("doc_id", "text_hash", F.explode(text_shingles(F.col("text"))).alias("shingle"))
    hits = _holding(shingles, staged(minhashes, "benchmark-minhashes"))
    candidates = staged(hits.select("doc_id", "text_hash").distinct(), "contamination-candidates")

    suspects = texts.join(candidates, same_text(texts, candidates), "left_semi").dropDuplicates(["doc_id", "text_hash"])
    shingles = suspects.select("doc_id", "text_hash", F.explode(text_shingles(F.col("text"))).alias("shingle"))
    found = _holding(shingles, items).groupBy("doc_id", "text_hash", "item_id", "item_hash", "n_item").agg(F.count("*").alias("n_found"))
    found = found.where(F.col("n_found") * 100 >= F.col("n_item") * MIN_PERCENT)
    return found.select(
        "doc_id", "text_hash", "item_id", "n_found", "n_item", (F.col("n_found") / F.col("n_item")).alias("containment")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a row of ``documents`` and a ``benchmark`` item that it contains."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    found = staged(find_contamination(docs, benchmark).select("doc_id", "text_hash").distinct(), "contaminated")
    found = found.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = F.xxhash64(docs["text"]).eqNullSafe(found["__hash"]) & docs["doc_id"].eqNullSafe(found["__id"])
    return docs.join(found, same, "left_anti")
