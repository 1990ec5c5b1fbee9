"""From raw documents to training sequences.

Each stage gets what the one before kept, as a Parquet table, and all but the
last return the columns of ``documents``:

1. toxic documents go,
2. one document of each group of near duplicates stays,
3. documents that contain benchmark items go,
4. secrets are blanked out,
5. what is left is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import default_tokenizer, pack_documents
from quarry.llm.secrets import redact_secrets
from quarry.llm.tables import staged
from quarry.llm.toxicity import drop_toxic, train_on_tables
from quarry.sources.files import read_table

#: Documents count as near duplicates from this similarity on, in hundredths.
NEAR_PERCENT = 80


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by a model of the labels under ``sf_dir``.  NULL and empty texts stay."""
    return drop_toxic(docs, train_on_tables(spark, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group.  Texts without words stay."""
    return drop_near_duplicates(docs, NEAR_PERCENT)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an item of the ``benchmark`` table under ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all token sequences, with their ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
