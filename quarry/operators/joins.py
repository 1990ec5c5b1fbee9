"""Lookup joins.

Spark picks the strategy by the dimension's size in bytes: a small one is
broadcast, beyond the session's threshold both sides are shuffled and AQE
splits skewed keys (one district or city may hold a large share of facts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import pad_key

def join_padded_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    width: int = 3,
    padded_name: str = "format_district",
) -> DataFrame:
    """Left outer join where only the dimension key is zero-padded to ``width``.

    The padded key is added to the dimension as ``padded_name`` and kept in the
    output.  Longer keys are cut to ``width`` characters, so ``'Headquarters'``
    becomes ``'Hea'``.
    """
    keyed = dim.withColumn(padded_name, pad_key(dim_key, width))
    return fact.join(keyed, fact[fact_key] == keyed[padded_name], "left_outer")


def enrich_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    keep: dict[str, str],
    width: int = 3,
    padded_name: str = "format_district",
) -> DataFrame:
    """Attach selected dimension columns to every fact row.

    The dimension is projected to its key and the ``keep`` columns (renamed
    ``{source: output}``) before the join, so no dimension column can collide
    with or shadow a fact column, and address-like columns never travel.
    """
    projected = dim.select(
        F.col(dim_key).alias("__dim_key"), *[F.col(src).alias(dst) for src, dst in keep.items()]
    )
    joined = join_padded_key(fact, projected, fact_key, "__dim_key", width, padded_name)
    return joined.drop("__dim_key")
