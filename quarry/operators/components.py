"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.sinks import staged


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """Point every neighbour ``b`` of a node ``a``, and ``a`` itself, to the smallest of them all."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: each node of the edges ``a``, ``b`` and the smallest node it can reach.

    Alternates two steps until nothing changes: nodes hand their larger
    neighbours, then their smaller ones, to the smallest neighbour.  The number
    of edges never grows and the number of steps is logarithmic.  A node with
    very many edges is reduced by a partial minimum before the shuffle, and the
    join back is an ordinary one that Spark can split.  Edges with a NULL end
    and loops are ignored; no edges give no rows.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _towards_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_minimum(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = staged(small, "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
