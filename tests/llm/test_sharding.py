"""Shards: every row once, limits kept, and only oversized buckets split."""

from __future__ import annotations

from collections import Counter

from quarry.llm.sharding import assign_shards


def test_shards_fit_and_split_only_when_needed(spark):
    rows = [(i, "x" * (i % 50)) for i in range(3000)] + [(5000, "long" * 500)] + [(5001, "copy" * 20)] * 40 + [(None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = assign_shards(docs.repartition(3), 1000).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in found) == Counter((i, len(t or "")) for i, t in rows)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert {s: n for s, n in sizes.items() if n > 1000} == {s: 2000 for s in [next(r.shard for r in found if r.doc_id == 5000)]}
    plain = {r.shard[: r.depth] for r in found}
    assert not any(a != b and b.startswith(a) for a in plain for b in plain)
    by_bits = Counter()
    for r in found:
        for k in range(r.depth):
            by_bits[r.shard[:k]] += r.n_bytes
    assert all(n > 1000 for n in by_bits.values())  # whatever was split had to be


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, "y")], "doc_id long, text string, shard string")
    assert [(r.doc_id, r.n_bytes, r.shard, r.depth) for r in assign_shards(docs).orderBy("doc_id").collect()] == [(1, 1, "", 0), (2, 0, "", 0)]
    assert assign_shards(docs.limit(0)).collect() == []
