"""Groups of nearly equal documents: MinHash with tensored banding.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.85, or another threshold; a group is everything that
links connect.

1. Every text becomes its shingle set, and 32 minhashes of it.  Documents with
   equal sets are one *set* from here on, so copies cost nothing more.
2. The minhashes form two collections of eight pairs.  Each of the 64 table
   keys combines a pair of the first with a pair of the second collection: 64
   tables of four hashes for 32 hashes rather than 256.  Two sets at the
   threshold share no key with a probability of 7 in 100,000.  Lower thresholds
   take more pairs, so that they miss no more: eleven of them at 0.80.
3. Per table key, every set follows the smallest one with that key.  The
   followers of one leader hold every pair that shares a key, at one row per
   follower rather than per pair.
4. The followers of a leader are compared exactly, on their full shingle sets.
   Many followers are dealt to blocks, each with the leader.  Those connected
   with the leader there are in one group already and need not meet across
   blocks; only the others are then compared with every follower.  Each task
   returns only the links that connect its groups.
5. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import WordHasher, mix, shingle_sets
from quarry.llm.tables import staged
from quarry.operators.components import connected_components
from quarry.sources.files import read_table

#: Linked from this similarity on, in hundredths, unless the caller names another.
MIN_PERCENT = 85
#: Chance at most that two sets at the threshold share no key.
MAX_MISSED = 7.1e-5
#: Followers of one leader that a task compares with each other, about.
BLOCK = 2000
#: Columns of the membership matrix held at a time when sets are compared.
COLUMNS = 4096
#: Texts whose shingle sets a task holds at a time.
PIECE = 500


def bands_needed(percent: int) -> int:
    """Pairs of minhashes in each of the two collections, for sets linked from ``percent`` on."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    bands = 1
    while 1 - (1 - (1 - (percent / 100) ** 2) ** bands) ** 2 > MAX_MISSED:
        bands += 1
    return bands


def _multipliers(bands: int) -> np.ndarray:
    """Odd constants, one for each minhash."""
    return np.random.default_rng(3).integers(1, 1 << 63, 4 * bands, dtype=np.uint64) | np.uint64(1)


def _set_hash(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole shingle set."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles + np.uint64(1)), keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _bands(shingles: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """The pairs of minhashes of both collections, each hashed to one value."""
    least = np.full(len(odd), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), COLUMNS):
        np.minimum(least, (shingles[at : at + COLUMNS] * odd[:, None]).min(axis=1), out=least)
    return mix(mix(least[0::2]) + least[1::2]).view(np.int64)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time: shingle sets take several times the memory of their texts."""
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            yield batch.iloc[at : at + PIECE]


def _sketch(batches: Iterator[pd.DataFrame], bands: int) -> Iterator[pd.DataFrame]:
    hasher, odd = WordHasher(), _multipliers(bands)
    for batch in _pieces(batches):
        rows = [
            (len(s), _set_hash(s), _bands(s, odd)) if len(s) else (0, None, None)
            for s in shingle_sets(hasher, batch["text"].fillna(""))
        ]
        out = pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands"], dtype=object)
        out.insert(0, "doc_id", batch["doc_id"].array)
        out.insert(1, "text_hash", batch["text_hash"].array)
        yield out


def _member_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The full shingle set of each document; rows whose id stands for another text go."""
    hasher = WordHasher()
    for batch in _pieces(batches):
        sets = list(shingle_sets(hasher, batch["text"].fillna("")))
        found = np.array([_set_hash(s) if len(s) else 0 for s in sets], np.int64)
        same = found == batch["set_hash"].to_numpy()
        yield pd.DataFrame({"set_hash": found[same], "shingles": [s.tobytes() for s, ok in zip(sets, same) if ok]})


def linked(sets: list[np.ndarray], percent: int, seeking: np.ndarray) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union with those at the places ``seeking``, as a Boolean matrix.

    It has a row for each of ``seeking`` and a column for each set.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1  # what only one set holds adds to no intersection
    column = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], column[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(seeking), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(token, [at, at + COLUMNS])
        member = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - at)), np.float32)
        member[owner[lo:hi], token[lo:hi] - at] = 1
        common += (member if len(seeking) == len(sets) else member[seeking]) @ member.T
    near = (100 + percent) * common >= percent * (sizes[seeking, None] + sizes[None, :])
    near[np.arange(len(seeking)), seeking] = True
    return near


def _links(group: pa.Table, percent: int) -> pa.Table:
    """Each set with the smallest one that it is connected with inside this task, if that is another or not the leader."""
    names = group["set_hash"].to_numpy()
    seeks = np.unique(names[group["seeks"].to_numpy(zero_copy_only=False)])
    names, first = np.unique(names, return_index=True)
    raw = group["shingles"]
    sets = [np.frombuffer(raw[int(i)].as_py(), np.uint64) for i in first]
    near = linked(sets, percent, np.searchsorted(names, seeks))
    root = np.arange(len(sets))
    left = np.ones(len(seeks), bool)
    while left.any():
        new, reached = np.flatnonzero(left)[:1], np.zeros(len(sets), bool)
        while len(new):
            left[new] = False
            fresh = near[new].any(axis=0) & ~reached
            reached |= fresh
            new = np.flatnonzero(left & near[:, fresh].any(axis=1))
        root[reached] = np.flatnonzero(reached)[0]
    leader = group["leader"][0].as_py()
    apart = names[root] != leader
    told = apart | (root != np.arange(len(sets)))
    return pa.table({"leader": np.full(told.sum(), leader), "a": names[told], "b": names[root[told]], "apart": apart[told]})


def comparisons(followers: DataFrame, block: int) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Which sets meet in which task: first in blocks, each with the leader, then those still apart from it with all.

    The second part is a function of what :func:`compare` returns for the
    first.  In a task, sets that ``seek`` are compared with all others there.
    """
    blocks = followers.groupBy("leader").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("set_hash"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = followers.join(blocks, "leader")
    first = placed.select(
        "leader",
        F.explode(F.when(F.col("set_hash") == F.col("leader"), everywhere).otherwise(F.array(mine))).alias("block"),
        F.lit(0).alias("part"),
        "set_hash",
        F.lit(True).alias("seeks"),
    )

    def second(found: DataFrame) -> DataFrame:
        large = blocks.where("blocks > 1")
        apart = found.where("apart").select("leader", F.col("a").alias("set_hash")).join(large, "leader")
        parts = apart.groupBy("leader").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("set_hash", F.lit(1)), F.col("parts")).cast("int")
        seeking = apart.join(parts, "leader").select(
            "leader", F.explode(everywhere).alias("block"), part.alias("part"), "set_hash", F.lit(True).alias("seeks")
        )
        others = placed.join(parts, "leader").select(
            "leader",
            mine.alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            "set_hash",
            F.lit(False).alias("seeks"),
        )
        return seeking.union(others)

    return first, second


def compare(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets dealt to each task: links from ``a`` to ``b``, and whether ``a`` is ``apart`` from the leader."""
    tasks = dealt.join(sets, "set_hash").groupBy("leader", "block", "part")
    return tasks.applyInArrow(lambda group: _links(group, percent), "leader long, a long, b long, apart boolean")


def _grouped_rows(docs: DataFrame, percent: int) -> DataFrame:
    """Every row's ``doc_id``, ``text_hash``, ``n_shingles``, its group's ``root``, and ``component_id``, the smallest id there.

    ``root`` is NULL for texts without words.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")
    )
    n_bands = bands_needed(percent)
    sketches = docs.mapInPandas(
        lambda batches: _sketch(batches, n_bands), "doc_id long, text_hash long, n_shingles long, set_hash long, bands array<long>"
    )
    rows = staged(sketches, "sketches")
    some = rows.where("set_hash IS NOT NULL")

    distinct = some.groupBy("set_hash").agg(F.first("bands").alias("bands"))
    first, second = F.slice("bands", 1, n_bands), F.slice("bands", n_bands + 1, n_bands)
    tensored = F.transform(first, lambda x, i: F.transform(second, lambda y, j: F.xxhash64(x, y, i, j)))
    keys = distinct.select("set_hash", F.explode(F.flatten(tensored)).alias("key"))
    leaders = keys.groupBy("key").agg(F.min("set_hash").alias("leader"), F.max("set_hash").alias("last"))
    leaders = leaders.where("leader <> last").select("key", "leader")
    followers = staged(keys.join(leaders, "key").select("leader", "set_hash").distinct(), "followers")

    ids = some.groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))

    def sets_of(members: DataFrame) -> DataFrame:
        return docs.join(members, "doc_id").mapInPandas(_member_sets, "set_hash long, shingles binary")

    first, second = comparisons(followers, BLOCK)
    members = followers.select("set_hash").distinct().join(ids, "set_hash")
    near_leader = staged(compare(first, sets_of(members), percent), "links")
    rest = staged(second(near_leader), "apart")
    # Once written, this short list is known to be one, and the texts need no shuffle to meet it.
    few = staged(rest.select("set_hash").distinct().join(ids, "set_hash"), "members")
    links = near_leader.union(compare(rest, sets_of(few), percent)).select("a", "b")

    roots = connected_components(links)
    component = (
        ids.join(roots, F.col("set_hash") == F.col("node"), "left")
        .select("set_hash", "doc_id", F.coalesce("root", "set_hash").alias("root"))
    )
    least = component.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = component.join(least, "root").select("set_hash", "root", "component_id")
    return rows.join(component, "set_hash", "left").select("doc_id", "text_hash", "n_shingles", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs``.

    Documents are linked from a similarity of ``percent`` hundredths on.  Needs
    the columns ``doc_id`` and ``text``; others are ignored.  Words are
    separated by white space and A-Z counts as a-z.  ``component_id`` is the
    smallest id of the group and ``kept`` marks the document that has it.  A
    text of under five words is one shingle; a NULL or empty text has none and
    forms a group of its own.  Repeated rows are members of one group, each
    with its own result row.  A row without an id is matched by equal shingles
    only; it isn't kept, unless no member of its group has an id.
    """
    found = _grouped_rows(docs, percent)
    group = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table; see :func:`near_duplicate_groups`."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Documents are linked from a similarity of ``percent`` hundredths on.  Rows
    are told apart by id and text: where several texts share the smallest id, one
    of them stays, and a document without an id stays only if its group has none
    with one.  Of repeated rows (equal in id and text) one stays.  Texts without
    words all stay.
    """
    found = _grouped_rows(docs, percent).where("root IS NOT NULL")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = rows.groupBy("root").agg(F.min(place).alias("first"))
    judged = rows.join(first, "root").select("doc_id", "text_hash", "n", place.eqNullSafe(F.col("first")).alias("kept"))
    special = staged(judged.where("n > 1 OR NOT kept"), "near-duplicates").withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = F.xxhash64(docs["text"]).eqNullSafe(F.col("__hash")) & docs["doc_id"].eqNullSafe(F.col("__id"))
    repeated = docs.join(special.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(special, same, "left_anti").unionByName(repeated).select(docs.columns)
