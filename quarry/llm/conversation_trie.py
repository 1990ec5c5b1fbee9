"""Conversations merged into a trie of shared beginnings, by truncation peeling.

Every distinct sequence of first turns is a node.  The trie is found from its
deepest level up: the nodes that survive from the level below lose their last
turn and are merged with the conversations that end at this length, which
discovers the nodes and adds up their members, children, leaves and savings at
once.

Conversations are dealt to tasks by ranges of their turns in order, so equal
beginnings are neighbours.  A task knows the whole subtree of every node but those
on the way to its first and its last conversation.  These few nodes, two chains a
task, are left open and peeled together at the end.  A beginning that very many
conversations share is therefore split like any other, and long conversations
take no more steps through the cluster than short ones.

Turns take part as hashes, so texts are read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import staged

#: Ids whose upper bits agree are listed together: up to 2 to this power in one row.
ID_BITS = 16

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NO_ID = np.iinfo(np.int64).max
_NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
_CHAIN = "array<struct<depth:long,conv_id:long,n_convs:long,n_children:long,n_leaves:long,saved_bytes:long,ends_sha256:string>>"
#: Nodes (``key`` tells those of the last peeling apart, ``parent_key`` names one of them), or a chain of open nodes.
_PEELED = f"{_NODE}, key binary, parent_key binary, path array<long>, sizes array<long>, chain {_CHAIN}"


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path``, ``sizes``: a hash of each turn's role and text, and the UTF-8 bytes of its text.

    Needs ``conv_id`` and ``turns``, a list of ``role`` and ``text`` in order.  A
    NULL role or text is empty, and NULL turns are none.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.xxhash64(role(t), text(t))).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many first turns two paths share."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    return int(other[0]) if len(other) else n


def _prefix_keys(path: np.ndarray) -> list[bytes]:
    """A name for every node on the way to the end of a path, from the root on."""
    seen = hashlib.blake2b(digest_size=16)
    keys = [seen.digest()]
    for turn in path:
        seen.update(turn.tobytes())
        keys.append(seen.digest())
    return keys


def peel(paths: list[np.ndarray], sizes: list[np.ndarray], given: pd.DataFrame, whole: bool) -> Iterator[pd.DataFrame]:
    """The nodes of a trie of distinct ``paths`` in lexicographic order.

    ``given`` holds what is known at the nodes on these paths: ``row`` and
    ``depth`` say where, the other columns are sums without the children that
    the paths show.  Unless these are the ``whole`` trie, the nodes of the first
    and the last path stay open and come back as chains.
    """
    lengths = np.array([len(p) for p in paths])
    shared = np.array([0, *(_common(a, b) for a, b in pairwise(paths))])
    by_length = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
    given = {depth: rows for depth, rows in given.groupby("depth")}
    edges = [] if whole else sorted({0, len(paths) - 1})
    keys = {row: _prefix_keys(paths[row]) for row in (range(len(paths)) if whole else edges)}
    chains = {row: [] for row in edges}
    found, below = [], None
    first = np.empty(0, int)
    for depth in range(lengths.max(), -1, -1):
        # Strip the last turn of what is left, and merge it with the paths that end here.
        active = np.sort(np.concatenate([first, by_length[ends[depth] : ends[depth + 1]]]))
        starts = shared[active] < depth
        starts[0] = True
        first = active[starts]
        node_of = lambda rows: np.searchsorted(first, rows, side="right") - 1
        sums, least, digests = np.zeros((len(first), 4), np.int64), np.full(len(first), _NO_ID), np.full(len(first), None, object)
        if depth in given:
            here = given[depth]
            node = node_of(here["row"].to_numpy())
            np.add.at(sums, node, here[_SUMS].to_numpy(np.int64))
            np.minimum.at(least, node, here["conv_id"].to_numpy(np.int64))
            ended = here["ends_sha256"].notna().to_numpy()
            digests[node[ended]] = here["ends_sha256"].to_numpy(object)[ended]
        if below is not None:
            node = node_of(below["row"].to_numpy())
            np.add.at(sums, node, below[_SUMS].to_numpy() * [1, 0, 1, 1] + [0, 1, 0, 0])
            np.minimum.at(least, node, below["conv_id"].to_numpy())

        opened = np.zeros(len(first), bool)
        names = np.full(len(first), None, object)
        for row in edges:
            if lengths[row] >= depth and not opened[node := node_of(row)]:
                opened[node], names[node] = True, keys[row][depth]
                chains[row].append((depth, least[node], *sums[node], digests[node]))
        if below is not None:
            node = node_of(below["row"].to_numpy())
            below["parent_conv_id"] = np.where(opened[node], _NO_ID, least[node])
            below["parent_key"] = names[node]
            found.append(below)
        if depth:
            sums[:, 3] += (sums[:, 0] - 1) * np.array([sizes[row][depth - 1] for row in first])
        sums[:, 2] = np.maximum(sums[:, 2], 1)
        below = pd.DataFrame(sums, columns=_SUMS).assign(row=first, depth=depth, conv_id=least, ends_sha256=digests)
        below["key"] = [keys[row][depth] for row in first] if whole else None
        below = below[~opened]
    found.append(below.assign(parent_conv_id=_NO_ID, parent_key=None))
    nodes = pd.concat(found, ignore_index=True)
    for c in ("conv_id", "parent_conv_id"):
        nodes[c] = nodes[c].astype("Int64").mask(nodes[c] == _NO_ID)
    names = ["depth", "conv_id", *_SUMS, "ends_sha256"]
    rows = [{"path": paths[r], "sizes": sizes[r], "chain": [dict(zip(names, c)) for c in chain]} for r, chain in chains.items()]
    columns = [part.split()[0] for part in _PEELED.split(", ")]
    for part in (nodes, pd.DataFrame(rows)):
        if len(part):
            yield part.assign(**{c: None for c in columns if c not in part})[columns]


def _peel_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peel the conversations of one range; rows of equal turns follow one another, their ids in ascending order."""
    paths, sizes, ended, digests = [], [], [], []
    for batch in batches:
        for path, size, ids, n, least in zip(batch["path"], batch["sizes"], batch["ids"], batch["n_convs"], batch["conv_id"]):
            if paths and np.array_equal(path, paths[-1]):
                digests[-1].update(b"," if ended[-1][1] != _NO_ID and ids else b"")
                ended[-1] = (ended[-1][0] + n, min(ended[-1][1], least))
            else:
                paths.append(path)
                sizes.append(size)
                ended.append((n, least))
                digests.append(hashlib.sha256())
            digests[-1].update(ids.encode())
    if paths:
        given = pd.DataFrame(ended, columns=["n_convs", "conv_id"])
        given = given.assign(row=given.index, depth=[len(p) for p in paths], n_children=0, n_leaves=0, saved_bytes=0)
        yield from peel(paths, sizes, given.assign(ends_sha256=[d.hexdigest() for d in digests]), whole=False)


def _peel_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peel the open nodes of all ranges."""
    rows = [row for batch in batches for row in batch.itertuples(index=False)]
    if rows:
        given = [{"row": k, **node} for k, row in enumerate(rows) for node in row.chain]
        yield from peel([r.path for r in rows], [r.sizes for r in rows], pd.DataFrame(given), whole=True)


def merge_conversations(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``turns``: a list of ``role`` and ``text``), one row per node.

    ``conv_id`` is the smallest id of the node's members, the conversations that
    start with its turns; ``depth`` the number of these turns; ``parent_conv_id``
    the ``conv_id`` of the node one turn shorter, NULL for the root, which has no
    turns.  ``n_convs`` counts the members, ``n_children`` the nodes one turn
    longer, ``n_leaves`` the nodes without children at or below this one.
    ``saved_bytes`` is the text that a cache of shared beginnings saves at or
    below it: all members but one, times the bytes of a node's last text.
    ``ends_sha256`` is a checksum of the members without further turns: their ids
    in ascending order, in decimal and joined by commas.

    NULL turns are none, a NULL role or text is empty.  Each row is a member,
    also if its id is repeated or NULL (which no list of ids shows).  Without rows there are no nodes.
    Other columns are ignored.  A task holds the hashed turns of its range.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    block = F.shiftright("conv_id", ID_BITS).alias("block")
    blocks = conversation_paths(conversations).groupBy("path", "sizes", block).agg(
        ids.alias("ids"), F.count("*").alias("n_convs"), F.coalesce(F.min("conv_id"), F.lit(int(_NO_ID))).alias("conv_id")
    )
    blocks = staged(blocks, "conversation-ends")
    ranges = blocks.repartitionByRange("path").sortWithinPartitions("path", "block").drop("block")
    peeled = staged(ranges.mapInPandas(_peel_range, _PEELED), "conversation-ranges")
    chains = peeled.where("chain IS NOT NULL").select("path", "sizes", "chain").coalesce(1).sortWithinPartitions("path")
    last = staged(chains.mapInPandas(_peel_chains, _PEELED), "conversation-chains")

    above = last.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = peeled.where("chain IS NULL").join(above, "parent_key", "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [part.split()[0] for part in _NODE.split(", ")]
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.select(columns).union(last.select(columns)).withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))
