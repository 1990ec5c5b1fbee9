"""The trie against a plain-Python one over made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import conversation_trie
from quarry.llm.conversation_trie import merge_conversations
from quarry.session import session_conf

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(rows):
    turns = {c: tuple((role or "", text or "") for role, text in t or []) for c, t, _ in rows}
    members = {}
    for c, t in turns.items():
        for d in range(len(t) + 1):
            members.setdefault(t[:d], []).append(c)

    def below(node):
        return [other for other in members if other[: len(node)] == node]

    out = []
    for node, convs in members.items():
        children = [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        leaves = [other for other in below(node) if not any(x[:-1] == other and x for x in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below(node) if other)
        ends = ",".join(str(c) for c in sorted(c for c in convs if turns[c] == node))
        parent = min(members[node[:-1]]) if node else None
        out.append((len(node), min(convs), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits, merged", [(16, "true"), (2, "false")])
def test_equals_plain_trie(spark, monkeypatch, bits, merged):
    monkeypatch.setattr(conversation_trie, "ID_BITS", bits)
    dice = random.Random(12)
    rows = [(-7, None, "x"), (1000, [], "x"), (1001, [(None, None)], "x"), (1002, [("", "")], "x"), (1003, [("user", "é" * 100_000)], "x")]
    for c in range(300):
        turns = [(dice.choice(["user", "assistant"]), dice.choice(["hi", "ño", "", None])) for _ in range(dice.randrange(7))]
        rows.append((c, turns, "x"))
    rows += [(c, [("user", "copied"), ("assistant", "answer")], "x") for c in range(400, 600)]
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": merged}):  # one range, or eight
        found = merge_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
        assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_long_conversations_and_repeated_ids(spark):
    long = [("user", str(k % 7)) for k in range(3000)]
    rows = [(k, long[: 3000 - k] + [("user", "end")] * (k % 2), "x") for k in range(6)]
    found = merge_conversations(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 3001 + 3
    root = found.where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (0, 6, 1, 4)

    rows = [(1, [("a", "bc")], ""), (1, [("a", "bc")], ""), (2, [("ab", "c")], ""), (None, [("ab", "c")], "")]
    nodes = {(r.depth, r.conv_id): r for r in merge_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(nodes) == 3 and nodes[0, 1].n_convs == 4 and nodes[1, 1].n_convs == 2 and nodes[1, 1].saved_bytes == 2
    assert nodes[1, 2].n_convs == 2 and nodes[1, 2].ends_sha256 == hashlib.sha256(b"2").hexdigest()


def test_no_conversations(spark):
    assert merge_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
