"""Contamination against exact shingle containment in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import decontamination
from quarry.llm.decontamination import drop_contaminated, find_contamination


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("block", [500_000, 70])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "LOOKUP_ROWS", block)
    dice = random.Random(8)

    def words(n):
        return ["".join(dice.choices("abcdé", k=4)) for _ in range(n)]

    items = [(i, " ".join(words(n))) for i, n in enumerate([5, 8, 12, 20, 30, 60, 150, 3])] + [(90, None), (91, "")]
    docs = []
    for i in range(120):
        item = (items[i % 7][1]).split()
        for _ in range(dice.randrange(5)):  # some copies are damaged too much
            item[dice.randrange(len(item))] = "zzzz"
        docs.append((i, " ".join(words(dice.randrange(400)) + item + words(30)).replace(" ", ", ", 9).upper()))
    docs += [(200, items[7][1]), (201, None), (202, ""), (203, "filler " * 30_000 + items[4][1])]
    want = set()
    for d, text in docs:
        for i, item in items:
            shared = len(shingles(text) & shingles(item))
            if shared and shared * 100 >= 80 * len(shingles(item)):
                want.add((d, i, shared, len(shingles(item))))
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.n_found, r.n_item) for r in found.collect()} == want
    assert 20 < len(want) < 120


def test_odd_rows(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame(
        [(1, f"x {item} y", 1), (1, f"x {item} y", 1), (1, "clean", 2), (None, item, 3), (None, None, 4), (None, "clean", 5)],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame([(7, item, 0), (7, item, 0)], "item_id long, text string, doc_id int")
    found = find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.containment) for r in found) == [(0, 7, 1.0), (1, 7, 1.0)]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.item_id for r in kept.collect()) == [2, 4, 5]
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_items_without_an_id_or_with_a_shared_one(spark):
    texts = ["one two three four five six seven", "a b c d e f g h i j k l m n", "red green blue black white grey"]
    docs = spark.createDataFrame([(k, f"x y z {text} x y z", 0) for k, text in enumerate(texts)] + [(9, "clean", 0)], "doc_id long, text string, item_hash int")
    benchmark = spark.createDataFrame([(None, texts[0]), (5, texts[1]), (5, texts[2]), (5, texts[2])], "item_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(0, None, 1.0), (1, 5, 1.0), (2, 5, 1.0)]
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [9]
