"""Near-duplicate groups against all pairs of word-shingle sets in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import near_duplicates
from quarry.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def made_up_documents():
    """Invented texts: a hot group of edited copies, exact copies, short and empty ones."""
    dice = random.Random(5)

    def word():
        return "".join(dice.choices("abcdeé", k=4))

    base = [word() for _ in range(300)]
    rows = []
    for _ in range(150):
        copy = list(base)
        for _ in range(dice.randrange(8)):
            copy[dice.randrange(300)] = word()
        rows.append(" ".join(copy))
    rows += [" ".join(word() for _ in range(dice.randrange(1, 60))) for _ in range(60)]
    rows += [rows[170].upper().replace("É", "é"), rows[170] + "\n", "one two", "ONE\ttwo ", "one", "", None, " \n", "a b c d e"]
    return list(enumerate(rows, start=10))


@pytest.mark.parametrize("block", [2000, 40])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_documents()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_lower_limit_links_more(spark):
    dice = random.Random(8)
    rows = []
    for i in range(40):  # invented texts; the second has 49 of the first one's 60 shingles: a similarity of 0.82
        words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(64)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:53]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (85, 80):
        found = near_duplicate_groups(docs, percent)
        assert {tuple(r) for r in found.collect()} == brute_force(rows, percent)
    assert drop_near_duplicates(docs).count() == 80
    assert corpus_pipeline.remove_near_duplicates(spark, docs, "").count() == 40


def test_bands_keep_the_chance_of_a_miss():
    assert [near_duplicates.bands_needed(p) for p in (100, 85, 80)] == [1, 8, 11]
    with pytest.raises(ValueError):
        near_duplicates.bands_needed(0)


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(1, text, "x"), (1, text, "x"), (1, "other text", "y"), (None, text, None), (3, text, "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bands string").withColumnRenamed("bands", "set_hash")
    found = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted(
        [(1, 2, 1, True)] * 2 + [(1, 1, 1, True), (None, 2, 1, False), (3, 2, 1, False), (None, 0, None, True)], key=str
    )
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 1]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_edited_copies_are_compared_with_few_others(spark):
    """Members that their leader's group already holds meet nobody else; the others meet every member."""
    dice = random.Random(4)  # made-up sets: 300 near copies, 5 strangers
    base = dice.sample(range(1, 1 << 40), 200)
    sets = {k: np.unique(np.array(base[: 199 - k % 5] + [k], np.uint64)) for k in range(300)}
    sets |= {k: np.array(dice.sample(range(1, 1 << 40), 50), np.uint64) for k in range(1000, 1005)}
    followers = spark.createDataFrame([(0, k) for k in sets], "leader long, set_hash long")
    rows = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in sets.items()], "set_hash long, shingles binary")
    first, second = near_duplicates.comparisons(followers, block=50)
    assert first.count() == 305 + first.select("block").distinct().count() - 1  # each set once, the leader in every block
    links = near_duplicates.compare(first, rows, 85).cache()
    assert {r.a for r in links.where("apart").collect()} == set(range(1000, 1005))
    dealt = second(links)
    assert dealt.where("seeks").select("set_hash").distinct().count() == 5
    assert dealt.where("NOT seeks").count() == 305
    assert second(links.where("NOT apart")).count() == 0


def test_rows_are_chosen_by_id_and_text(spark):
    words = [f"word{k}" for k in range(60)]
    text, near, other = " ".join(words), " ".join(words[:-1] + ["end"]), "quite another text that has nothing in common with them"
    rows = [(None, text), (None, near), (5, near), (5, text), (7, text), (5, other), (None, other), (None, "alone it stays here"), (None, None), (None, None)]
    found = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = [tuple(r) for r in found.collect()]
    assert len(kept) == 5 and kept.count((None, None)) == 2
    assert (5, other) in kept and (None, "alone it stays here") in kept and ((5, text) in kept) != ((5, near) in kept)
