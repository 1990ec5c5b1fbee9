"""Phrases, counts and scores against a brute-force version, on invented texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import collocations
from quarry.llm.collocations import count_automaton, cut_ranges, document_collocations, find_collocations, unite_automata


def brute_force(rows, min_count, percent, top):
    counts = {}
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found = counts.setdefault(lang or "und", Counter())
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * covered[p] < percent * a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("min_count, percent, top, shard", [(4, 100, 2000, 2_000_000), (3, 70, 25, 500)])
def test_equals_brute_force(spark, monkeypatch, min_count, percent, top, shard):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    monkeypatch.setattr(collocations, "PENDING_STATES", shard)
    dice = random.Random(13)
    vocabulary = ["a", "The", "é😀", "|", "new", "york", "x\x00", "Übel", "cat's", "in"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", " ; "]
    rows = [
        (dice.choice(["en", "de", None]), "".join(dice.choice(vocabulary) + dice.choice(gaps) for _ in range(dice.randrange(60))))
        for _ in range(200)
    ]
    rows += [("en", None), ("en", ""), ("fr", "one two three four five six " * 3000), ("fr", "x" * 50_000)] + [("de", "new york in the")] * 40
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, rank int").repartition(3)
    found = find_collocations(docs, min_count, percent, top)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, min_count, percent, top)


def test_slices_unite_to_the_whole():
    dice = np.random.default_rng(5)
    words, joined = dice.integers(0, 9, 3000).astype(np.uint64) * np.uint64(1 << 60), dice.random(3000) < 0.8
    joined[[999, -1]] = False
    whole = count_automaton(words, joined, 3)
    halves = unite_automata([count_automaton(words[:1000], joined[:1000], 3), count_automaton(words[1000:], joined[1000:], 3)])
    for a, b in zip(whole, halves):
        assert all(np.array_equal(x, y) for x, y in zip(a, b))
    parts = [part for _, part in cut_ranges(whole, 4)]
    assert [sum(len(part[k][1]) for part in parts) for k in range(3)] == [len(labels) for _, labels, _ in whole]
    assert len(parts) > 2


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_documents_table(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("lang", "text").collect()
    assert sorted(map(tuple, document_collocations(spark, small_dir).collect())) == brute_force(docs, 100, 100, 2000)
