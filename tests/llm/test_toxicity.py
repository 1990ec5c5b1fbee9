"""Toxicity scores on invented labelled texts that the model hasn't seen."""

from __future__ import annotations

import os
import random

import numpy as np

from quarry.llm import toxicity
from quarry.llm.shingles import WordHasher


def made_up(n, seed):
    """Invented texts; every fourth one holds a made-up insult, or two harmless words in a hurtful order."""
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(dice.choices("abcdefg", k=3)) for _ in range(40)]
        at = dice.randrange(38)
        if i % 4 == 0:
            words[at : at + 2] = [["Zorgon!", "abc"], ["go", "away"]][i % 8 // 4]
        elif i % 4 == 1:
            words[at : at + 2] = ["away", "go"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(1200, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert 0 < len(model.weights) < 5000
    new = spark.createDataFrame(made_up(400, 2), "doc_id long, text string, score int")
    found = toxicity.score_toxicity(new.withColumnRenamed("score", "toxic"), model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in found]) > 0.97
    kept = toxicity.drop_toxic(new, model)
    assert kept.columns == new.columns and {r.score for r in kept.collect()} <= {0, 1}


def test_score_is_the_logistic_sum_of_distinct_features():
    texts = ["a b a b", "", "b a", "a b c " * 3]
    hasher = WordHasher(toxicity._SEPARATORS)
    weights = np.random.default_rng(0).normal(size=1 << toxicity.FEATURE_BITS).astype(np.float32)
    found = toxicity.score_texts(texts, hasher, weights, -1.0)
    for text, score in zip(texts, found):
        [(words, _)] = hasher([text])
        total = -1.0 + weights[np.unique(np.concatenate(toxicity._features(words)))].sum(dtype=float)
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-6


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "x" * 300_000, 3)], "doc_id long, text string, score int")
    none = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, none)
    assert [r.score < 0.01 for r in toxicity.score_toxicity(docs, model).collect()] == [True] * 3
    assert toxicity.drop_toxic(docs, model).count() == 3
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_documents_table(spark, small_dir):
    found = toxicity.document_toxicity(spark, small_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.count() == spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
