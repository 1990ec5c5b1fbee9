"""Quality scores on invented labelled texts that the model hasn't seen."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

from quarry.llm import quality_classifier as classifier
from quarry.llm.shingles import WordHasher


def made_up(n, seed):
    """Invented texts; a third repeat one word many times over, or are strewn with symbols."""
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(dice.choices("abcdefg", k=dice.randrange(1, 4))) for _ in range(dice.randrange(20, 80))]
        if i % 6 == 0:
            words[5:15] = [words[5]] * 10
        elif i % 6 == 1:
            words = [w + dice.choice(["", " %%", " ##"]) for w in words]
        rows.append((i, " ".join(words), int(i % 6 > 1)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    docs = spark.createDataFrame(made_up(1500, 1), "doc_id long, text string, quality int")
    model = classifier.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert 0 < len(model.weights) < 20_000
    new = spark.createDataFrame(made_up(500, 2), "doc_id long, text string, quality int")
    found = classifier.score_quality(new, model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.97


def test_score_is_the_sum_over_weighted_shares():
    texts = ["a b a b", "", "b a A", "a a a b c " * 3, "x"]
    weights = np.random.default_rng(0).normal(size=1 << classifier.FEATURE_BITS)
    found = classifier.score_texts(texts, WordHasher(fold_case=False), weights, -1.0)
    for text, score in zip(texts, found):
        [(words, bounds)] = WordHasher(fold_case=False)([text])
        counts = Counter(int(c) for _, at in classifier.ngram_features(words, bounds) for c in at)
        total = -1.0 + sum(weights[c] * (n / len(words)) ** 0.5 for c, n in counts.items())
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_repeated_words_share_one_feature_and_texts_share_none():
    features = lambda texts: [list(zip(*map(list, f))) for words in [next(WordHasher()(texts))] for f in classifier.ngram_features(*words)]
    words, pairs, triples = features(["x x", "y y", "y"])
    assert words[1][1] == words[3][1] != words[2][1] == words[4][1]
    assert [text for text, _ in pairs] == [0, 1] and triples == []


def test_balance_of_all_labels_counts(spark):
    docs = spark.createDataFrame(made_up(600, 3), "doc_id long, text string, quality int")
    few = classifier.train(docs, docs.select("doc_id", "quality"), max_examples=100)
    assert few.intercept > classifier.train(docs, docs.select("doc_id", "quality").where("doc_id < 300 OR quality = 0"), 100).intercept


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "x" * 300_000, 3)], "doc_id long, text string, score int")
    none = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")
    model = classifier.train(docs, none)
    assert [r.score > 0.99 for r in classifier.score_quality(docs, model).collect()] == [True] * 3
    assert classifier.score_quality(docs.limit(0), model).collect() == []


def test_documents_table(spark, small_dir):
    found = classifier.document_quality_scores(spark, small_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9
    assert found.count() == spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
