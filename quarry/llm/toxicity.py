"""Toxic texts: logistic regression over hashed word n-grams, trained with FTRL-proximal.

A text's features are the words it contains, its word pairs, and its pairs with
one word left out between them, each hashed to one of about a million
coordinates.  FTRL-proximal gives every coordinate its own learning rate and
leaves coordinates without enough evidence at exactly zero, so the model that
travels to the tasks is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import WordHasher, mix
from quarry.sources.files import read_table

#: Labelled texts of each class to learn from, at most.
MAX_EXAMPLES = 4000
#: Features are hashed to this many bits.
FEATURE_BITS = 20

#: ASCII characters that are no part of a word; everything beyond ASCII counts as a letter.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def _features(words: np.ndarray) -> list[np.ndarray]:
    """Per kind (word, pair, pair around a gap), the coordinate of the feature that starts at each word."""
    shift = np.uint64(64 - FEATURE_BITS)
    pair = mix(words[:-1] * np.uint64(3) + words[1:])
    around = mix(words[:-2] * np.uint64(5) + words[2:])
    return [(x >> shift).astype(np.int32) for x in (words, pair, around)]


@dataclass
class ToxicityModel:
    """The coordinates with a weight, their weights, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, np.float32)
        out[self.coordinates] = self.weights
        return out


def fit(
    examples: Sequence[tuple[np.ndarray, int]],
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 5.0,
    l2: float = 0.0,
    passes: int = 10,
) -> ToxicityModel:
    """Learn from (distinct coordinates, 0 or 1) pairs.  Without examples nothing counts as toxic.

    Both classes weigh the same altogether, up to a factor of four for one text.
    """
    if not examples:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), -50.0)
    always = 1 << FEATURE_BITS  # the intercept, a feature of every text that L1 leaves alone
    z, n = np.zeros(always + 1), np.zeros(always + 1)

    def weights(at):
        bound = np.where(at == always, 0.0, l1)
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - bound, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    toxic = sum(label for _, label in examples)
    weight = np.sqrt(np.clip((len(examples) - toxic) / max(toxic, 1), 1 / 4, 4))
    dice = np.random.default_rng(6)
    rows = [(np.append(features, always), label) for features, label in examples]
    for _ in range(passes):
        for k in dice.permutation(len(rows)):
            at, label = rows[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (weight if label else 1 / weight)
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(np.arange(always + 1))
    used = np.flatnonzero(w[:-1])
    return ToxicityModel(used.astype(np.int32), w[used].astype(np.float32), float(w[-1]))


def _example_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(_SEPARATORS)
    for batch in batches:
        found = []
        for words, bounds in hasher(batch["text"].fillna("")):
            for start, end in zip(bounds[:-1], bounds[1:]):
                found.append(np.unique(np.concatenate(_features(words[start:end]))).tobytes())
        yield pd.DataFrame({"features": found, "toxic": batch["toxic"]})


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most ``max_examples`` texts of each class are used, picked by a hash of
    the id; the rest of the labels changes nothing.
    """
    ids = [
        labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        for kind in (0, 1)
    ]
    picked = docs.select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id").select("text", "toxic")
    rows = picked.mapInPandas(_example_features, "features binary, toxic int").limit(2 * max_examples).collect()
    rows.sort(key=lambda r: (r.toxic, bytes(r.features)))
    return fit([(np.frombuffer(r.features, np.int32), r.toxic) for r in rows])


def score_texts(texts: Sequence[str], hasher: WordHasher, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Each text's probability of being toxic; every distinct feature counts once."""
    scores = []
    for words, bounds in hasher(texts):
        total = np.full(len(bounds) - 1, intercept)
        found = []
        for reach, coordinates in enumerate(_features(words)):
            at = np.flatnonzero(weights[coordinates])
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + reach < bounds[text + 1]  # not into the next text
            found.append(text[whole].astype(np.int64) << FEATURE_BITS | coordinates[at[whole]])
        found = np.unique(np.concatenate(found))
        np.add.at(total, found >> FEATURE_BITS, weights[found & ((1 << FEATURE_BITS) - 1)])
        scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(scores) if scores else np.empty(0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher for texts likelier toxic.

    Whole texts are scored.  A NULL or empty text gets the score of a text
    without features.  A column of that name is replaced.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, weights = WordHasher(_SEPARATORS), model.dense()
        for texts in batches:
            yield pd.Series(score_texts(texts.fillna(""), hasher, weights, model.intercept))

    return docs.withColumn(score, scores(F.col(text)))


def _is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the ids, by a checksum; their labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learn from ``documents`` and ``labels``, without the held-out fifth of the ids."""
    labels = read_table(spark, data_dir, "labels").where("doc_id IS NOT NULL").where(~_is_held_out())
    return train(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` for every row of ``documents``.

    ``held_out`` marks the ids whose labels the model never saw; ``predicted``
    is 1 from a score of 0.5 on.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on_tables(spark, data_dir)).select("doc_id", _is_held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more."""
    return score_toxicity(docs.withColumn("__row", F.struct(*docs.columns)), model, score="__score").where("__score < 0.5").select("__row.*")
