"""Quality of texts: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader updates.

A text's features are its words, pairs and triples of words as they stand
between white space, each hashed to one of about a million coordinates.  A word
that repeats the one before it counts as a sign of its own, whatever the word.
The value of a feature is the root of its share in the text, so long texts
don't outweigh short ones.  The updates keep coordinates without enough evidence
at exactly zero; a text is scored by the sparse dot product of its features with
the weights that are left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import WordHasher, mix
from quarry.sources.files import read_table

#: Labelled texts of each class to learn from, at most.
MAX_EXAMPLES = 3000
#: Features are hashed to this many bits.
FEATURE_BITS = 20
#: Texts with this score or more count as good.
GOOD = 0.7

_REPEATED = np.uint64(0x5EED)
_ALWAYS = 1 << FEATURE_BITS  # the intercept, a feature that every text has


def ngram_features(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of one, two and three words: the text of each, and its coordinate.

    ``words`` are the hashes of consecutive texts' words and ``bounds`` the
    places where texts begin and end in them.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    signs = np.where(again, _REPEATED, words)
    code = np.zeros(len(words), np.uint64)
    for n in range(3):
        code = mix(code[: max(len(signs) - n, 0)] * np.uint64(3) + signs[n:])
        inside = text[: len(code)] == text[n:]
        yield text[: len(code)][inside], (code[inside] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _shares(text: np.ndarray, coordinates: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, coordinate) pairs in order, and the root of each one's share in its text."""
    found, counts = np.unique(text << FEATURE_BITS | coordinates, return_counts=True)
    text = found >> FEATURE_BITS
    return text, found & (_ALWAYS - 1), np.sqrt(counts / sizes[text])


@dataclass
class QualityModel:
    """The coordinates with a weight, their weights, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(_ALWAYS)
        out[self.coordinates] = self.weights
        return out


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 0.5,
    l2: float = 0.01,
    passes: int = 8,
) -> QualityModel:
    """Learn from (coordinates, values, 0 or 1) triples.  Without examples every text counts as good.

    Each step moves to the weights that would have served all gradients so far
    best, given both penalties.  The intercept is free of them.
    """
    if not examples:
        return QualityModel(np.empty(0, np.int64), np.empty(0), 10.0)
    pull, squares = np.zeros(_ALWAYS + 1), np.zeros(_ALWAYS + 1)
    penalty = np.full(_ALWAYS + 1, l1)
    penalty[_ALWAYS] = 0

    def leader(at: np.ndarray) -> np.ndarray:
        beyond = np.maximum(np.abs(pull[at]) - penalty[at], 0)
        return -np.sign(pull[at]) * beyond / ((beta + np.sqrt(squares[at])) / alpha + l2)

    rows = [(np.append(at, _ALWAYS), np.append(values, 1.0), label) for at, values, label in examples]
    order = np.random.default_rng(11)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values, label = rows[k]
            weights = leader(at)
            gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
            grown = squares[at] + gradient**2
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * weights
            squares[at] = grown
    weights = leader(np.arange(_ALWAYS + 1))
    used = np.flatnonzero(weights[:-1])
    return QualityModel(used, weights[used], float(weights[-1]))


def _example_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(fold_case=False)
    for batch in batches:
        coordinates, values = [], []
        for words, bounds in hasher(batch["text"].fillna("")):
            text, at = map(np.concatenate, zip(*ngram_features(words, bounds)))
            text, at, value = _shares(text, at, np.diff(bounds))
            cuts = np.searchsorted(text, np.arange(1, len(bounds) - 1))
            coordinates += [part.astype(np.int32).tobytes() for part in np.split(at, cuts)]
            values += [part.astype(np.float32).tobytes() for part in np.split(value, cuts)]
        yield pd.DataFrame({"coordinates": coordinates, "features": values, "quality": batch["quality"].array})


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    At most ``max_examples`` texts of each class are used, picked by a hash of
    the id.  Of the other labels only their number counts: the intercept moves
    from the classes' balance among the picked texts to that of all labels.
    """
    ids = [
        labels.where(F.col("quality") == kind)
        .select("doc_id", F.lit(kind).alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for kind in (0, 1)
    ]
    picked = docs.select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id").select("text", "quality")
    features = picked.mapInPandas(_example_features, "coordinates binary, features binary, quality int")
    rows = features.limit(2 * max_examples).collect()
    rows.sort(key=lambda r: (r.quality, bytes(r.coordinates), bytes(r.features)))
    model = fit([(np.frombuffer(r.coordinates, np.int32), np.frombuffer(r.features, np.float32), r.quality) for r in rows])
    picked = np.bincount([r.quality for r in rows], minlength=2)
    known = {r["quality"]: r["count"] for r in labels.where("quality IN (0, 1)").groupBy("quality").count().collect()}
    if picked.all():
        model.intercept += float(np.log(known[1] / picked[1]) - np.log(known[0] / picked[0]))
    return model


def score_texts(texts: Sequence[str], hasher: WordHasher, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Each text's probability of being good: a sparse dot product of features and weights."""
    scores = []
    for words, bounds in hasher(texts):
        weighted = []
        for text, at in ngram_features(words, bounds):
            some = weights[at] != 0
            weighted.append((text[some], at[some]))
        text, at, values = _shares(*map(np.concatenate, zip(*weighted)), np.diff(bounds))
        total = intercept + np.bincount(text, values * weights[at], len(bounds) - 1)
        scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(scores) if scores else np.empty(0)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher for likelier good texts.

    Whole texts are scored.  A NULL or empty text gets the score of a text
    without features.  A column of that name is replaced.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, weights = WordHasher(fold_case=False), model.dense()
        for texts in batches:
            yield pd.Series(score_texts(texts.fillna(""), hasher, weights, model.intercept))

    return docs.withColumn(score, scores(F.col(text)))


def _is_held_out() -> Column:
    """A quarter of the ids, by a checksum; their labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` for every row of ``documents``.

    Learns from the ``labels`` table without the held-out quarter of the ids,
    which ``held_out`` marks; ``predicted`` is 1 from a score of 0.7 on.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where("doc_id IS NOT NULL").where(~_is_held_out())
    scored = score_quality(docs, train(docs, labels)).select("doc_id", _is_held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
