"""The language of a text: string kernels, Nyström landmarks and kernel ridge regression.

The kernel of two texts is the number of character n-grams (one to three
characters) that both contain, over the geometric mean of the numbers that each
contains.  Texts are compared with a fixed set of landmark texts only; in the
space that these span, one ridge regression per language tells it from the
rest.  A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import read_table

#: Groups of ids in which a language's examples are chosen first.
ID_GROUPS = 64
#: Texts of each language to learn from, and texts altogether, at most.
EXAMPLES_PER_LANGUAGE = 400
MAX_EXAMPLES = 20_000
#: Learned texts of each language that serve as landmarks.
LANDMARKS_PER_LANGUAGE = 24
#: N-grams are hashed to this many buckets.
BUCKETS = 1 << 14
#: Texts scored at a time.
ROWS = 256

UNKNOWN = "und"


def ngram_presence(text: str) -> np.ndarray:
    """Which buckets hold an n-gram of the text, as Booleans.  ASCII characters but letters count as spaces."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where((points < 128) & ((points < 97) | (points > 122)), np.uint32(32), points)
    present = np.zeros(BUCKETS, bool)
    code = np.zeros(len(points), np.uint32)
    for n in range(1, 4):
        code = code[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1 :]
        present[(code * np.uint32(0x9E3779B1)) >> np.uint32(18)] = True
    return present


@dataclass
class LanguageModel:
    """Languages, the landmarks' n-grams (buckets by landmarks), and coefficients (landmarks by languages)."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Texts by languages; near 1 for the language of a text and near 0 for others."""
        return _kernel(present, self.landmarks) @ self.coefficients


def _kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    return rows @ landmarks / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(present: np.ndarray, languages: Sequence[str], ridge: float = 0.1) -> LanguageModel:
    """Learn from texts' n-gram presence (texts by buckets) and their languages."""
    names, label = np.unique(np.asarray(languages, dtype=object), return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(names))])
    landmarks = present[chosen].astype(np.float32)
    landmarks = (landmarks / np.sqrt(np.maximum(landmarks.sum(axis=1, keepdims=True), 1))).T
    values, vectors = np.linalg.eigh(_kernel(present[chosen], landmarks).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = _kernel(present, landmarks) @ whiten
    weight = (1 / np.bincount(label))[label][:, None]  # every language counts as much, however rare
    normal = features.T @ (features * weight) + ridge * np.eye(features.shape[1]) / len(chosen)
    solved = np.linalg.solve(normal, features.T @ (weight * np.eye(len(names))[label]))
    return LanguageModel(list(names), landmarks, (whiten @ solved).astype(np.float32))


def _packed_presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        packed = [np.packbits(ngram_presence(t)).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "ngrams": packed})


def chosen_ids(labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``lang`` of the examples: those with the smallest hashes of each language.

    They are chosen in groups of a language's ids first, then among what the
    groups leave, so that no task ranks a whole language.
    """
    group = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(ID_GROUPS)).alias("group")
    ids = labelled.select("doc_id", "lang", group)
    for keys in (["lang", "group"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES_PER_LANGUAGE)
    return ids.orderBy("place", "lang").limit(MAX_EXAMPLES).select("doc_id", "lang")


def train(docs: DataFrame) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of ``docs`` (``doc_id`` only picks rows); None without such texts.

    A hash of the id picks at most ``EXAMPLES_PER_LANGUAGE`` texts of each
    language, and ``MAX_EXAMPLES`` altogether.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    ids = chosen_ids(labelled)
    picked = labelled.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"])
    rows = picked.mapInPandas(_packed_presence, "lang string, ngrams binary").limit(MAX_EXAMPLES).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.ngrams)))
    rows = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))]
    present = np.unpackbits(np.frombuffer(b"".join(r.ngrams for r in rows), np.uint8)).reshape(len(rows), BUCKETS)
    return fit(present, [r.lang for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from whole texts of the column ``text``.

    A text without any letter, a NULL text, and every text if there is no model
    gets ``und`` and 0.  Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            for at in range(0, len(known), ROWS):
                rows = known[at : at + ROWS]
                found = model.scores(np.stack([ngram_presence(texts[i]) for i in rows]))
                best = found.argmax(axis=1)
                names[rows] = [model.languages[k] for k in best]
                scores[rows] = np.clip(found[np.arange(len(rows)), best], 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.withColumn("lang_pred", predict("text"))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` for every row of ``documents``.

    The model learns from two thirds of the ids, by a checksum; ``held_out``
    marks the others.  Only the text decides a prediction.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_language(docs.select("doc_id", "text"), train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
