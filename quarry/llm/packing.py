"""Token sequences of a fixed length: non-negative least squares over length combinations.

Every Arrow batch of documents (some ten thousand, bounded in bytes) is packed
by itself, so nothing is shuffled and memory doesn't grow with the input:

1. Whole windows are cut off long documents; what remains of each is a piece.
2. Piece lengths are rounded up to steps of 64 tokens.  All combinations of up
   to three steps that fill a window exactly are enumerated, and non-negative
   least squares finds how often to use each so that together they match the
   histogram of pieces.
3. The repeat counts are rounded down and pieces dealt accordingly.
4. Pieces left over are cut greedily: first into the gaps that rounding up
   left, then into full windows.  The last tokens of a batch go to sequences
   whose length is a power of two, which need no padding either.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.sources.files import read_table

WINDOW = 4096
STEP = 64
END_OF_DOCUMENT = 2
#: Words whose ids a worker remembers.
MAX_CACHED_WORDS = 500_000
#: Pieces returned at a time.
ROWS = 2000

#: Byte-level vocabularies write a byte as the letter of its number, and the unprintable ones as letters from 256 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_UNPRINTABLE)}


class WordIds(dict):
    """A text's token ids as little-endian 32-bit bytes, remembered per word.

    The tokenizer drops white space and never joins characters across it, so
    encoding the words one by one gives the ids of the whole text.  It also
    lowers capitals and sets a closing comma or full stop apart, so such words
    share the ids of the plain word.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        western = max(word, default="") < "\u0100"  # no case or composition rules beyond one letter
        if western and word[-1:] in (",", ".") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif western and word.isalpha() and word != word.lower():
            ids = self[word.lower()]
        elif western and word.isalpha():  # one pre-token: only the merges are left to do
            ids = array("I", [t.id for t in self._merge(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's own table of words, kept from task to task."""
    return WordIds(path)


@lru_cache(maxsize=4)
def combinations(steps: int) -> np.ndarray:
    """Column per way to fill ``steps`` with up to three parts; row per part size, from 1 to ``steps``."""
    found = [(steps,)]
    found += [(a, steps - a) for a in range(1, steps // 2 + 1)]
    found += [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    out = np.zeros((steps, len(found)))
    for column, parts in enumerate(found):
        for part in parts:
            out[part - 1, column] += 1
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """``x >= 0`` that makes ``a @ x`` close to ``b``, by coordinate descent."""
    gram, target, x = a.T @ a, a.T @ b, np.zeros(a.shape[1])
    for _ in range(sweeps):
        before = x.copy()
        for j in range(len(x)):
            x[j] = max(0.0, x[j] + (target[j] - gram[j] @ x) / gram[j, j])
        if np.abs(x - before).max() < 0.1:
            break
    return x


def pack(lengths: np.ndarray, window: int = WINDOW, step: int = STEP) -> list[tuple[int, int, int, int, int]]:
    """Cut and place documents of the given lengths: (document, start, length, sequence, offset) per piece.

    Every sequence is exactly ``window`` long or has a length that is a power of two.
    """
    out: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    shelves: list[list[tuple[int, int, int]]] = [[] for _ in range(window // step)]
    for doc, length in enumerate(lengths.tolist()):
        whole = length - length % window
        for start in range(0, whole, window):
            out.append((doc, start, window, sequences, 0))
            sequences += 1
        if length > whole:
            shelves[(length - whole - 1) // step].append((doc, whole, length - whole))

    ways = combinations(window // step)
    repeats = np.floor(non_negative_least_squares(ways, np.array([len(s) for s in shelves], float)) + 1e-9)
    groups: list[list[tuple[int, int, int]]] = []
    for column in np.flatnonzero(repeats):
        parts = np.repeat(np.arange(len(shelves)), ways[:, column].astype(int))
        need = np.bincount(parts, minlength=len(shelves))
        for _ in range(int(repeats[column])):
            if all(len(shelves[p]) >= need[p] for p in parts):
                groups.append([shelves[p].pop() for p in parts])

    rest = [piece for shelf in shelves for piece in shelf]
    gap = sum(window - sum(p[2] for p in g) for g in groups)
    left = sum(p[2] for p in rest)
    while gap > left:  # too little to fill the gaps with: give up a group
        pieces = groups.pop()
        size = sum(p[2] for p in pieces)
        rest, gap, left = rest + pieces, gap - (window - size), left + size

    rest.reverse()

    def fill(offset: int, end: int) -> None:
        while offset < end:
            doc, start, length = rest.pop()
            used = min(length, end - offset)
            out.append((doc, start, used, sequences, offset))
            offset += used
            if used < length:
                rest.append((doc, start + used, length - used))

    for pieces in groups:
        offset = 0
        for doc, start, length in pieces:
            out.append((doc, start, length, sequences, offset))
            offset += length
        fill(offset, window)
        left -= window - offset
        sequences += 1
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        fill(0, size)
        left -= size
        sequences += 1
    return out


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all token sequences: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer`` is a word-level BPE file that tasks can read.  Each text is
    followed by the id 2; a NULL text is empty.  ``ids`` holds unsigned 32-bit
    little-endian ids.  A row without an id is packed like any other, and
    repeated rows are packed each.  Other columns are ignored.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            names = batch["doc_id"].array
            ids = [words.encode(text) + end for text in batch["text"].fillna("")]
            placed = pack(np.array([len(x) // 4 for x in ids], np.int64))
            for at in range(0, len(placed), ROWS):
                doc, start, length, sequence, offset = map(np.array, zip(*placed[at : at + ROWS]))
                yield pd.DataFrame(
                    {
                        "doc_id": names[doc],
                        "start": start,
                        "length": length,
                        "ids": [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)],
                        "doc_tokens": [len(ids[d]) // 4 for d in doc],
                        "sequence_id": first + sequence,
                        "offset": offset,
                    }
                )
            first += max((p[3] for p in placed), default=-1) + 1

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInPandas(pieces, schema)


def default_tokenizer() -> str:
    """The 49k-word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens; a checksum stands for each piece's ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
