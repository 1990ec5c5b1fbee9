"""Vectorised hashing of words and word shingles with numpy.

Texts are joined into one byte buffer; every word becomes the 64-bit sum of its
bytes' random values times powers of an odd constant, so whole batches are
hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """The words of some texts: their hashes, the bounds of each text in them, and where they start in ``buffer``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    buffer: np.ndarray


class WordHasher:
    """Hash the words of texts: runs of bytes that are not in ``separators``.

    The letters A-Z count as a-z, unless ``fold_case`` is off.  ``separators``
    must hold the space.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = True):
        values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        if fold_case:
            values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        values[list(separators)] = 0
        self._values = values
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each chunk of consecutive texts: the hashes of all words, and the bounds of each text in them."""
        for words in self.located(texts):
            yield words.hashes, words.bounds

    def located(self, texts: Sequence[str]) -> Iterator[Words]:
        """The words of each chunk of consecutive texts, with their places."""
        chunk, size = [], 0
        for text in texts:
            raw = text.encode("utf-8", "surrogatepass")
            if chunk and size + len(raw) > CHUNK_BYTES:
                yield self._hash(chunk)
                chunk, size = [], 0
            chunk.append(raw)
            size += len(raw)
        if chunk:
            yield self._hash(chunk)

    def _hash(self, raw: list[bytes]) -> Words:
        buffer = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
        values = self._values[buffer]
        inside = values != 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        offsets = np.cumsum([1] + [len(r) + 1 for r in raw])
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return Words(np.empty(0, np.uint64), bounds, starts, buffer)
        if len(self._up) < len(values):
            self._up, self._down = _powers(_BASE, 2 * len(values)), _powers(_INVERSE, 2 * len(values))
        values *= self._up[: len(values)]
        return Words(mix(np.add.reduceat(values, starts) * self._down[starts]), bounds, starts, buffer)


def shingle_sets(hasher: WordHasher, texts: Sequence[str], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    for words, bounds in hasher(texts):
        n = len(words) - size + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            rolled = rolled * _STEP + words[k : k + n]
        rolled = mix(rolled)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= size:
                yield np.unique(rolled[start : end - size + 1])
            elif end == start:
                yield np.empty(0, np.uint64)
            else:
                whole = np.uint64(end - start)
                with np.errstate(over="ignore"):
                    for word in words[start:end]:
                        whole = whole * _STEP + word
                yield mix(np.array([whole]))
