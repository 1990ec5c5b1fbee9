"""Token counts that follow edits: a segment tree over each document's pre-tokens.

A byte-pair tokenizer first splits a text into pre-tokens and never merges
across them.  The leaves of a document's tree are runs of 32 pre-tokens with
their characters and tokens; inner nodes hold sums.  An edit re-encodes only the
leaves it touches and the context around them, up to where the old and the new
pre-tokens meet again, and then updates the sums above.  Text that outgrows its
leaves gets new ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer splits a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32
#: A pre-token's end depends on this many characters after it, and on the white space around it.
LOOK_AHEAD = 3
MAX_CACHED = 500_000

TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,replacement:string>>"


class PieceCounts(dict):
    """Tokens per pre-token, remembered; ``path`` is a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        n = len(self._encoding.encode_ordinary(piece))
        if len(self) >= MAX_CACHED:
            self.clear()
        if len(piece) < 64:
            self[piece] = n
        return n


@lru_cache(maxsize=1)
def piece_counts(path: str) -> PieceCounts:
    """The worker's own table of pre-tokens, kept from task to task."""
    return PieceCounts(path)


def _leaves(values: list[int]) -> np.ndarray:
    """Sums of runs of pre-tokens; at least one."""
    padded = np.zeros(max(-(-len(values) // LEAF), 1) * LEAF, np.int32)
    padded[: len(values)] = values
    return padded.reshape(-1, LEAF).sum(axis=1, dtype=np.int32)


def _sum_up(leaves: np.ndarray) -> np.ndarray:
    """The leaves, filled up to a power of two, under the sums of all nodes above them."""
    levels = [np.zeros(1 << (len(leaves) - 1).bit_length(), np.int32)]
    levels[0][: len(leaves)] = leaves
    while len(levels[0]) > 1:
        levels.insert(0, levels[0].reshape(-1, 2).sum(axis=1, dtype=np.int32))
    return np.concatenate([np.zeros(1, np.int32), *levels])


class TokenTree:
    """Sums of characters and tokens over a document's leaves, as a binary heap: node k has the children 2k and 2k + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, counts: PieceCounts) -> TokenTree:
        pieces = counts.split.findall(text)
        return cls(*(_sum_up(_leaves(list(values))) for values in (map(len, pieces), map(counts.__getitem__, pieces))))

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The last leaf that starts at or before a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def replace_leaves(self, start: int, end: int, chars: np.ndarray, tokens: np.ndarray) -> None:
        """Put new leaves in the place of others; where they don't fit, all leaves move apart."""
        if len(chars) <= end - start:
            for k in range(start, end):
                new = (int(chars[k - start]), int(tokens[k - start])) if k - start < len(chars) else (0, 0)
                if new != (self.chars[k + self.leaves], self.tokens[k + self.leaves]):
                    self.set_leaf(k, *new)
            return
        grown = []
        for old, new in ((self.chars, chars), (self.tokens, tokens)):
            old = old[self.leaves :]
            grown.append(np.concatenate([old[:start], new, old[end:]]))
        used = grown[0] > 0
        self.chars, self.tokens = (_sum_up(leaves[used]) for leaves in grown)
        self.leaves = len(self.chars) // 2

    def edit(self, text: str, start: int, end: int, replacement: str, counts: PieceCounts) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        new = text[:start] + replacement + text[end:]
        leaf, begin = self.leaf_at(start)
        while leaf and (start - begin < LOOK_AHEAD or text[begin:start].isspace()):
            leaf -= 1
            begin -= int(self.chars[leaf + self.leaves])
        stop, old_end = leaf, begin  # old leaves up to here are replaced
        lengths, tokens, at, shift = [], [], begin, len(new) - len(text)
        for piece in counts.split.finditer(new, begin):
            if at >= start + len(replacement):
                while stop < self.leaves and old_end < at - shift:
                    old_end += int(self.chars[stop + self.leaves])
                    stop += 1
                if old_end == at - shift and old_end >= end and stop > leaf:
                    break
            lengths.append(len(piece[0]))
            tokens.append(counts[piece[0]])
            at = piece.end()
        else:
            stop = self.leaves
        self.replace_leaves(leaf, stop, _leaves(lengths), _leaves(tokens))
        return new, at - begin


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, which :func:`apply_edits` needs.

    ``ranks`` is a rank file that tasks can read.  A NULL text counts as empty
    and has no tokens.  Columns of these names are replaced.
    """

    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = piece_counts(ranks)
        for texts in batches:
            trees = [TokenTree.build(text, counts) for text in texts.fillna("")]
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("tree", build("text")).withColumn("n_tokens", F.element_at("tree.tokens", 2))


def apply_edits(counted: DataFrame, edits: str, ranks: str) -> DataFrame:
    """Apply the column ``edits`` to texts counted before, and bring their counts up to date.

    ``edits`` is a list of ``start``, ``end``, ``replacement`` (characters, end
    exclusive); each refers to the text as the ones before left it.  Positions
    outside the text are moved to its ends, a NULL replacement deletes, and
    NULL edits change nothing.  Updates ``text``, ``tree`` and ``n_tokens``, and
    adds ``chars_encoded``: how much text the edits made the tokenizer read.
    """

    @F.pandas_udf(f"text string, tree {TREE}, chars_encoded long")
    def edit(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        counts = piece_counts(ranks)
        for texts, trees, changes in batches:
            rows = []
            for text, chars, tokens, change in zip(texts, trees["chars"], trees["tokens"], changes):
                tree, encoded = TokenTree(np.array(chars), np.array(tokens)), 0
                for one in [] if change is None else change:
                    text, n = tree.edit(text or "", int(one["start"] or 0), int(one["end"] or 0), one["replacement"] or "", counts)
                    encoded += n
                rows.append((text, {"chars": tree.chars, "tokens": tree.tokens}, encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "chars_encoded"])

    done = counted.withColumn("__edited", edit("text", "tree", edits))
    done = done.withColumns({c: F.col(f"__edited.{c}") for c in ("text", "tree", "chars_encoded")}).drop("__edited")
    return done.withColumn("n_tokens", F.element_at("tree.tokens", 2))


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
