"""Packing: an exact round trip of every document's ids, full sequences, little padding."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import packing


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 700), max_size=60))
def test_every_token_lies_in_one_piece(lengths):
    pieces = packing.pack(np.array(lengths, int), window=256, step=16)
    covered = [0] * len(lengths)
    for doc, start, length, _, _ in sorted(pieces):
        assert start == covered[doc] and length > 0
        covered[doc] += length
    assert covered == lengths
    sizes = []
    for _, members in itertools.groupby(sorted(pieces, key=lambda p: p[3:]), key=lambda p: p[3]):
        end = 0
        for _, _, length, _, offset in members:
            assert offset == end
            end += length
        sizes.append(end)
    assert all(s == 256 or (s < 256 and s & (s - 1) == 0) for s in sizes)
    assert sum(s < 256 for s in sizes) <= 8


def test_least_squares_reproduces_a_mixture():
    ways = packing.combinations(16)
    counts = np.zeros(ways.shape[1])
    counts[[0, 3, 20]] = [5, 40, 12]
    found = packing.non_negative_least_squares(ways, ways @ counts, sweeps=500)
    assert (found >= 0).all() and np.abs(ways @ found - ways @ counts).max() < 1


@pytest.mark.parametrize("partitions", [1, 3])
def test_round_trip(spark, partitions):
    texts = ["Hello  World, don't!\n\nÉté\t42", "", None, "a b c " * 4000, "Hello  World, don't!\n\nÉté\t42", "x" * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, offset int")
    found = packing.pack_documents(docs.repartition(partitions), packing.default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for i, text in [*enumerate(texts), (None, "no id")]:
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])][:-1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer()).collect() == []
