"""Token counts after edits equal those of encoding the edited text anew."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.token_counts import TokenTree, apply_edits, count_tokens, default_ranks, piece_counts

TEXT = st.lists(st.sampled_from(["a", "the", "'s", "'re", "'", "r", "e", " ", "   ", "\n", "7", "é", "?!", "\t"]), max_size=250).map("".join)
EDIT = st.tuples(st.integers(-2, 500), st.integers(0, 60), TEXT.map(lambda t: t[:20]))


def tokens(text):
    return len(piece_counts(default_ranks())._encoding.encode_ordinary(text))


@settings(deadline=None, max_examples=200)
@given(TEXT, st.lists(EDIT, max_size=5))
def test_edited_tree_equals_a_new_count(text, edits):
    tree = TokenTree.build(text, piece_counts(default_ranks()))
    for start, length, new in edits:
        text, _ = tree.edit(text, start, start + length, new, piece_counts(default_ranks()))
        assert tree.n_tokens == tokens(text)
        assert tree.chars[1] == len(text)


def test_many_edits_in_one_place_stay_small():
    text, counts = "", piece_counts(default_ranks())
    tree = TokenTree.build(text, counts)
    for k in range(1500):
        at = len(text) if k < 1000 else 500
        text, encoded = tree.edit(text, at, at, f" word {k} and some more text.", counts)
        assert encoded < 1000
    assert tree.n_tokens == tokens(text) and tree.chars[1] == len(text)


def test_small_edits_read_little_of_a_long_text(spark):
    text = "some words, and more. " * 20_000
    rows = [(1, text, [(9, 12, "old"), (100_000, 100_000, " new")], "x"), (1, None, [(0, 4, "a b")], "x"), (None, "kept", None, None), (2, "", [], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>, tree string")
    counted = count_tokens(docs, default_ranks())
    assert [r.n_tokens for r in counted.collect()] == [tokens(r[1] or "") for r in rows]
    found = apply_edits(counted, "edits", default_ranks()).collect()
    edited = text[:9] + "old" + text[12:100_000] + " new" + text[100_000:]
    assert [r.text for r in found] == [edited, "a b", "kept", ""]
    assert [r.n_tokens for r in found] == [tokens(r.text) for r in found]
    assert found[0].chars_encoded < 2000
    assert apply_edits(counted.limit(0), "edits", default_ranks()).collect() == []
