"""Phrases whose words stand together more often than chance: weighted acyclic automata of n-gram counts.

A count automaton reads a phrase word by word; the state it reaches holds how
often the phrase occurs.  States of one length lie in the order of their words,
so the phrases that begin in a range of words are one slice of the automaton.

1. Each task builds automata of its own texts, a shard of a few million words at
   a time, and cuts them into prefix ranges.
2. For every range, the slices of all shards are united and their weights added.
   Only states that are frequent enough are left.
3. A phrase is composed of two parts wherever it is cut; both are phrases too,
   so their counts are looked up among the same states.

This happens twice.  The first time counts words and pairs.  A phrase can't be
frequent unless all its pairs are, so the second time, for longer phrases, texts
are cut between the words of rare pairs.  Which pairs are frequent travels to the
tasks as a bitmap of fixed size: two pairs may share a bit, which costs some work
and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import WordHasher, Words, mix
from quarry.llm.tables import staged
from quarry.sources.files import read_table

#: Words in a phrase, at most.
MAX_WORDS = 5
#: Phrases with fewer occurrences are no candidates.
MIN_COUNT = 100
#: A phrase goes if a longer one holds it in this share of its occurrences, in hundredths.
COVERED_PERCENT = 100
#: Phrases reported for each language.
TOP = 2000

#: What ends a piece of text; phrases don't reach beyond it.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Words in a shard's automaton, and states that a union holds before it is tidied.
SHARD_WORDS = 2_000_000
PENDING_STATES = 4_000_000
#: The bitmap of frequent pairs has 2 to this power bits: 8 MB.
PAIR_BITS = 26
#: Groups that each language's phrases are ranked in before the last ranking.
RANK_GROUPS = 64

#: One level of an automaton: where each state comes from, the word that leads to it, and its weight.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def _unite(parents: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[Level, np.ndarray]:
    """States with equal parent and label as one with their summed weight, in order; and where each one went."""
    order = np.lexsort((labels, parents))
    parents, labels = parents[order], labels[order]
    new = np.ones(len(order), bool)
    new[1:] = (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])
    first = np.flatnonzero(new)
    went = np.empty(len(order), np.int32)
    went[order] = np.cumsum(new) - 1
    total = np.add.reduceat(weights[order], first) if len(first) else weights[:0]
    return (parents[first], labels[first], total), went


def count_automaton(words: np.ndarray, joined: np.ndarray, depth: int) -> list[Level]:
    """The automaton of all phrases of up to ``depth`` words; ``joined`` tells whether the next word belongs to the piece."""
    at = np.arange(len(words))
    state, levels = np.zeros(len(words), np.int32), []
    for n in range(depth):
        level, state = _unite(state, words[at + n], np.ones(len(at), np.int64))
        levels.append(level)
        longer = joined[at + n]
        at, state = at[longer], state[longer]
    return levels


def unite_automata(automata: list[list[Level]]) -> list[Level]:
    """One automaton with the states of all and the sums of their weights."""
    levels, went = [], [np.zeros(1, np.int32)] * len(automata)
    for parts in zip(*automata):
        parents = np.concatenate([goal[parent] for goal, (parent, _, _) in zip(went, parts)])
        level, moved = _unite(parents, *(np.concatenate(column) for column in list(zip(*parts))[1:]))
        went = np.split(moved, np.cumsum([len(labels) for _, labels, _ in parts])[:-1])
        levels.append(level)
    return levels


def cut_ranges(levels: list[Level], ranges: int) -> Iterator[tuple[int, list[Level]]]:
    """The automaton in slices by the first word's hash, each an automaton of its own; empty ones are left out."""
    bounds = np.arange(ranges + 1, dtype=np.float64) / ranges * 2.0**32
    cuts = np.searchsorted(levels[0][1] >> np.uint64(32), bounds.astype(np.uint64))
    all_cuts = [cuts]
    for parents, _, _ in levels[1:]:
        all_cuts.append(np.searchsorted(parents, all_cuts[-1]))
    for k in np.flatnonzero(np.diff(cuts)):
        above, part = 0, []
        for cut, (parents, labels, weights) in zip(all_cuts, levels):
            lo, hi = cut[k], cut[k + 1]
            part.append((parents[lo:hi] - np.int32(above), labels[lo:hi], weights[lo:hi]))
            above = lo
        yield int(k), part


_SLICE = "lang string, range int, sizes array<int>, parents binary, labels binary, weights binary, words array<string>"


def _slice_row(lang: str, place: int, levels: list[Level]) -> tuple:
    parents, labels, weights = (np.concatenate(column).tobytes() for column in zip(*levels))
    return lang, place, [len(labels) for _, labels, _ in levels], parents, labels, weights, None


def _read_slice(row) -> list[Level]:
    cuts = np.cumsum(row.sizes)[:-1]
    columns = [np.split(np.frombuffer(raw, kind), cuts) for raw, kind in ((row.parents, np.int32), (row.labels, np.uint64), (row.weights, np.int64))]
    return list(zip(*columns))


def _pair_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mix(first * np.uint64(3) + second) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _spelled(words: Words, at: np.ndarray) -> list[str]:
    """The words at some places as text, with A-Z as a-z."""
    separators = np.isin(words.buffer, np.frombuffer(b" \t" + PIECE_ENDS, np.uint8))
    ends = np.flatnonzero(separators)
    ends = ends[np.searchsorted(ends, words.starts[at])]
    raw = words.buffer.tobytes()
    return [raw[a:b].lower().decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), ends.tolist())]


def _shard_slices(batches: Iterator[pd.DataFrame], ranges: int, depth: int, frequent: bytes | None) -> Iterator[pd.DataFrame]:
    """Automata of the texts in a task, cut into ranges.

    With a bitmap of ``frequent`` pairs, phrases don't reach across other pairs,
    and one more row a shard (range -1) spells the words of frequent pairs.
    """
    hasher = WordHasher(b" \t" + PIECE_ENDS)
    bitmap = None if frequent is None else np.frombuffer(frequent, np.uint8)
    ends_piece = np.isin(np.arange(256), list(PIECE_ENDS))
    shards, size, spelled = {}, 0, {}

    def finish() -> pd.DataFrame:
        rows = []
        for lang, parts in shards.items():
            words, joined = map(np.concatenate, zip(*parts))
            if len(words):
                rows += [_slice_row(lang, *piece) for piece in cut_ranges(count_automaton(words, joined, depth), ranges)]
        if spelled:
            labels = np.array(list(spelled), np.uint64).tobytes()
            rows.append((None, -1, None, None, labels, None, list(spelled.values())))
        return pd.DataFrame(rows, columns=["lang", "range", "sizes", "parents", "labels", "weights", "words"])

    for batch in batches:
        for lang, texts in batch["text"].fillna("").groupby(batch["lang"]):
            for words in hasher.located(texts):
                hashes = words.hashes
                piece = np.cumsum(ends_piece[words.buffer])[words.starts]
                joined = np.zeros(len(hashes), bool)
                joined[:-1] = piece[1:] == piece[:-1]
                joined[words.bounds[1:-1][words.bounds[1:-1] > 0] - 1] = False  # a text's last word
                if bitmap is not None:
                    bits = _pair_bits(hashes[:-1], hashes[1:])
                    joined[:-1] &= (bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)
                    used = joined.copy()
                    used[1:] |= joined[:-1]
                    used = np.flatnonzero(used)
                    distinct, first = np.unique(hashes[used], return_index=True)
                    new = np.array([h not in spelled for h in distinct.tolist()], bool)
                    spelled.update(zip(distinct[new].tolist(), _spelled(words, used[first[new]])))
                shards.setdefault(lang, []).append((hashes, joined))
                size += len(hashes)
                if size >= SHARD_WORDS:
                    yield finish()
                    shards, size, spelled = {}, 0, {}
    if shards:
        yield finish()


def _frequent_states(lang: str, levels: list[Level], min_count: int) -> pd.DataFrame:
    """The phrases of an automaton that are frequent, and the number of its words as that of the empty phrase."""
    phrases, counts = [np.empty(0, np.int64)], [int(levels[0][2].sum())]
    paths = np.empty((1, 0), np.int64)
    for parents, labels, weights in levels:
        paths = np.column_stack([paths[parents], labels.view(np.int64)])
        often = np.flatnonzero(weights >= min_count)
        phrases += list(paths[often])
        counts += weights[often].tolist()
    bits = [int(_pair_bits(*p.view(np.uint64).reshape(2, 1))[0]) if len(p) == 2 else None for p in phrases]
    return pd.DataFrame({"lang": lang, "phrase": phrases, "n": counts, "bit": pd.array(bits, "Int64")})


def _unite_slices(batches: Iterator[pd.DataFrame], min_count: int) -> Iterator[pd.DataFrame]:
    """Frequent phrases of each range; its slices follow one another, and only their union is kept."""
    key, parts, pending, tidy = None, [], 0, PENDING_STATES
    for batch in batches:
        for row in batch.itertuples(index=False):
            if (row.lang, row.range) != key:
                if parts:
                    yield _frequent_states(key[0], unite_automata(parts), min_count)
                key, parts, pending, tidy = (row.lang, row.range), [], 0, PENDING_STATES
            parts.append(_read_slice(row))
            pending += sum(row.sizes)
            if pending > tidy:
                parts = [unite_automata(parts)]
                pending = sum(len(labels) for _, labels, _ in parts[0])
                tidy = max(PENDING_STATES, 2 * pending)
    if parts:
        yield _frequent_states(key[0], unite_automata(parts), min_count)


def _count_phrases(slices: DataFrame, ranges: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` (hashes of words), ``n``, and the ``bit`` of pairs."""
    dealt = slices.where("range >= 0").repartition(ranges, "lang", "range").sortWithinPartitions("lang", "range")
    return dealt.mapInPandas(
        lambda batches: _unite_slices(batches, min_count), "lang string, phrase array<long>, n long, bit long"
    )


def _pair_bitmap(pairs: DataFrame) -> bytes:
    """All values of ``bit`` as one bitmap of fixed size."""
    value = F.col("bit") + 1
    blocks = pairs.where("bit IS NOT NULL").groupBy(F.bitmap_bucket_number(value).alias("block"))
    blocks = blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    bitmap = bytearray((1 << PAIR_BITS) // 8)
    for r in blocks.collect():
        bitmap[(r.block - 1) * 4096 : r.block * 4096] = r.bits
    return bytes(bitmap)


def _best(rows: DataFrame, top: int, *order: F.Column) -> DataFrame:
    """The first ``top`` rows of each ``lang``, and those tied with the last; in groups first, so no task ranks all."""
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    for keys in (["lang", group], ["lang"]):
        rows = rows.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows


def find_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """The phrases of two to five words that hold together best: the first ``top`` of each language.

    Needs ``text`` and ``lang`` of the documents; others are ignored.  A NULL text
    is empty and a NULL language ``und``; repeated rows count again.  A-Z counts
    as a-z, words are separated by spaces and tabs, and phrases lie between
    punctuation marks or line breaks.

    ``a`` counts the phrase, ``n`` all words of the language.  Cut in two, its
    parts have the counts ``l`` and ``r``, and the phrase is 1000 * a * n / (l * r)
    thousandths times as frequent as by chance; ``score`` is the lowest such
    value, rounded down, over all cuts (the first of equal ones).  Phrases with
    under ``min_count`` occurrences, and those of which ``covered_percent``
    hundredths lie in one longer phrase, are left out.  ``rank`` orders by score,
    then count, then phrase.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pairs = staged(_count_phrases(texts.mapInPandas(lambda b: _shard_slices(b, ranges, 2, None), _SLICE), ranges, min_count), "word-pairs")
    frequent = _pair_bitmap(pairs)
    slices = staged(texts.mapInPandas(lambda b: _shard_slices(b, ranges, MAX_WORDS, frequent), _SLICE), "phrase-slices")
    phrases = _count_phrases(slices, ranges, min_count).where(F.size("phrase") > 1)
    counts = staged(pairs.where(F.size("phrase") <= 1).union(phrases).select("lang", "phrase", "n"), "phrase-counts")

    total = counts.where(F.size("phrase") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    ends = lambda p: F.array(F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p) - 1))
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(ends(F.col("phrase"))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left")
    kept = kept.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).drop("longer")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    parts = {"l": F.slice("phrase", F.lit(1), F.col("cut")), "r": F.slice("phrase", F.col("cut") + 1, F.size("phrase"))}
    for name, part in parts.items():
        states = counts.where(F.size("phrase").between(1, MAX_WORDS - 1)).select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
        cuts = cuts.withColumn("part", part).join(states, ["lang", "part"]).drop("part")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    score = F.expr("1000BD * exact.a * exact.n div (exact.l * exact.r)")
    cuts = cuts.join(total, "lang").withColumn("exact", F.struct(*[c.alias(name) for name, c in exact.items()]))
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")
    best = staged(_best(scored, top, F.desc("score"), F.desc("a")), "best-phrases")

    spelled = slices.where("range < 0").select("labels", "words")
    spelled = spelled.mapInPandas(_spellings, "hash long, word string").groupBy("hash").agg(F.min("word").alias("word"))
    words = best.select("lang", "phrase", F.posexplode("phrase").alias("place", "hash")).join(spelled, "hash")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    named = best.join(words.groupBy("lang", "phrase").agg(text.alias("text")), ["lang", "phrase"])
    ranked = _best(named, top, F.desc("score"), F.desc("a"), F.col("text"))
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def _spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per word of the rows that spell words."""
    for batch in batches:
        for labels, words in zip(batch["labels"], batch["words"]):
            yield pd.DataFrame({"hash": np.frombuffer(labels, np.int64), "word": words})


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of the whole ``documents`` table; see :func:`find_collocations`."""
    return find_collocations(read_table(spark, data_dir, "documents"))
