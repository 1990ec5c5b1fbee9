"""Texts unlike their language: divergence from reference histograms.

Every text gets two histograms: its characters by class, and the most common
words of all languages in the data against all other words.  The references are
the mean histograms of all documents of a language that pass the plain rules.  A
text's divergence is the Jensen-Shannon distance to the nearest reference, the
mean of both histograms'.  Shouting, tables of rare words, strewn symbols and
word salad lie far from any language; short texts say too little to be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import let, staged
from quarry.operators.filters import with_columns_once
from quarry.sources.files import read_table

#: Everyday words that each language adds to the histogram of words.
COMMON_WORDS = 6
#: Character classes, the commonest first; what is in none of them forms another.
CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"\s", r"[\p{P}&&[^#*%&]]", r"[\p{S}#*%&]")

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Texts under this many words are not judged by their divergence.
MIN_JUDGED_WORDS = 50
#: Divergence allowed for a very long text, and what short ones may add by chance, over the root of their words.
MAX_DIVERGENCE = 0.17
CHANCE_DIVERGENCE = 0.5

_SPACE = r"\x20\x09-\x0D"


def _removed(text: Column, characters: str) -> Column:
    """How many characters of a text match a class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))


def _words_in_repeated_windows(words: Column, size: int = 5) -> Column:
    """How many words lie in a window of ``size`` words that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            twice = lambda x, k: (x["hash"] == F.get(ordered, k - 1)["hash"]) | (x["hash"] == F.get(ordered, k + 1)["hash"])
            kept = F.transform(ordered, lambda x, k: F.when(F.coalesce(twice(x, k), F.lit(False)), x["at"]))
            return F.sort_array(F.array_compact(kept))

        def lengths(at: Column) -> Column:
            new = F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(size)), F.lit(size)))
            return F.aggregate(new, F.lit(0), lambda total, n: total + n)

        marked = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        found = let(let(F.sort_array(marked), places), lengths)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(found)

    starts = F.sequence(F.lit(0), F.size(words) - size)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) > size, let(windows, covered)).otherwise(0)


def _histogram(counts: list[Column], total: Column) -> Column:
    """Shares of the counts in a total, and of what is left of it."""
    rest = F.greatest(total - sum(counts[1:], counts[0]), F.lit(0))
    return F.transform(F.array(*counts, rest), lambda n: n / F.greatest(total, F.lit(1)))


def _plain_words(text: Column) -> Column:
    """The words of a text in lower case, without the marks that usually follow them."""
    return F.split(F.lower(text), r"[\s.,;]+")


def common_words(docs: DataFrame) -> list[str]:
    """The most common words of every ``lang``, by their mean share in its texts that are long enough to be judged."""
    texts = with_columns_once(docs.where("lang IS NOT NULL").select("lang", "text"), {"words": _plain_words(F.col("text"))})
    texts = texts.where(F.size("words") >= MIN_JUDGED_WORDS)
    share = F.floor(F.lit(1e9) / F.size("words"))  # whole numbers, whose sum doesn't depend on their order
    shares = texts.select("lang", share.alias("share"), F.explode("words").alias("word"))
    shares = shares.groupBy("lang", "word").agg(F.sum("share").alias("share")).where(F.rlike("word", F.lit(r"\p{L}")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "word"))
    top = shares.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    return sorted({r.word for r in top.select("word").collect()})


def text_statistics(docs: DataFrame, common: list[str]) -> DataFrame:
    """``doc_id``, ``lang``, the counts that the plain rules need, and the histograms ``characters`` and ``words`` (the ``common`` ones)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), F.lit(0))

    def count_words(w: Column) -> Column:
        chars = F.length(F.array_join(w, "")).cast("long")
        return F.struct(F.size(w).alias("n"), chars.alias("chars"), _words_in_repeated_windows(w).alias("repeated"))

    def count_characters(rest: Column) -> Column:
        """All classes, from what is left of the text without the first."""
        return F.struct(
            (F.length(text) - F.length(rest)).alias("class_0"),
            *[_removed(rest, c).alias(f"class_{k}") for k, c in enumerate(CLASSES) if k],
            _removed(rest, r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(f"[^{_SPACE}]")))
    held = F.filter(_plain_words(text), lambda w: w.isin(common))
    word_counts = lambda h: F.array(*[F.size(h) - F.size(F.array_remove(h, w)) for w in common]).cast("array<double>")

    rows = docs.select(
        "doc_id",
        "lang",
        let(words, count_words).alias("counted"),
        let(F.regexp_replace(text, f"{CLASSES[0]}+", ""), count_characters).alias("characters"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(text).alias("n_chars"),
        let(held, word_counts).alias("common"),
    )
    n_words = F.col("counted.n").cast("long")
    share = F.transform("common", lambda n: n / F.greatest(n_words, F.lit(1)))
    rest = F.greatest(1 - F.aggregate(share, F.lit(0.0), lambda total, n: total + n), F.lit(0.0))
    return rows.select(
        "doc_id", "lang", n_words.alias("n_words"), F.col("counted.chars").alias("word_chars"), "characters.n_symbols", "n_dup_lines",
        F.col("counted.repeated").cast("long").alias("n_repeat_words"),
        _histogram([F.col(f"characters.class_{k}") for k in range(len(CLASSES))], F.col("n_chars")).alias("characters"),
        F.concat(share, F.array(rest)).alias("words"),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms: 0 if equal, 1 if nothing is shared."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def _fails_plain_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and a verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` marks texts of under ten words, and those with over a fifth
    of their words in repeated five-word windows.  ``kept`` is false for these
    and for texts whose ``divergence`` from every reference exceeds the limit
    for their length.
    Every ``lang`` with a good text of 50 words has a reference.  Where a text's
    language has none, ``divergence`` is NULL and the plain rules decide.  A text
    without ``lang`` is held against all references.  A NULL text has no words.  Repeated rows are
    judged alike, other columns ignored.
    """
    common = common_words(docs)
    rows = staged(text_statistics(docs, common), "text-statistics").withColumn("base_failed", _fails_plain_rules())
    good = rows.where(~F.col("base_failed") & F.col("lang").isNotNull() & (F.col("n_words") >= MIN_JUDGED_WORDS))
    sizes = {"characters": len(CLASSES) + 1, "words": len(common) + 1}
    means = {h: F.array(*[F.avg(F.get(h, F.lit(k))) for k in range(n)]).alias(h) for h, n in sizes.items()}
    references = good.groupBy("lang").agg(*means.values()).orderBy("lang").collect()
    distances = [
        (jensen_shannon(F.col("characters"), F.lit(r["characters"])) + jensen_shannon(F.col("words"), F.lit(r["words"]))) / 2
        for r in references
    ]
    known = F.col("lang").isNull() | F.col("lang").isin([r["lang"] for r in references])
    divergence = F.when(known, F.array_min(F.array(*distances))) if distances else F.lit(None).cast("double")
    allowed = MAX_DIVERGENCE + CHANCE_DIVERGENCE / F.sqrt("n_words")
    unlike = (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.coalesce("divergence", F.lit(0.0)) > allowed)
    return rows.withColumn("divergence", divergence).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~unlike).alias("kept"), "divergence",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table; see :func:`judge_quality`."""
    return judge_quality(read_table(spark, data_dir, "documents"))
