"""Text statistics against plain Python, and verdicts on labelled documents."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.quality import document_quality, jensen_shannon, judge_quality


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_python(spark):
    dice = random.Random(9)
    texts = [" ".join(dice.choices(["a", "b", "é😀", "#|", "\n", "c\n", "\t", " "], k=dice.randrange(60))) for _ in range(400)]
    texts += [None, "", " \n \n", "one two three " * 9000]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "x", None), (3, texts[3], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("words", F.lit(1))
    found = judge_quality(docs).collect()
    texts = {i: t for i, t, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        want = statistics(texts[r.doc_id])
        assert tuple(r[1:6]) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    assert judge_quality(docs.limit(0)).collect() == []


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.2, 0.7]
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, middle) if a)
    found = spark.range(1).select(jensen_shannon(F.lit(p), F.lit(q)), jensen_shannon(F.lit(p), F.lit(p))).first()
    assert abs(found[0] - math.sqrt((kl(p) + kl(q)) / 2)) < 1e-9 and found[1] == 0


def test_every_language_has_a_reference(spark):
    dice = random.Random(6)

    def prose(letters, n=120):  # invented words, a few of them common
        words = ["".join(dice.choices(letters, k=dice.randrange(2, 7))) for _ in range(400)]
        return lambda: " ".join(dice.choices(common[letters] + words, [12] * 4 + [1] * 400, k=n)) + "."

    korean, latin = "가나다라마바사아자차카타파하", "abcdefghijklmnop"
    common = {korean: ["그리고", "이", "그", "수"], latin: ["the", "of", "and", "to"]}
    write = {"ko": prose(korean), "en": prose(latin)}
    rows = [(i, write[lang](), lang) for i, lang in enumerate(["ko", "en"] * 30)]
    rows += [(100, write["ko"](), None), (101, "#$ %& 12 " * 3 + " ".join(f"{k}#%&*{k * k}" for k in range(80)), "ko")]
    rows += [(102, " ".join(write["ko"]().split()[:40]), "xx")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, r in found.items() if not r.kept] == [101]
    assert found[102].divergence is None and found[100].divergence < 0.15


def test_verdicts_follow_labels(spark, small_dir):
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    found = document_quality(spark, small_dir).join(labels, "doc_id")
    good = found.where("quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = found.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.95 and bad < 0.3
