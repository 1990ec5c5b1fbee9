"""Language prediction: accuracy on held-out documents, and odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_id
from quarry.llm.language_id import identify_language, train


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    found = language_id.document_languages(spark, small_dir)
    assert found.count() == docs.count()
    judged = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_examples_have_the_smallest_hashes_of_their_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "EXAMPLES_PER_LANGUAGE", 30)
    rows = spark.range(3000).selectExpr("id % 2900 AS doc_id", "IF(id % 2900 % 50 = 0, 'fr', 'en') AS lang").repartition(7)
    hashed = sorted((r.h, r.doc_id, r.lang) for r in rows.select("*", F.xxhash64("doc_id").alias("h")).collect())
    want = [(i, lang) for name in ("en", "fr") for _, i, lang in [r for r in hashed if r[2] == name][:30]]
    assert sorted(map(tuple, language_id.chosen_ids(rows).collect())) == sorted(want)


def test_kernel_counts_shared_ngrams():
    a, b = language_id.ngram_presence("Hola"), language_id.ngram_presence("hola, ola")
    kernel = language_id._kernel(np.stack([a]), (b / np.sqrt(b.sum()))[:, None].astype(np.float32))
    assert abs(kernel[0, 0] - (a & b).sum() / np.sqrt(a.sum() * b.sum())) < 1e-5


def test_odd_rows(spark):
    rows = [(i, ["uno dos tres", "one two three"][i % 2] + f" {i}", ["es", "en"][i % 2]) for i in range(40)]
    rows += [(None, "uno", "es"), (50, None, "en"), (51, "tres", None), (1, "one two three 1", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs)
    texts = [None, "", " 12 + 7 !", "ÑANDÚ", "dos tres", "two three", "dos " * 50_000]
    odd = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    found = [(r.lang_pred, r.score) for r in identify_language(odd, model).collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert found[3][0] in ("es", "en") and [f[0] for f in found[4:]] == ["es", "en", "es"]
    assert all(0 <= f[1] <= 1 for f in found)
    assert train(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_language(odd, None).collect()} == {"und"}
