"""The stages on made-up documents: each one's decision takes effect and clean documents stay."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from quarry.llm.tables import staged


def test_stages(spark, scratch_dir):
    dice = random.Random(3)

    def prose(n=80):
        return " ".join("".join(dice.choices("abcdefgh", k=4)) for _ in range(n))

    item, copied = prose(20), prose()
    insult = "zorgon"  # a made-up insult
    labelled = [(i, f"{prose(30)} {insult if i % 3 == 0 else ''} {prose(10)}") for i in range(1000, 1600)]
    docs = [
        (1, prose()), (2, f"{prose()} {insult} {prose()}"), (3, copied), (4, copied), (5, copied + " end"),
        (6, f"{prose()} {item} {prose()}"), (7, "token=abcdef123456 " + copied[::-1]), (8, None), (9, ""), (None, prose()), (1, "other"),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = lambda pairs: [(i, t, None, "s", len(t or "")) for i, t in pairs]
    spark.createDataFrame(rows(labelled), columns).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in labelled], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))

    given = docs_left = spark.createDataFrame(rows(docs), columns)
    gone = {"toxicity": [2], "near_duplicates": [4, 5], "decontamination": [6], "secrets": []}
    ids = [i for i, _ in docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_left = staged(stage(spark, docs_left, scratch_dir), name)
        assert docs_left.columns == given.columns
        ids = [i for i in ids if i not in gone[name]]
        assert sorted(r.doc_id or 0 for r in docs_left.collect()) == sorted(i or 0 for i in ids), name
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs_left.collect()}
    assert texts[7][0] == "[secret] " + copied[::-1] and texts[7][1] == len(texts[7][0])
    assert texts[8] == (None, 0)
    packed = corpus_pipeline.pack(spark, docs_left, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(ids)


def test_run_on_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 100
