"""License notices in texts: an exact set-similarity join with templates.

A template is found where a text block holds at least 90 % of its distinct
words.  Words are ordered by how many documents hold them, rarest first, so:

* prefix filter: a block with enough of a template's words must hold one of the
  few rarest; only places of those are looked at;
* length filter: a block with too few distinct words is out;
* positional filter: at the k-th rarest word, the rest of the template and the
  earlier words that the block does hold must still suffice.

What remains is verified on all words.  Besides that, fixed phrases are located
word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import let, same_text, staged
from quarry.operators.filters import with_columns_once
from quarry.sources.files import read_table

#: Phrases and the labels that they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices by which works usually name their license, and the labels that they give.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("agpl", "licensed under the gnu affero general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)
MIN_PERCENT = 90

#: What separates words: every ASCII character but letters and digits.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_GAP}]+"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD))


def _phrase_pattern(phrase: str) -> str:
    """The phrase's words one after another, whatever separates them, with A-Z as a-z."""
    words = ["".join(f"[{c}{c.upper()}]" for c in word) for word in phrase.split()]
    return f"(?<![^{_GAP}])" + f"[{_GAP}]+".join(words) + f"(?![^{_GAP}])"


def _phrase_places(text: Column, lower: Column, phrase: str) -> Column:
    """Struct of ``n``, ``first``, ``last``: how often the phrase stands in the text, and its outermost word positions.

    The pattern only runs on texts that hold all of the phrase's words somewhere.
    """
    pattern = _phrase_pattern(phrase)
    parts = F.split(text, pattern, -1)
    last = _count_words(text) - _count_words(F.element_at(parts, -1)) - len(phrase.split())
    found = F.struct(
        (F.size(parts) - 1).cast("long").alias("n"),
        _count_words(F.element_at(parts, 1)).cast("long").alias("first"),
        last.cast("long").alias("last"),
    )
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    holds = F.lit(True)
    for word in sorted(phrase.split(), key=len, reverse=True):
        holds = holds & F.contains(lower, F.lit(word))
    return F.when(holds & F.rlike(text, F.lit(pattern)), found).otherwise(none)


def text_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``places`` of the phrases, and the words of ``vocabulary`` that each text holds."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def read(lower: Column) -> Column:
        words = F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))
        places = F.array(*[_phrase_places(text, lower, phrase) for phrase in PHRASES])
        counted = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.array_intersect(w, F.lit(vocabulary)).alias("held")))
        return F.struct(counted.alias("counted"), places.alias("places"))

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), let(F.lower(text), read).alias("found"))
    return rows.select("doc_id", "text_hash", "found.counted.*", "found.places")


def find_license_blocks(docs: DataFrame, words: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Text blocks that hold a template: ``doc_id``, ``text_hash``, ``label``, ``word``, ``containment``.

    ``word`` is the position of one of the template's rarest words there.  A
    block reaches as far to both sides of it as the template is long.  ``words``
    comes from :func:`text_words` for the same ``docs`` and all template words;
    only texts that hold enough of a template at all are read again.
    """
    spark = docs.sparkSession
    counted = words.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    frequency = {r["word"]: r["n"] for r in counted.collect()}

    prefixes, enough = [], F.lit(False)
    for label, template in templates:
        ordered = sorted(set(template.split()), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(len(ordered) * MIN_PERCENT / 100)
        enough = enough | (F.size(F.array_intersect("held", F.lit(ordered))) >= needed)
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            prefixes.append((word, label, ordered, place, needed, len(template.split())))
    schema = "word string, label string, template array<string>, place int, needed int, reach int"
    prefixes = F.broadcast(spark.createDataFrame(prefixes, schema))

    candidates = staged(words.where(enough).select("doc_id", "text_hash").distinct(), "license-candidates")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts = texts.join(candidates, same_text(texts, candidates), "left_semi")
    texts = with_columns_once(texts, {"words": F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))}).drop("text")
    places = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word")).join(prefixes, "word")
    begin = F.greatest(F.col("at") - F.col("reach"), F.lit(0))
    block = F.array_distinct(F.slice("words", begin + 1, F.col("at") - begin + F.col("reach") + 1))
    places = places.select("doc_id", "text_hash", "label", "at", "template", "place", "needed", block.alias("block"))
    places = places.where(F.size("block") >= F.col("needed"))
    earlier = F.size(F.array_intersect(F.slice("template", F.lit(1), F.col("place")), "block"))
    places = places.where(earlier + F.size("template") - F.col("place") >= F.col("needed"))
    common = F.size(F.array_intersect("template", "block"))
    return places.where(common >= F.col("needed")).select(
        "doc_id", "text_hash", "label", F.col("at").alias("word"), (common / F.size("template")).alias("containment")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each text names: one row per row of ``docs``, with its ``doc_id``.

    ``n_words`` counts words (runs of letters, digits and anything beyond
    ASCII), ``n_base`` the places of the phrases, ``first_word`` and
    ``last_word`` their outermost positions, NULL without any.  ``base_labels``
    come from phrases, ``labels`` from templates too; both are distinct, sorted
    and joined by commas.  ``score`` is the best containment of a template, and 1
    with a phrase.  A NULL text is empty.  Other columns are ignored.
    """
    vocabulary = sorted({w for _, template in TEMPLATES for w in template.split()})
    rows = staged(text_words(docs, vocabulary), "text-words")
    blocks = find_license_blocks(docs, rows).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment")
    )
    blocks = staged(blocks, "license-blocks")
    joined = rows.join(blocks, same_text(rows, blocks), "left").select(rows["*"], "found", "containment")
    base = F.array_compact(
        F.array(*[F.when(F.get("places", F.lit(k))["n"] > 0, F.lit(label)) for k, label in enumerate(PHRASES.values())])
    )
    labels = F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id",
        "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in the whole ``documents`` table; see :func:`scan_licenses`."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
