"""Licence notices in documents, found by diagonal voting.

Every pair of neighbouring words is looked up in the notice templates.  A hit votes for the
diagonal ``place in the text - place in the template``: the words of a notice that stands in a
text in one piece vote for the same one, and those of a slightly changed notice for close ones.
Full licence texts are cut into short parts, each looked up like a notice, so a text that holds
only some passage of a licence is found as well.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.common import materialise, plain_words_of

# Short phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
# Short forms that refer to a licence by name; they count like phrases, but in ``labels`` only.
REFERENCES = {
    "apache": ["apache license", "apache 2 0"],
    "bsd": ["bsd license", "2 clause bsd", "3 clause bsd", "bsd 2 clause", "bsd 3 clause"],
    "cc": ["creative commons"],
    "cc0": ["cc0 1 0"],
    "gpl": ["gnu gpl", "gpl license"],
    "mit": ["mit license", "mit licence", "mit licensed"],
    "mpl": ["mozilla public license", "mpl 2 0"],
}
# Opening words of common notices; a text may differ from them in some words.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc": "this work is licensed under a creative commons attribution license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}


# Files of full licence texts, each with its label.
FULL_TEXTS = {"apache": "apache", "bsd": "bsd", "cc0": "cc0", "gpl-2": "gpl", "gpl-3": "gpl", "mit": "mit", "mpl": "mpl"}
# Any passage of twice as many words holds a whole part.
PART_WORDS = 16
# Pairs such as "of the" stand in more parts than this; they tell nothing and are not looked up.
MAX_PARTS = 20


def _parts() -> list[tuple[str, list[str]]]:
    """Label and words of every part of the full texts."""
    parts = []
    for name, label in FULL_TEXTS.items():
        text = files("churnflow.llm").joinpath("licenses", name + ".txt").read_text("utf-8")
        words = re.findall(r"[a-z0-9]+", text.lower())
        # The last part may overlap the one before it.
        parts += [(label, words[i:i + PART_WORDS])
                  for i in [*range(0, len(words) - PART_WORDS, PART_WORDS), len(words) - PART_WORDS]]
    return parts


def _templates(spark) -> DataFrame:
    """One row for each word pair of the phrases, references, notices and licence parts: some
    ten thousand rows."""
    parts = _parts()
    often = Counter(pair for _, words in parts for pair in set(zip(words, words[1:])))
    templates = [(label, True, True, text.split()) for label, text in PHRASES.items()]
    templates += [(label, False, True, text.split()) for label, forms in REFERENCES.items() for text in forms]
    templates += [(label, False, False, text.split()) for label, text in NOTICES.items()]
    templates += [(label, False, False, words) for label, words in parts]
    rows = []
    for template, (label, base, exact, words) in enumerate(templates):
        pairs = [(i, *pair) for i, pair in enumerate(zip(words, words[1:])) if exact or often[pair] <= MAX_PARTS]
        rows += [(template, label, base, exact, i, len(pairs), a, b) for i, a, b in pairs]
    table = spark.createDataFrame(
        rows, "template int, label string, base boolean, exact boolean, at int, n_pairs int, w1 string, w2 string")
    return table.withColumn("pair", F.xxhash64("w1", "w2"))


def scan_licenses(docs: DataFrame, max_shift: int = 2, min_share: float = 0.7) -> DataFrame:
    """Every document with its licence phrases and notices.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the short phrases (count, smallest and largest start, labels); ``labels`` adds
    short references and the notices and parts of licences of which at least ``min_share`` of the word pairs were found on diagonals at
    most ``max_shift`` apart; ``score`` is the largest share found, 1 for a whole phrase.
    Words are compared without case.  A null or empty text has 0 words and no labels.  One
    row comes out for each row that goes in: results belong to id and text together, so
    repeated rows get equal results.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    texts = docs.select("doc_id", key, plain_words_of(F.col("text")).alias("words"))
    pairs = (texts.select("key", "words", F.explode(F.when(
                F.size("words") > 1, F.sequence(F.lit(0), F.size("words") - 2))).alias("place"))
             .select("key", "place", F.get("words", "place").alias("a"), F.get("words", F.col("place") + 1).alias("b"))
             .withColumn("pair", F.xxhash64("a", "b")))
    template = ["template", "label", "base", "exact", "n_pairs"]
    hits = (pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair").where("a = w1 and b = w2")
            .groupBy("key", *template, (F.col("place") - F.col("at")).alias("diagonal"))
            .agg(F.collect_set("at").alias("found")))
    in_order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(in_order) > max_shift)
    spans = (hits.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy("key", *template, "span")
             .agg(F.min("diagonal").cast("long").alias("start"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"))
             .withColumn("share", F.col("n_found") / F.col("n_pairs"))
             .where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= min_share)))
    base = F.col("base")
    labels = spans.groupBy("key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    sizes = texts.select("doc_id", "key", F.size("words").cast("long").alias("n_words"))
    return sizes.join(materialise(labels, "license-spans"), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
