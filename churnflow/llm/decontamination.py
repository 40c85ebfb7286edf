"""Benchmark passages in documents, found by spaced seeds.

A seed is a mask over neighbouring words: the hash of the words at its marked places ignores
the others, so a passage is still found when single words were replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import materialise, plain_words_of
from churnflow.operators.broadcast import broadcast_if_small

# Marked word offsets of each mask.
SEEDS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6))
SPAN = 1 + max(map(max, SEEDS))
# Up to so many different seeds of the benchmark are broadcast, at some 30 bytes each.
MAX_SEEDS = 4_000_000


def _seed_rows(texts: DataFrame, key: str) -> DataFrame:
    """One row for each place and mask of a text's ``words``: ``key``, ``place``, ``seed``.  They
    don't carry the text, which would be copied once for each of its words."""
    places = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    hashes = F.array(*[F.xxhash64(F.lit(i), *[F.get("words", F.col("place") + o) for o in mask])
                       for i, mask in enumerate(SEEDS)])
    return (texts.select(key, "words", F.explode(places).alias("place"))
            .select(key, "place", F.explode(hashes).alias("seed")))


def _most_equal(a: Column, b: Column, window: int) -> Column:
    """The most places of a ``window`` at which both lists have the same word."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    # Equal words before each place; a window's count is the difference of two of them.
    before = F.aggregate(same, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    ends = F.sequence(F.least(F.lit(window), F.size(a)), F.size(a))
    return F.element_at(F.transform(F.array(before), lambda sums: F.array_max(F.transform(
        ends, lambda end: F.get(sums, end) - F.get(sums, F.greatest(F.lit(0), end - window))))), 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 20, min_percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_equal, n_compared`` for every document that holds a passage of a
    benchmark item: at least ``min_percent`` of a window of the item's words stand in the
    document in the same order and at the same distances.

    The window has ``window`` words, or the whole item if that is shorter; of several windows
    the best is returned.  Words are compared without case and punctuation.  Every text is
    searched in full: its seeds are looked up in those of the benchmark, numbers that are
    broadcast after a check of how many there are and joined by shuffle beyond it.  Words are
    read again, and compared, only for texts with a hit.  Items with fewer words
    than a seed spans (7) are too short to tell a leak from chance and never match; nor do
    null or empty texts.  Repeated rows give one result; null ids are kept as null.
    """
    items = materialise(benchmark.select("item_id", plain_words_of(F.col("text")).alias("item_words")).distinct()
                        .withColumn("item", F.xxhash64("item_id", "item_words")), "benchmark-items")
    seeds = materialise(_seed_rows(items.select("item", F.col("item_words").alias("words")), "item")
                        .withColumnRenamed("place", "item_place"), "benchmark-seeds")
    # An id may be null or have several texts.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    known = materialise(seeds.select("seed").distinct(), "known-seeds")
    found = materialise(_seed_rows(texts.select("row", plain_words_of(F.col("text")).alias("words")), "row")
                        .join(broadcast_if_small(known, MAX_SEEDS), "seed", "left_semi"), "seed-hits")
    # Hits at the same distance belong to one passage.
    passages = materialise(found.join(seeds, "seed").groupBy("row", "item", (F.col("place") - F.col("item_place")).alias("shift"))
                           .agg(F.collect_set("item_place").alias("places")), "passages")
    rows = materialise(passages.select("row").distinct(), "rows-with-hits")
    words = (texts.join(broadcast_if_small(rows), "row", "left_semi").dropDuplicates(["row"])
             .select("row", "doc_id", plain_words_of(F.col("text")).alias("words")))

    def equal(place: Column) -> Column:
        """The most equal words in a window that holds the hit at this place of the item."""
        start = F.greatest(F.lit(0), place + F.lit(SPAN - window))
        passage = F.slice("item_words", start + 1, place - start + F.lit(max(window, SPAN)))
        # A hit near a text's start is compared from the text's first word on.
        first = start + F.col("shift")
        missing = F.greatest(F.lit(0), -first)
        return _most_equal(passage, F.concat(F.array_repeat(F.lit(None).cast("string"), missing),
                                             F.slice("words", first + missing + 1, F.size(passage) - missing)), window)

    compared = words.join(passages, "row").join(items, "item").select(
        "doc_id", "item_id", F.least(F.lit(window), F.size("item_words")).alias("n_compared"),
        F.array_max(F.transform("places", equal)).alias("n_equal"))
    best = compared.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        (F.col("n_equal") / F.col("n_compared")).alias("share"), "n_equal", "n_compared")).alias("best"))
    return (best.select("doc_id", "item_id", "best.n_equal", "best.n_compared")
            .where(100 * F.col("n_equal") >= min_percent * F.col("n_compared")))


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept."""
    leaks = materialise(find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct(), "leaking")
    return docs.join(broadcast_if_small(leaks), docs["doc_id"].eqNullSafe(leaks["_leaking"]), "left_anti")
