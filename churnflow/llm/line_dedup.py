"""Lines that repeat an earlier line of the corpus, exactly or within a few edits.

A line within ``k`` edits of another shares one of its ``k + 1`` segments, at a place that the
lengths bound.  Lines that share such a segment are compared by banded bit-parallel edit
distance: for each number of edits one bit mask holds the reachable diagonals of the band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.buckets import link_buckets
from churnflow.llm.common import discard, materialise, unused_name
from churnflow.operators.broadcast import broadcast_if_small

# Any character but white space.
WORD = r"[^\x20\x09-\x0D]"


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """``array(struct(bucket, indexed))``: the segments of a line, and its substrings that may
    equal a segment of a line up to ``edits`` characters shorter.

    ``line`` is in UTF-32, where a substring is found without reading what stands before it.
    """
    keys = []
    parts = edits + 1
    for shorter in range(edits + 1):
        size = length - shorter
        for i in range(parts):
            # The last segments take what the division leaves over.
            long_ones = size % parts
            width = F.floor(size / parts) + F.when(F.lit(i) >= parts - long_ones, 1).otherwise(0)
            start = F.floor(size / parts) * i + F.greatest(F.lit(0), i - (parts - long_ones))
            # Edits before the segment shift it by as many places at most, those after it
            # likewise, counted from the end.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                text = F.substring(line, (4 * (start + shift) + 1).cast("int"), (4 * width).cast("int"))
                keys.append(F.struct(F.xxhash64(size, F.lit(i), text).alias("bucket"),
                                     F.lit(shorter == 0 and shift == 0).alias("indexed")))
    return F.array(*keys)


def _pair_bits(line: str) -> Column:
    """64 bits, each telling whether an odd number of the line's character pairs fall on it."""
    return F.expr(f"""
        aggregate(sequence(1, length({line}) - 1), 0L,
                  (bits, i) -> bits ^ shiftleft(1L, cast(xxhash64(substring({line}, i, 2)) & 63 as int)))""")


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether the lines in columns ``a`` and ``b`` are at most ``edits`` edits apart."""
    band = 2 * edits + 1
    match = " | ".join(f"if(coalesce(get(x, j + {d - edits}) = c, false), {1 << d}, 0)" for d in range(band))
    start = ", ".join(f"'r{e}', {sum(1 << (edits + i) for i in range(e + 1))}" for e in range(edits + 1))
    now = ["(s.r0 & m)"]
    for e in range(1, edits + 1):
        # One edit more: another character, one added, one left out.
        now.append(f"((s.r{e} & m) | s.r{e - 1} | shiftright(s.r{e - 1}, 1) | (shiftleft({now[-1]}, 1) & {(1 << band) - 1}))")
    step = ", ".join(f"'r{e}', {x}" for e, x in enumerate(now))
    chars = f"named_struct('x', split({a}, ''), 'y', split({b}, ''))"
    return F.expr(f"""
        abs(length({a}) - length({b})) <= {edits} and
        element_at(transform(array({chars}), p -> aggregate(
            transform(p.y, (c, j) -> {match.replace('get(x,', 'get(p.x,')}),
            named_struct({start}), (s, m) -> named_struct({step}),
            s -> (shiftright(s.r{edits}, size(p.x) - size(p.y) + {edits}) & 1) = 1)), 1)""")


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``doc_id, text_key, line_no, class_id, kept`` for every line.

    Lines within ``edits`` edits of each other, directly or over other lines, are one class;
    ``kept`` marks its first line, by doc_id and line number (from 0).  Lines of less than
    ``min_chars`` characters, of which a few edits can make quite another line, are one class
    only when they are equal.  Short lines without a word part paragraphs and are all kept.
    A null text has no lines.
    Repeated rows count as one document, so their lines are judged alike; ``text_key`` tells
    apart different texts under one doc_id.
    """
    every = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    long = F.length("line") >= min_chars
    every = every.withColumn("item", F.when(long | F.col("line").rlike(WORD), F.xxhash64("line")).otherwise(F.xxhash64("text_key", "line_no")))
    lines = every.where(long)
    wide = lines.select("item", F.length("line").alias("length"), F.encode("line", "UTF-32").alias("line"))
    keys = wide.select("item", F.explode(segment_keys(F.col("line"), F.col("length"), edits)).alias("k")).select("item", "k.*")
    # Read twice: to find the segments that different lines share, and then their lines.
    keys = materialise(keys, "segments")
    shared = (keys.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high"), F.max("indexed").alias("indexed"))
              .where("low < high and indexed").select("bucket"))
    shared = materialise(shared, "shared-segments")
    members = materialise(keys.join(broadcast_if_small(shared), "bucket").select("bucket", "item").distinct(), "segment-members")
    discard(keys, shared)
    needed = materialise(members.select("item").distinct(), "compared-lines")
    texts = materialise(lines.select("item", "line").join(broadcast_if_small(needed), "item", "left_semi")
                        .dropDuplicates(["item"]).withColumn("pairs", _pair_bits("line")), "line-texts")

    def likely(a: str, b: str) -> Column:
        # An edit takes out two pairs of neighbouring characters and puts in two at most.
        return F.bit_count(F.col(a + "pairs").bitwiseXOR(F.col(b + "pairs"))) <= 4 * edits

    def confirm(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("item").alias("a"), F.col("line").alias("line_a")), "a")
                .join(texts.select(F.col("item").alias("b"), F.col("line").alias("line_b")), "b"))
        return both.where(within_edits("line_a", "line_b", edits)).select("a", "b")

    groups = link_buckets(members, texts.select("item", "pairs"), likely, confirm, "lines")
    found = materialise(
        every.select("doc_id", "text_key", "line_no", "item").join(groups.withColumnRenamed("node", "item"), "item", "left")
        .select("doc_id", "text_key", "line_no", F.coalesce("component", "item").alias("class_id")), "line-classes")
    discard(members, needed, texts)
    place = F.struct("doc_id", "text_key", "line_no")
    # Written first, so that Spark can split the join on a class that holds very many lines.
    repeated = materialise(found.groupBy("class_id").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"), "repeated-classes")
    return found.join(repeated, "class_id", "left").select(
        "doc_id", "text_key", "line_no", "class_id", (F.col("first").isNull() | F.col("first").eqNullSafe(place)).alias("kept"))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, all columns kept.  Documents of
    which no line with a word is left are dropped; those that had none before stay."""
    key, drops = unused_name(docs, "text_key"), unused_name(docs, "dropped_lines")
    dropped = (repeated_lines(docs, edits, min_chars).where("not kept").groupBy("text_key")
               .agg(F.collect_set("line_no").alias(drops)).withColumnRenamed("text_key", key))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drops))
    text = F.when(F.col(drops).isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return (docs.withColumn(key, F.xxhash64("doc_id", "text")).join(dropped, key, "left").withColumn("text", text)
            .where(F.col(drops).isNull() | F.col("text").rlike(WORD)).select(*docs.columns))
