"""Links between items that share a bucket, without forming all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import discard, materialise
from churnflow.llm.components import connected_components


def link_buckets(members: DataFrame, sketches: DataFrame, likely: Callable[[str, str], Column],
                 confirm: Callable[[DataFrame], DataFrame], name: str, turns: int = 2) -> DataFrame:
    """``node, component`` of the items that are linked with another one.

    ``members`` has ``bucket, item``; ``sketches`` has one row for each ``item`` with what
    ``likely`` compares, a cheap test of two items' columns under the prefixes ``a_`` and
    ``b_``.  ``confirm`` takes candidate pairs ``a, b`` and returns the true links among them.

    In each turn every item is compared with one pivot of each of its buckets: first with the
    item that meets the most others in all buckets, then with others picked by hash.  That
    joins most of a large group.  Last, items that are still apart from a pivot are compared
    with all of the bucket's items outside their own component, each pair in the first bucket
    that both are in.  So two linked items always end in one component, while few pairs of a
    large group are ever formed.

    What is found per bucket or item is written before it is joined back, so that Spark can
    split the join on a bucket that holds very many items.
    """
    columns = sketches.columns
    sizes = materialise(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), f"{name}-sizes")
    # Sketches are looked up for shared buckets only; most buckets hold a single item.
    crowded = materialise(members.join(sizes, "bucket").join(sketches, "item"), f"{name}-buckets")
    met = materialise(crowded.groupBy("item").agg(F.sum("n").alias("met")), f"{name}-met")
    placed = materialise(crowded.join(met, "item").withColumn("own", F.col("item")), f"{name}-members")
    # A bucket of two is settled by its first comparison.
    larger = crowded.where("n > 2").join(met, "item")

    def pairs(df: DataFrame) -> DataFrame:
        return df.select(F.least("a_item", "b_item").alias("a"), F.greatest("a_item", "b_item").alias("b")).distinct()

    def side(df: DataFrame, prefix: str, *more: str) -> DataFrame:
        return df.select("bucket", *[F.col(c).alias(prefix + c) for c in [*columns, "own", *more]])

    links = groups = None
    for turn in range(turns):
        # Copies keep most of what they share with their original, so that one meets most others.
        order = F.struct("met", "item") if turn == 0 else F.struct(F.xxhash64(F.lit(turn), "bucket", "item"), "item")
        pivots = materialise(placed.groupBy("bucket").agg(F.max_by(F.struct(*columns, "own"), order).alias("p"))
                             .select("bucket", "p.*"), f"{name}-pivots")
        facing = side(placed, "a_").join(side(pivots, "b_"), "bucket").where("a_own <> b_own")
        close = materialise(pairs(facing.where(likely("a_", "b_"))), f"{name}-pairs")
        found = materialise(confirm(close), f"{name}-links")
        discard(pivots, close)
        if turn and found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links, name)
        own = groups.select(F.col("node").alias("item"), "component")
        last, placed = placed, materialise(larger.join(own, "item", "left").withColumn("own", F.coalesce("component", "item"))
                                           .drop("component"), f"{name}-members")
        discard(last)
    mains = placed.groupBy("bucket").agg(F.max_by("own", F.struct("met", "item")).alias("main"), F.min("own").alias("low"),
                                         F.max("own").alias("high")).where("low < high").select("bucket", "main")
    mains = materialise(mains, f"{name}-mains")
    split = materialise(placed.join(mains, "bucket"), f"{name}-split")
    discard(sizes, crowded, met, placed, mains)
    split = split.join(split.groupBy("item").agg(F.collect_set("bucket").alias("buckets")), "item")
    # Of two items in different components, one at least is apart from the pivot.
    rest = (side(split.where("own <> main"), "a_", "main", "buckets").join(side(split, "b_", "buckets"), "bucket")
            .where((F.col("a_own") != F.col("b_own")) & ((F.col("b_own") == F.col("a_main")) | (F.col("a_item") < F.col("b_item")))
                   & likely("a_", "b_") & (F.array_min(F.array_intersect("a_buckets", "b_buckets")) == F.col("bucket"))))
    more = materialise(confirm(materialise(pairs(rest), f"{name}-rest")), f"{name}-more")
    return groups if more.isEmpty() else connected_components(links.unionByName(more), name)
