"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import discard, materialise, shuffles_freed


# As many links as a task holds at a time.
STRETCH = 500_000


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node of the links ``a, b`` but the smallest of its component a link to that one."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    every = np.arange(len(nodes))
    low = every.copy()
    while (low[a] != low[b]).any():
        np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
        while (low[low] != low).any():
            low = low[low]
    return nodes[low < every], nodes[low[low < every]]


def _flatten(stretch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flat() -> pa.RecordBatch:
            stars = _stars(*[np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in range(2)])
            return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in stars], ["a", "b"])

        for batch in batches:
            if held and n + len(batch) > stretch:
                yield flat()
                held, n = [], 0
            held.append(batch)
            n += len(batch)
        if held:
            yield flat()
    return run


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _state(edges: DataFrame) -> tuple:
    with shuffles_freed(edges.sparkSession):
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, name: str = "components", stretch: int = STRETCH) -> DataFrame:
    """``node, component`` for every node of ``edges`` (its first two columns, long ids);
    ``component`` is the smallest node that can be reached.

    Tasks first flatten the links they hold, up to ``stretch`` at a time, to stars around the
    smallest node.  That settles a graph of no more links; a larger one is left with fewer.

    Then alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node it knows, then its smaller ones.  Trees flatten to stars in a number
    of steps that grows with the logarithm of the longest path.  Minima are combined before
    the shuffle and written before they are joined back: Spark then broadcasts them while they
    are small, and beyond that splits the join on a node with very many neighbours.  It can do
    neither when the join reads the shuffle of the aggregate itself.  Self-links and nulls are
    ignored; no edges give no rows.
    """
    first, second = edges.columns[:2]
    pairs = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    large = materialise(pairs.where("a <> b").distinct(), f"{name}-larger")
    settled = large.count() <= stretch
    lowest = materialise((large.coalesce(1) if settled else large).mapInArrow(_flatten(stretch), "a long, b long"), f"{name}-lowest")
    now = materialise(lowest if settled else lowest.distinct(), name)
    discard(large, lowest)
    before, state = None, None if settled else _state(now)
    while state != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = materialise(_lowest_neighbour(both).select("a", F.least("a", "low").alias("low")), f"{name}-lowest")
        large = materialise(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .where("a <> b").distinct(), f"{name}-larger")
        lowest = materialise(_lowest_neighbour(large), f"{name}-lowest")
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        last, now = now, materialise(small, name)
        discard(last, low, large, lowest)
        before, state = state, _state(now)
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
