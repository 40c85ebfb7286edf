"""The tree learner: leaves found by tables, and the memory a fit needs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnflow.operators.boosting import LeafFinder, Trees, fit_trees, one_task_each


def _rows(n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(3)
    x = np.round(random.normal(size=(n, width)), 1)
    return x, (x[:, 0] * x[:, 1] + random.normal(size=n) > 0).astype(float)


def _walk(trees: Trees, root: int, row: np.ndarray) -> int:
    node = root
    while trees.feature[node] >= 0:
        node = (trees.left if row[trees.feature[node]] <= trees.threshold[node] else trees.right)[node]
    return node


@pytest.mark.parametrize("num_leaves", [1, 31, 64, 150])
def test_leaves_are_those_that_a_walk_reaches(num_leaves):
    x, y = _rows(3000, 4)
    trees = fit_trees(x, y, 3, 0.1, num_leaves, 5)
    # Values on, between and beyond the thresholds, and one that compares with none.
    rows = np.concatenate([x[:200], x[:50] * 1.37, [[np.nan, 9, -9, 0], [np.inf, -np.inf, np.nan, 0.05]]])
    found = list(LeafFinder(trees).leaves(rows))
    assert [list(f) for f in found] == [[_walk(trees, root, row) for row in rows] for root in trees.roots]
    raw = trees.base + sum(trees.value[f] for f in found)
    assert Trees.parse(trees.dump()).probability(rows) == pytest.approx(1 / (1 + np.exp(-raw)))
    expected = trees.expected()
    moved = trees.contributions(rows, expected).sum(axis=1) + trees.base + expected[trees.roots].sum()
    assert moved == pytest.approx(raw)


def test_a_fit_needs_little_more_memory_than_its_rows():
    x, y = _rows(20_000, 30)
    tracemalloc.start()
    try:
        fit_trees(x, y, 2, 0.1, 31, 20)
        assert tracemalloc.get_traced_memory()[1] < x.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n", [6, 15])
def test_no_task_has_two_fits(spark, n):
    rows = spark.range(20_000).select((F.col("id") % n).cast("int").alias("fit"), "id")
    tasks = one_task_each(rows, n).select("fit", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r.fit for r in tasks}) == len({r.task for r in tasks}) == n
