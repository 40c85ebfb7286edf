"""Hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnflow.llm import hard_negatives
from churnflow.llm.hard_negatives import falling_sums, mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every):
    ids, x, labels = [np.array(c) for c in zip(*[(r[0], np.floor(256 * np.array(r[1], np.float64)), r[2]) for r in rows])]
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = (x @ x[i]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found |= {(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("part", [65_536, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_PART", part)
    monkeypatch.setattr(hard_negatives, "SEED_ROWS", 60)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 7))
    vectors = [(centres[rng.integers(12)] + 0.2 * rng.normal(size=7)).round(2).tolist() for _ in range(400)]
    vectors += [vectors[0]] * 200
    rows = [(i, v, int(rng.integers(3)), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "x"), (1010, vectors[0], None, "x"), (1020, [float("nan")] * 7, 1, "x"), (1030, [None] * 7, 1, "x"),
           (1040, [float("inf")] + [0.0] * 6, 1, "x"), (None, vectors[0], 1, "x")]
    table = spark.createDataFrame(rows + odd + rows[:3], ROWS)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 10)


def test_no_vectors_have_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, ""), (1, [], 1, ""), (2, [-1.0, 2.0], 2, "")], ROWS)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 1


def test_sums_fall():
    a, b = np.array([3.0, -1.0, 5.0]), np.array([2.0, 0.0, -np.inf])
    got = list(falling_sums(a, b))
    assert [s for s, _, _ in got] == [7, 5, 5, 3, 1, -1] and len({(i, j) for _, i, j in got}) == 6
