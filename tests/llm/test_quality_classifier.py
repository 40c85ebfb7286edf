"""Co-trained quality scores: held-out accuracy, exchanged labels against brute force, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np

from churnflow.llm import quality_classifier as quality
from churnflow.llm.linear import DIMENSIONS, LinearModel

DOCS = "doc_id long, text string, lang string, source string, score string"
LABELS = "doc_id long, quality int, toxic int"


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]
    scored = quality.score_quality(docs, labels).where("held_out")
    rows = scored.join(labels.where("quality is not null"), "doc_id").collect()
    right = [r.kept == (r.quality == 1) for r in rows]
    print(sum(right), len(right))
    assert sum(right) / len(right) > 0.95


def test_exchanged_labels_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [([rng.randrange(40) for _ in range(rng.randrange(4))], [rng.randrange(40)]) for _ in range(300)]
    pool = spark.createDataFrame(rows, "words array<int>, facts array<int>").repartition(7)
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[:40] = np.arange(-20, 20) / 4
    views = [(LinearModel(weights, 0.25), 1.0, 0.0), (LinearModel(weights, 0.0), 0.5, 0.25)]
    odds = [[weights[w].sum() + 0.25 for w, _ in rows], [weights[f].sum() / 2 + 0.25 for _, f in rows]]
    limits = quality.sure_limits(pool, views, 0.2, 0.5)
    counts = quality.exchanged_counts(pool, views, limits)
    for k in (0, 1):
        # A fifth of 300 documents, half of them poor; equally sure ones are all taken.
        ranked = sorted(odds[k])
        taken = [[o <= min(ranked[29], -1.5) for o in odds[k]], [o >= max(ranked[-30], 1.5) for o in odds[k]]]
        for label in (0, 1):
            expected = np.zeros(DIMENSIONS + 1, np.int64)
            for row, used in zip(rows, taken[label]):
                if used:
                    np.add.at(expected, row[1 - k], 1)
                    expected[-1] += 1
            assert (counts[1 - k, label] == expected).all()


def test_odd_rows_are_scored(spark):
    rows = [(1, None, None, None, "x"), (2, "", "en", "web", "x"), (3, "a page " * 50_000, "en", "web", "x"), (None, "no id", "en", None, "x")]
    docs = spark.createDataFrame(rows + rows[1:2], DOCS)
    labels = spark.createDataFrame([(1, 1, None), (3, 0, 0), (None, 1, 1), (2, None, 0)], LABELS)
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id == 2}) == 1
    assert quality.score_quality(docs, labels.limit(0)).count() == 5
    assert quality.score_quality(docs.limit(0), labels).count() == 0
