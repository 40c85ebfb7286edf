"""Bad rows, drift and calibration on small tables made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from churnflow.operators.validation import drift

NAN = float("nan")


def test_drift_equals_brute_force(spark):
    rng = random.Random(3)

    def rows(n, shift):
        return [(rng.choice(["1", "2", "05", None]), rng.choice([None, NAN, *[float(i + shift) for i in range(6)]]), None) for _ in range(n)]

    old, new = rows(200, 0), {"a": rows(40, 1), "b": rows(7, 0)}
    kind = "city string, bd double, gender string"
    batches = spark.createDataFrame([(b, *r) for b, of in new.items() for r in of], "batch string, " + kind)
    got = {(r.batch, r.feature): tuple(r)[2:] for r in drift(spark.createDataFrame(old, kind), batches, ["bd"], ["city", "gender"]).collect()}
    assert len(got) == 6
    for b, of in new.items():
        for i, name in enumerate(("city", "bd", "gender")):
            x, y = [[r[i] for r in side if r[i] is not None and r[i] == r[i]] for side in (old, of)]
            if not x or not y:
                expected = None
            elif name == "bd":
                expected = max(abs(sum(v <= t for v in x) / len(x) - sum(v <= t for v in y) / len(y)) for t in x + y)
            else:
                expected = sum(abs(x.count(t) / len(x) - y.count(t) / len(y)) for t in set(x + y)) / 2
            assert got[b, name] == (pytest.approx(1 - len(x) / len(old)), pytest.approx(1 - len(y) / len(of)), expected and pytest.approx(expected))
