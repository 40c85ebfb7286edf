"""Logistic models over hashed text features, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm import hashing
from churnflow.llm.hashing import _BASE, _BYTE, mixed, powers, text_chunks, word_hashes

DIMENSIONS = 1 << 18
GRAM_BYTES = (5, 7)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) >> np.uint64(46)).astype(np.int32)


def _grams(data: np.ndarray) -> list[np.ndarray]:
    """For each size in ``GRAM_BYTES`` the features of all runs of so many bytes, in order."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, n)[:n], out=sums[1:])
    inverse = powers(pow(_BASE, -1, 2**64), n + 1)
    return [_slots((sums[g:] - sums[:-g]) * inverse[:n + 1 - g] + np.uint64(g)) if n >= g else np.zeros(0, np.int32)
            for g in GRAM_BYTES]


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct features: hashes of its words and of its 5- and 7-byte runs,
    A-Z as a-z.  A null or empty text has none."""
    seen = np.zeros(DIMENSIONS, bool)
    for _, data, bounds in text_chunks(texts):
        words, rows = word_hashes(data, bounds)
        words = _slots(words)
        # A text longer than a stretch comes alone; its stretches overlap by a run less one byte.
        long = len(data) > hashing.MAX_BYTES
        grams = [] if long else _grams(data)
        for low in range(0, len(data) if long else 0, hashing.MAX_BYTES):
            for values in _grams(data[low:low + hashing.MAX_BYTES + max(GRAM_BYTES) - 1]):
                seen[values] = True
        for i in range(len(bounds) - 1):
            low, high = bounds[i], bounds[i + 1]
            seen[words[rows[i]:rows[i + 1]]] = True
            for g, values in zip(GRAM_BYTES, grams):
                seen[values[low:max(low, high - g + 1)]] = True
            found = np.flatnonzero(seen).astype(np.int32)
            seen[found] = False
            yield found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def raw(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) + self.bias

    def raw_all(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The raw scores of many rows, whose features follow each other in ``values``."""
        sums = np.append(0.0, np.cumsum(self.weights[values], dtype=np.float64))
        ends = np.cumsum(lengths)
        return sums[ends] - sums[ends - lengths] + self.bias


def _telling(rows: list[np.ndarray], labels: np.ndarray, min_z: float) -> np.ndarray:
    """The features whose share of rows differs between the classes by ``min_z`` standard errors."""
    positive, all_rows = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for row, label in zip(rows, labels):
        all_rows[row] += 1
        positive[row] += label
    n1 = labels.sum()
    n0 = len(labels) - n1
    share = np.clip(all_rows / len(labels), 1e-12, 1 - 1e-12)
    z = (positive / n1 - (all_rows - positive) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return np.flatnonzero((np.abs(z) >= min_z) & (all_rows >= 4))


def telling_features(rows: DataFrame, features: str, min_z: float, most: int = DIMENSIONS) -> np.ndarray | None:
    """Which features' share of rows differs between labels ``y`` 1 and 0 by ``min_z`` standard errors,
    counted by Spark: the ``most`` that differ most.  None if a label is missing."""
    known = rows.where("y in (0, 1)")
    n1, n0 = known.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)).first()
    if not n1 or not n0:
        return None
    counts = known.select("y", F.explode(features).alias("f")).groupBy("f").agg(F.count("*").alias("n"), F.sum("y").alias("p"))
    share = F.least(F.col("n") / (n1 + n0), F.lit(1 - 1e-12))
    z = (F.col("p") / n1 - (F.col("n") - F.col("p")) / n0) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    used = np.zeros(DIMENSIONS, bool)
    telling = counts.select("f", F.abs(z).alias("z")).where(F.col("z") >= min_z)
    if most < DIMENSIONS:
        telling = telling.orderBy(F.desc("z"), "f").limit(most)
    used[[r.f for r in telling.select("f").collect()]] = True
    return used


def keep_telling(rows: DataFrame, features: str, others: list[str], min_z: float = 4.5) -> DataFrame:
    """``rows`` with only the telling features in the column ``features`` and in ``others``, so that
    only what a model can use reaches the driver."""
    used = telling_features(rows, features, min_z)
    if used is None:
        return rows

    @F.pandas_udf("array<int>")
    def only(x: pd.Series) -> pd.Series:
        return x.map(lambda f: f[used[f]])

    return rows.withColumns({c: only(F.col(c)) for c in [features, *others]})


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]] = (),
                 swap_penalty: float = 1.0, ridge: float = 1e-3, min_z: float = 4.5, steps: int = 300,
                 rate: float = 0.05, start: LinearModel | None = None) -> LinearModel:
    """Weights of present features, fitted by Adam on all rows; both classes weigh the same.

    Only features that tell the classes apart get a weight.  ``swaps`` has for each changed
    text the features it gained and lost; the squared change of the score is penalised.
    With ``start``, its weights are what the rows correct: the ridge pulls towards them.
    Without rows of both classes the model is a constant.
    """
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        return LinearModel(np.zeros(DIMENSIONS, np.float32), 3.0 if len(labels) and labels[0] else -3.0)
    used = _telling(rows, labels, min_z)
    column = np.full(DIMENSIONS, -1)
    column[used] = np.arange(len(used))

    def matrix(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Columns of the used features, and the row of each."""
        own = [c[c >= 0] for c in (column[p] for p in parts)] or [column[:0]]
        return np.concatenate(own), np.repeat(np.arange(len(own)), [len(c) for c in own])

    at, of_row = matrix(rows)
    share = labels.mean()
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    (gained, by_gain), (lost, by_loss) = matrix([a for a, _ in swaps]), matrix([b for _, b in swaps])
    change_at, change_of = np.concatenate([gained, lost]), np.concatenate([by_gain, by_loss])
    sign = np.repeat([1.0, -1.0], [len(gained), len(lost)])
    known = np.array([start.raw(r) for r in rows]) if start else 0.0
    w, n = np.zeros(len(used) + 1), len(used)
    m, v = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(np.bincount(of_row, w[at], len(rows)) + w[-1] + known) - labels) * importance
        slope = np.append(np.bincount(at, error[of_row], n) + ridge * w[:-1], error.sum())
        if len(change_at):
            change = np.bincount(change_of, w[change_at] * sign, len(swaps)) * 2 * swap_penalty / len(swaps)
            slope[:-1] += np.bincount(change_at, change[change_of] * sign, n)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[used] = w[:-1]
    return LinearModel(weights + start.weights, float(w[-1]) + start.bias) if start else LinearModel(weights, float(w[-1]))


def calibrated(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into log odds, fitted by Newton steps; both
    classes weigh the same."""
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        return 1.0, 0.0
    share = labels.mean()
    weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    scale = raw.std() or 1.0
    x = np.stack([raw / scale, np.ones(len(raw))], axis=1)
    line = np.zeros(2)
    target = labels * 0.98 + 0.01
    for _ in range(25):
        p = sigmoid(x @ line)
        slope = x.T @ (weight * (p - target)) + 1e-2 * line
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(line[0] / scale), float(line[1])
