"""Gradient-boosted trees for a bounded training sample, and their use on any number of rows.

The learner grows trees leaf by leaf on histograms of binned features.  Several models are
fitted side by side, each in a task of one Spark job; scoring is a vectorised function of a
row's features.
"""

from __future__ import annotations

import base64
import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 256


@dataclass
class Trees:
    """All nodes of all trees, one after the other; a leaf has feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gains: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return self.probabilities(x, [len(self.roots)])[:, 0]

    def probabilities(self, x: np.ndarray, counts: list[int]) -> np.ndarray:
        """A column for each of ``counts``: the probability by so many of the first trees.  Trees
        are grown one after the other, so these are what a fit of that many would give."""
        total, after = np.full(len(x), self.base), {0: np.full(len(x), self.base)}
        for n, leaf in enumerate(self._finder.leaves(x), 1):
            total += self.value[leaf]
            if n in counts:
                after[n] = total.copy()
        return 1 / (1 + np.exp(-np.stack([after[n] for n in counts], axis=1)))

    def expected(self) -> np.ndarray:
        """For each node the mean value of the training rows that passed it."""
        mean = self.value.copy()
        # Children come after their parents.
        for node in np.flatnonzero(self.feature >= 0)[::-1]:
            sides = np.array([self.left[node], self.right[node]])
            mean[node] = np.average(mean[sides], weights=self.rows[sides])
        return mean

    def contributions(self, x: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """How much each feature moved each row's log-odds: on the way down a tree, the change of
        the expected value at a split belongs to the feature split on."""
        moved = np.zeros((len(self.feature), len(self.gains)))
        for node in np.flatnonzero(self.feature >= 0):
            for child in (self.left[node], self.right[node]):
                moved[child] = moved[node]
                moved[child, self.feature[node]] += expected[child] - expected[node]
        out = np.zeros((len(x), len(self.gains)))
        for leaf in self._finder.leaves(x):
            out += moved[leaf]
        return out

    @cached_property
    def _finder(self) -> LeafFinder:
        return LeafFinder(self)

    def dump(self) -> str:
        out = io.BytesIO()
        np.savez_compressed(out, **{f.name: getattr(self, f.name) for f in fields(self)})
        return base64.b64encode(out.getvalue()).decode()

    @classmethod
    def parse(cls, text: str) -> Trees:
        with np.load(io.BytesIO(base64.b64decode(text))) as f:
            return cls(**{k: f[k] for k in f.files})


class LeafFinder:
    """Finds the leaves of many rows without leading each row down each tree.

    A split that sends a row to the right rules out the leaves on its left.  For each tree and
    feature a table has, for every place a value can have among the feature's thresholds, the
    leaves that remain, as bits from left to right.  The row's leaf is the first that remains in
    the tables of all features.
    """

    WORD = 64

    def __init__(self, trees: Trees):
        self.cuts = [np.unique(trees.threshold[trees.feature == j]) for j in range(len(trees.gains))]
        place = np.zeros(len(trees.feature), np.int64)
        for j, cuts in enumerate(self.cuts):
            own = trees.feature == j
            place[own] = np.searchsorted(cuts, trees.threshold[own])
        self.trees = [self._tables(trees, int(root), place) for root in trees.roots]

    def _tables(self, trees: Trees, root: int, place: np.ndarray) -> tuple[np.ndarray, list[dict[int, np.ndarray]]]:
        """The leaves from left to right and, for every ``WORD`` of them, each feature's table."""
        leaves, splits, todo = [], [], [(root, None)]
        while todo:
            node, first = todo.pop()
            if first is not None:  # all leaves on the left of this split are known
                splits.append((int(trees.feature[node]), int(place[node]), first, len(leaves)))
            elif trees.feature[node] < 0:
                leaves.append(node)
            else:
                todo += [(int(trees.right[node]), None), (node, len(leaves)), (int(trees.left[node]), None)]
        words = []
        for start in range(0, len(leaves), self.WORD):
            tables: dict[int, np.ndarray] = {}
            for j, at, low, high in splits:
                low, high = max(low - start, 0), min(high - start, self.WORD)
                if low < high:
                    if j not in tables:
                        tables[j] = np.full(len(self.cuts[j]) + 1, 2**self.WORD - 1, np.uint64)
                    tables[j][at + 1:] &= np.uint64(2**self.WORD - 1 - (2**high - 2**low))
            words.append(tables)
        return np.array(leaves), words

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For one tree after the other the leaf of each row."""
        places = [np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, x.T)]
        table_row, remain = np.empty((2, len(x)), np.uint64)
        for leaves, words in self.trees:
            found = np.zeros(len(x), np.int64)
            # The first leaves come last, as they go before the others.
            for start, tables in reversed(list(enumerate(words))):
                remain.fill(2**self.WORD - 1)
                for j, table in tables.items():
                    np.take(table, places[j], out=table_row, mode="clip")
                    remain &= table_row
                # A power of two is exact as a float, and its exponent is the place of the bit.
                lowest = ((remain & -remain).astype(np.float64).view(np.int64) >> 52) - 1023
                found = np.where(remain > 0, lowest + start * self.WORD, found) if len(words) > 1 else lowest
            yield leaves[found]


def _binned(x: np.ndarray, max_bins: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each feature its row of bin numbers, and the largest value of each bin but the last."""
    bins, cuts = np.zeros(x.shape[::-1], np.min_scalar_type(max_bins)), []
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        if len(values) > max_bins:
            values = np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)[1:-1], method="lower"))
            edges = values
        else:
            edges = (values[:-1] + values[1:]) / 2
        cuts.append(edges)
        bins[j] = np.searchsorted(edges, x[:, j], "left")
    return bins, cuts


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int, rate: float, num_leaves: int, min_rows: int,
              max_bins: int = BINS - 1) -> Trees:
    """Trees for log loss, each split chosen by its second-order gain; no randomness."""
    n, width = x.shape
    columns, cuts = _binned(x, max_bins)
    size = max((len(c) for c in cuts), default=0) + 1
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    raw = np.full(n, base)
    nodes: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "value", "rows")}
    roots, gains = [], np.zeros(width)

    def leaf(size: int) -> int:
        for k, v in (("feature", -1), ("threshold", 0.0), ("left", 0), ("right", 0), ("value", 0.0), ("rows", size)):
            nodes[k].append(v)
        return len(nodes["feature"]) - 1

    # Every tree starts from all rows, whose number in each bin stays the same.
    all_rows = np.stack([np.bincount(column, minlength=size) for column in columns])

    def histogram(rows: np.ndarray | None = None) -> np.ndarray:
        """Sums of both derivatives and the number of ``rows`` (or of all) in each feature's bins."""
        own_g, own_h = (g, h) if rows is None else (g[rows], h[rows])
        hist = np.empty((3, width, size))
        for j, column in enumerate(columns):
            own = (column if rows is None else column[rows]).astype(np.intp)
            hist[0, j], hist[1, j] = np.bincount(own, own_g, size), np.bincount(own, own_h, size)
            hist[2, j] = all_rows[j] if rows is None else np.bincount(own, minlength=size)
        return hist

    def best_split(hist: np.ndarray) -> tuple[float, int, int]:
        low = np.cumsum(hist, axis=2)
        high = low[:, :, -1:] - low
        allowed = (low[2] >= min_rows) & (high[2] >= min_rows) & (low[1] > 1e-3) & (high[1] > 1e-3)
        if not allowed.any():
            return 0.0, 0, 0
        total = low[:, 0, -1]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(allowed, low[0] ** 2 / low[1] + high[0] ** 2 / high[1] - total[0] ** 2 / total[1], 0.0)
        k = int(gain.argmax())
        return float(gain.flat[k]), k // size, k % size

    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        g, h = p - y, p * (1 - p)
        roots.append(leaf(n))
        everything = np.arange(n)
        hist = histogram()
        open_leaves = {roots[-1]: (everything, hist, best_split(hist))}
        queue = [(-open_leaves[roots[-1]][2][0], roots[-1])]
        while len(open_leaves) < num_leaves and queue:
            node = heapq.heappop(queue)[1]
            rows, hist, (gain, j, cut) = open_leaves[node]
            if gain <= 1e-9:
                break
            del open_leaves[node]
            is_low = columns[j][rows] <= cut
            parts = [rows[is_low], rows[~is_low]]
            small = int(len(parts[1]) < len(parts[0]))
            hists = [None, None]
            hists[small] = histogram(parts[small])
            hists[1 - small] = hist - hists[small]
            children = [leaf(len(part)) for part in parts]
            nodes["feature"][node], nodes["threshold"][node] = j, float(cuts[j][cut])
            nodes["left"][node], nodes["right"][node] = children
            gains[j] += gain
            for child, own, own_hist in zip(children, parts, hists):
                open_leaves[child] = (own, own_hist, best_split(own_hist))
                heapq.heappush(queue, (-open_leaves[child][2][0], child))
        for node, (rows, _, _) in open_leaves.items():
            nodes["value"][node] = float(-rate * g[rows].sum() / max(h[rows].sum(), 1e-9))
            raw[rows] += nodes["value"][node]
    kinds = {"feature": np.int16, "threshold": np.float64, "left": np.int32, "right": np.int32, "value": np.float64,
             "rows": np.int32}
    return Trees(np.array(roots, np.int32), **{k: np.array(v, kinds[k]) for k, v in nodes.items()}, gains=gains, base=base)


def one_task_each(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` with each of the ``n`` values of ``fit`` in a partition of its own.  Ranges or hashes
    of ``fit`` would often put two fits into one task, which then takes twice as long."""
    return rows.repartitionById(n, F.col("fit"))


def fit_side_by_side(rows: DataFrame, settings: list[dict]) -> dict[int, str]:
    """One model for each of ``settings``, from rows of ``fit, x, y`` whose ``fit`` is its place: they
    go to one task, so the caller bounds their number.  Returns the models as text."""
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        # Sums of floating-point numbers depend on the order of the rows.
        x, y = np.stack(group["x"].to_numpy()), group["y"].to_numpy(np.float64)
        order = np.lexsort([y, *x.T])
        own = int(group["fit"].iloc[0])
        return pd.DataFrame({"fit": [own], "model": [fit_trees(x[order], y[order], **settings[own]).dump()]})

    fitted = one_task_each(rows, len(settings)).groupBy("fit").applyInPandas(fit, "fit int, model string")
    return {r.fit: r.model for r in fitted.collect()}


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``churn_probability`` from the columns in ``inputCols``."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns, in the trees' order", TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "the fitted trees as text", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, trees: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted(self) -> Trees:
        return Trees.parse(self.getOrDefault(self.trees))

    def _transform(self, df: DataFrame) -> DataFrame:
        text, cache = self.getOrDefault(self.trees), {}

        @F.pandas_udf("double")
        def probability(x: pd.Series) -> pd.Series:
            trees = cache.get("trees") or cache.setdefault("trees", Trees.parse(text))
            return pd.Series(trees.probability(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

        return df.withColumn("churn_probability", probability(
            F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)])))

    def after_trees(self, df: DataFrame, counts: list[int]) -> DataFrame:
        """Adds ``probabilities``, one for each of ``counts``: the row's probability by the first trees."""
        text, cache = self.getOrDefault(self.trees), {}

        @F.pandas_udf("array<double>")
        def probabilities(x: pd.Series) -> pd.Series:
            trees = cache.get("trees") or cache.setdefault("trees", Trees.parse(text))
            return pd.Series(list(trees.probabilities(np.stack(x.to_numpy()), counts)) if len(x) else [], dtype="object")

        return df.withColumn("probabilities", probabilities(
            F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)])))

    def explain(self, df: DataFrame) -> DataFrame:
        """Adds ``base`` and ``contributions``, one number for each of ``inputCols``; together they
        are the log-odds of the row's probability."""
        text, cache = self.getOrDefault(self.trees), {}
        trees = self.fitted()
        base = trees.base + float(trees.expected()[trees.roots].sum())

        @F.pandas_udf("array<double>")
        def contributions(x: pd.Series) -> pd.Series:
            if "trees" not in cache:
                cache["trees"] = Trees.parse(text)
                cache["expected"] = cache["trees"].expected()
            found = cache["trees"].contributions(np.stack(x.to_numpy()), cache["expected"]) if len(x) else []
            return pd.Series(list(found), dtype="object")

        return df.withColumn("base", F.lit(base)).withColumn("contributions", contributions(
            F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)])))
