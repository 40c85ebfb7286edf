"""The search for learner settings, with few trees."""

from __future__ import annotations

import os

import numpy as np
import pytest

from churnflow.operators.boosting import fit_trees
from churnflow.operators.model import score
from churnflow.plans.master import master_table


def test_first_trees_are_a_smaller_fit():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + rng.normal(size=400) > 0).astype(float)
    large, small = [fit_trees(x, y, n, 0.1, 7, 20) for n in (12, 5)]
    both = large.probabilities(x, [5, 12])
    assert (both[:, 0] == small.probability(x)).all() and (both[:, 1] == large.probability(x)).all()
