"""Text hashes do not depend on how many bytes are hashed at a time."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from churnflow.llm import hashing
from churnflow.llm.linear import text_features


def test_stretches_do_not_change_the_result(monkeypatch):
    rng = random.Random(3)
    texts = ["", None, " ".join("é" * rng.randrange(1, 4) + str(rng.randrange(99)) for _ in range(400)), "x" * 900, " a  b ", "Z" * 99 + " end"]
    texts = pa.array(texts + texts[::-1])

    def hashes(size):
        monkeypatch.setattr(hashing, "MAX_BYTES", size)
        rows = [hashing.shingle_hashes(data, bounds, 5) for _, data, bounds in hashing.text_chunks(texts)]
        shingles = [found[a:b].tolist() for found, at in rows for a, b in zip(at, at[1:])]
        return shingles, [f.tolist() for f in text_features(texts)]

    whole = hashes(250_000)
    assert len(whole[0]) == len(whole[1]) == len(texts) and len(whole[0][2]) == 396
    for size in (1, 7, 64, 500, 1000):
        assert hashes(size) == whole
