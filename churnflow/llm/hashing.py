"""Word and shingle hashes of whole text batches, computed on their bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}
# Bytes hashed at a time; the arrays for it take about forty times as much memory.
MAX_BYTES = 250_000


def powers(base: int, n: int) -> np.ndarray:
    """``base**0, base**1, ...`` modulo 2**64, at least ``n`` of them."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 2 * MAX_BYTES), base, np.uint64)
        factors[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(factors)
    return have


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number with its bits spread over all places."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, row bounds`` of stretches of up to ``MAX_BYTES``; a longer text has
    one of its own.  Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + MAX_BYTES, "right")) - 1)
        yield low, data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        low = high


def _whole_words(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in stretches that end at white space, of ``MAX_BYTES`` unless a word is longer."""
    low = 0
    while low < len(data):
        high = min(low + MAX_BYTES, len(data))
        if high < len(data):
            inner = np.flatnonzero(_SPACE[data[low + 1:high]])
            if len(inner):
                high = low + 1 + int(inner[-1])
            else:
                while high < len(data) and not _SPACE[data[high]]:
                    high += 1
        yield data[low:high]
        low = high


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between white space, A-Z as a-z, and the word bounds of each row."""
    n = len(data)
    if n > MAX_BYTES and len(bounds) == 2:
        parts = list(_whole_words(data))
        if len(parts) > 1:
            words = np.concatenate([word_hashes(part, np.array([0, len(part)]))[0] for part in parts])
            return words, np.array([0, len(words)])
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_SPACE[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    edges = bounds[:-1][bounds[:-1] < n]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(inside[:n] & ~np.append(inside[1:n], False))
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < n)]
    cut = np.unique(cut[inside[cut] & inside[cut - 1]]) - 1
    ends = np.union1d(ends, cut) + 1 if len(cut) else ends + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, n)[:n], out=sums[1:])
    inverse = powers(pow(_BASE, -1, 2**64), n + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row and their row bounds; a row with fewer
    words has one for its whole sequence, a row without words none."""
    words, rows = word_hashes(data, bounds)
    counts = np.diff(rows)
    factors = powers(0xD6E8FEB86659FD93, size + 1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for i in range(size):
        runs += padded[i:i + len(words)] * factors[i + 1]
    keep = np.ones(len(words), bool)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        low, high = rows[row], rows[row + 1]
        runs[low] = (words[low:high] * factors[1:high - low + 1]).sum() + np.uint64(high - low)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    # The last words of a row start no run of their own.
    last = np.repeat(rows[:-1] + lengths, counts)
    keep = np.arange(len(words)) < last
    return mixed(runs[keep]), np.concatenate([[0], np.cumsum(lengths)])
