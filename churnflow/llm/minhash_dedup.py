"""Near-duplicate documents by b-bit MinHash.

Of each document's word shingles, 128 hash minima are taken.  Bands of five minima give the
candidate pairs; of every minimum four bits are kept, and two documents' packed bits estimate
their similarity: equal minima agree in all four, others by chance once in 16 times.  Beside
them, 512 parity bits of the shingle set bound from below in how many shingles two documents
differ, which tells short texts apart more sharply.  Likely pairs are confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.buckets import link_buckets
from churnflow.llm.common import materialise, unused_name
from churnflow.llm.hashing import mixed, shingle_hashes, text_chunks
from churnflow.operators.broadcast import broadcast_if_small

N_MINIMA, BAND, BITS = 128, 5, 4
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**31, N_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 2**32, N_MINIMA, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# One column for 64 minima and one of their bits.
_PACKED = [[f"bits{bit}_{part}" for part in range(N_MINIMA // 64)] for bit in range(BITS)]
_PACKED_NAMES = [name for names in _PACKED for name in names]
# Whether an odd number of shingles falls on each of so many places, 64 to a column.
N_PARITIES = 512
_PARITY_NAMES = [f"odd_{part}" for part in range(N_PARITIES // 64)]
_SKETCH = ["n_shingles", *_PACKED_NAMES, *_PARITY_NAMES]


def _set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a set of distinct hashes."""
    return int(mixed(hashes * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64).view(np.int64))


def _parities(hashes: np.ndarray) -> np.ndarray:
    places = (hashes % np.uint64(N_PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=N_PARITIES) & 1).astype(bool)).view(np.int64)


def _signatures(size: int):
    n_bands = N_MINIMA // BAND

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, bounds in text_chunks(batch.column("text")):
                hashes, rows = shingle_hashes(data, bounds, size)
                n = len(rows) - 1
                counts, keys = np.zeros(n, np.int64), np.zeros(n, np.int64)
                odd = np.zeros((n, len(_PARITY_NAMES)), np.int64)
                for i in np.flatnonzero(np.diff(rows)):
                    own = np.unique(hashes[rows[i]:rows[i + 1]])
                    counts[i], keys[i], odd[i] = len(own), _set_key(own), _parities(own)
                full = np.flatnonzero(counts)
                minima = np.zeros((n, N_MINIMA), np.uint32)
                if len(full):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k in range(N_MINIMA):
                        minima[full, k] = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], rows[full])
                low = mixed(minima.astype(np.uint64)).astype(np.uint8)
                packed = [column for bit in range(BITS)
                          for column in np.packbits(low >> bit & 1, axis=1).view(np.int64).T]
                grouped = minima[:, :n_bands * BAND].reshape(n, n_bands, BAND).astype(np.uint64)
                bands = mixed((grouped * _BAND_FACTORS).sum(axis=2) + np.arange(n_bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n).cast(pa.int64()), pa.array(counts), pa.array(keys),
                     *map(pa.array, packed), *map(pa.array, odd.T),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * n_bands),
                                              pa.array(bands.view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "item", *_PACKED_NAMES, *_PARITY_NAMES, "bands"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column("text")):
                hashes, rows = shingle_hashes(data, bounds, size)
                sets = [np.unique(hashes[a:b]) for a, b in zip(rows, rows[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["item", "set"])
    return run


def _likely(min_percent: int):
    """Whether set sizes and parities allow the threshold and the minima's bits estimate a
    similarity of at least the threshold less five standard deviations.  Two minima's bits
    agree with a chance of similarity + (1 - similarity) / 2**BITS.  Parities differ in as many
    places as the sets do in shingles at most."""
    agree = min_percent / 100 + (1 - min_percent / 100) / 2**BITS
    least = N_MINIMA * agree - 5 * (N_MINIMA * agree * (1 - agree)) ** 0.5

    def test(a: str, b: str) -> Column:
        differ = sum(F.bit_count(reduce(Column.bitwiseOR, [F.col(a + c).bitwiseXOR(F.col(b + c)) for c in columns]))
                     for columns in zip(*_PACKED))
        sizes = F.col(a + "n_shingles"), F.col(b + "n_shingles")
        odd = sum(F.bit_count(F.col(a + c).bitwiseXOR(F.col(b + c))) for c in _PARITY_NAMES)
        return ((100 * F.least(*sizes) >= min_percent * F.greatest(*sizes)) & (F.lit(N_MINIMA) - differ >= least)
                & ((100 + min_percent) * odd <= (100 - min_percent) * (sizes[0] + sizes[1])))
    return test


def near_duplicates(docs: DataFrame, min_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when the shared part of their distinct word shingles (white-space
    words, A-Z in lower case) is at least ``min_percent`` of all their shingles; a text with
    fewer words is one shingle.  ``component_id`` is the smallest doc_id that links lead to,
    and ``kept`` marks the document that has it.  A null, empty or blank text has no shingles
    and no links.  Documents with equal shingle sets are compared once, for all of them.  At
    similarity 0.85 a pair shares no band once in a million times, at 0.8 once in 20,000.
    """
    signed = materialise(docs.select("doc_id", "text").mapInArrow(
        _signatures(shingle_words),
        ", ".join(f"{c} long" for c in ["doc_id", "n_shingles", "item", *_PACKED_NAMES, *_PARITY_NAMES]) + ", bands array<long>"), "signatures")
    classes = materialise(signed.where("n_shingles > 0").groupBy("item").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in [*_SKETCH, "bands"]]),
        "shingle-classes")

    def confirm(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
        ids = materialise(classes.join(needed, "item").select(F.col("first_id").alias("_needed")).distinct(), "compared")
        texts = docs.select("doc_id", "text").join(
            broadcast_if_small(ids), F.col("doc_id").eqNullSafe(F.col("_needed")), "left_semi")
        # A repeated doc_id may have other texts too.
        sets = materialise(texts.select("text").mapInArrow(_shingle_sets(shingle_words), "item long, set array<long>")
                           .join(needed, "item", "left_semi").dropDuplicates(["item"]), "shingle-sets")
        both = (pairs.join(sets.select(F.col("item").alias("a"), F.col("set").alias("x")), "a")
                .join(sets.select(F.col("item").alias("b"), F.col("set").alias("y")), "b")
                .select("a", "b", F.size("x").alias("nx"), F.size("y").alias("ny"),
                        F.size(F.array_intersect("x", "y")).alias("same")))
        return both.where(100 * F.col("same") >= min_percent * (F.col("nx") + F.col("ny") - F.col("same"))).select("a", "b")

    members = classes.select("item", F.explode("bands").alias("bucket"))
    groups = link_buckets(members, classes.select("item", *_SKETCH), _likely(min_percent), confirm, "near-duplicates")
    named = classes.select("item", "first_id").join(groups.withColumnRenamed("node", "item"), "item", "left")
    firsts = materialise(named.where("component is not null").groupBy("component").agg(F.min("first_id").alias("lowest")), "first-ids")
    named = named.join(firsts, "component", "left").select("item", F.coalesce("lowest", "first_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "item").join(named, "item", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns kept: the one with the
    smallest doc_id.  Rows that repeat both doc_id and text count once; different texts under
    one doc_id are judged each by itself."""
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    ids = materialise(keyed.groupBy(F.col(key).alias("row")).agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "row-keys")
    # With the keys for ids, each text has a group of its own.
    groups = materialise(near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), min_percent)
                         .select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row"), "row-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first")).select("first.row")
    copies = groups.select("row").join(first, "row", "left_anti").withColumnRenamed("row", key)
    left = keyed.join(copies, key, "left_anti")
    return (left if ids.where("n > 1").isEmpty() else left.dropDuplicates([key])).select(*docs.columns)
