"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; a pair of codewords is a cell.
No vector of a cell scores more against a query than the sum of its two half bounds
(inner product with the codeword plus query length times the radius of the codeword's
members).  A query visits cells in falling order of that sum and stops once no unvisited
cell can change its answer, so the answers are exact however coarse the codebooks are.

The codebooks are fitted on a bounded sample; every vector is indexed.  Cells are cut into
parts of bounded size.  A search sends queries to the parts they need and holds one part
and a few queries in a task's memory at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import materialise

SAMPLE_ROWS = 10_000
ROWS_PER_PART = 65_536
CELLS_PER_HALF = 4
SEED_ROWS = 2_000
QUERIES_AT_ONCE = 64

ROW = "vec_id long, label long, vector binary"
FOUND = "anchor_id long, label long, vector binary, found array<struct<lost:long,vec_id:long>>"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        lowest_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best
    ``negatives`` rows of other labels that score between ``lowest_percent`` of the
    positive's score and that score.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  A component x counts as floor(scale * x); a score is the inner
    product of those numbers, exact up to 2^53.  Higher scores come first, ties by smaller
    ``vec_id``.

    Rows with a null id, label or vector, or a component that is null or not finite, take no
    part.  Of several rows with one id the one with the least label and vector counts.
    Shorter vectors are filled up with zeros.  An empty table gives no rows, and so does an
    anchor without a positive or without a fitting negative.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding")).dropna()
    size = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.abs(x)))
    count, width, largest = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(F.array_max(size))).first()
    encode = _encoder(width or 0, scale, scale * (largest or 0.0))
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).limit(2 * SAMPLE_ROWS)
    learned = encode(sample.select("embedding").toArrow()["embedding"].combine_chunks())[1].astype(np.float64)
    index = Index(rows, encode, learned, max(CELLS_PER_HALF, round((count / ROWS_PER_PART) ** 0.5)))

    anchors = index.rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    none = F.array().cast("array<struct<lost:long,vec_id:long>>")
    near = index.visit(anchors.withColumn("found", none), lambda found: (0, SEED_ROWS, -np.inf), _positives(positives), positives)
    first = materialise(near, "negatives-near")

    def unseen(found: list) -> tuple:
        return SEED_ROWS, np.inf, -found[-1]["lost"] if len(found) == positives else -np.inf

    best = materialise(index.visit(first, unseen, _positives(positives), positives), "negatives-positives")

    def window(found: list) -> tuple:
        wanted = [-f["lost"] for f in found if f["lost"] <= 0]
        return (0, np.inf, min(wanted) * lowest_percent / 100) if wanted else (0, 0, np.inf)

    score = (-F.col("lost")).alias("positive_score")
    chosen = index.search(best, window, _negatives(negatives, lowest_percent))
    chosen = chosen.groupBy("anchor_id", F.col("query").alias("positive_score")).agg(_best("lost", "vec_id", negatives).alias("chosen"))
    pairs = best.select("anchor_id", F.inline("found")).select("anchor_id", F.col("vec_id").alias("positive_id"), score)
    return (pairs.join(chosen, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("chosen").alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), "positive_score", (-F.col("negative.lost")).alias("negative_score")))


class Index:
    """All vectors by cell, with what the bounds need: codewords, radii and cell sizes."""

    def __init__(self, rows: DataFrame, encode: Callable, sample: np.ndarray, codewords: int):
        cut = sample.shape[1] // 2
        self.halves = (slice(0, cut), slice(cut, None))
        self.codes = codes = [_codebook(sample[:, h], codewords) for h in self.halves]
        halves = self.halves

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole, values = encode(batch["embedding"])
                near = [_nearest(values[:, h].astype(np.float64), c) for h, c in zip(halves, codes)]
                kept = batch.filter(pa.array(whole))
                yield pa.record_batch({
                    "vec_id": kept["vec_id"], "label": kept["label"], "vector": pa.array([v.tobytes() for v in values], pa.binary()),
                    "cell": pa.array(near[0][0] * codewords + near[1][0], pa.int64()),
                    "r0": pa.array(near[0][1], pa.float64()), "r1": pa.array(near[1][1], pa.float64())})

        cells = rows.mapInArrow(assign, ROW + ", cell long, r0 double, r1 double")
        one = F.min(F.struct("label", "vector", "cell", "r0", "r1"))
        self.rows = materialise(cells.groupBy("vec_id").agg(one.alias("one")).select("vec_id", "one.*"), "negatives-index")
        self.kind = encode.kind
        self.codewords = codewords
        # One row for each cell, that is at most the square of the number of codewords.
        sizes = self.rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("r0").alias("r0"), F.max("r1").alias("r1")).collect()
        self.sizes = {r.cell: r.n for r in sizes}
        self.radii = np.full((2, codewords), -np.inf)
        for r in sizes:
            for half, (code, radius) in enumerate(zip(divmod(r.cell, codewords), (r.r0, r.r1))):
                self.radii[half, code] = max(self.radii[half, code], radius)
        crowded = {c: -(-n // ROWS_PER_PART) for c, n in self.sizes.items() if n > ROWS_PER_PART}
        self.parts = crowded
        pieces = F.lit(1)
        if crowded:
            pieces = F.coalesce(F.create_map(*[F.lit(x) for pair in crowded.items() for x in pair])[F.col("cell")], F.lit(1))
        self.placed = self.rows.select((F.col("cell") * 2**20 + F.pmod(F.xxhash64("vec_id"), pieces)).alias("part"),
                                       "vec_id", "label", "vector")

    def search(self, queries: DataFrame, plan: Callable, answer: Callable) -> DataFrame:
        """``answer`` of every part that a query needs.  ``plan`` turns what a query has found
        into (rows visited before, rows to visit, lowest score that still matters)."""
        codes, radii, halves, codewords = self.codes, self.radii, self.halves, self.codewords
        sizes, parts, kind = self.sizes, self.parts, self.kind

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                targets = []
                for vector, found in zip(batch["vector"].to_pylist(), batch["found"].to_pylist()):
                    q = np.frombuffer(vector, kind).astype(np.float64)
                    bounds = [c @ q[h] + np.linalg.norm(q[h]) * r for c, h, r in zip(codes, halves, radii)]
                    before, wanted, lowest = plan(found)
                    seen, own = 0, []
                    for bound, i, j in falling_sums(*bounds):
                        # Rounding moves a bound by far less than this.
                        if seen >= before + wanted or bound + 1e-9 * abs(bound) + 1e-6 < lowest:
                            break
                        cell = i * codewords + j
                        if cell in sizes:
                            if seen >= before:
                                own += [cell * 2**20 + k for k in range(parts.get(cell, 1))]
                            seen += sizes[cell]
                    targets.append(own)
                yield pa.record_batch({**{n: batch[n] for n in ("anchor_id", "label", "vector", "found")},
                                       "part": pa.array(targets, pa.list_(pa.int64()))})

        asked = queries.mapInArrow(route, FOUND + ", part array<long>").withColumn("part", F.explode("part"))
        both = self.placed.select("part", F.lit(False).alias("asks"), "vec_id", "label", "vector",
                                  F.lit(None).cast("array<long>").alias("wanted")).unionByName(
            asked.select("part", F.lit(True).alias("asks"), F.col("anchor_id").alias("vec_id"), "label", "vector",
                         F.transform("found", lambda f: -f["lost"]).alias("wanted")))
        return both.repartition("part").sortWithinPartitions("part", "asks", "vec_id").mapInArrow(
            _answers(answer, kind), "anchor_id long, query long, lost long, vec_id long")

    def visit(self, queries: DataFrame, plan: Callable, answer: Callable, keep: int) -> DataFrame:
        """``queries`` with the best ``keep`` rows found so far, this search included."""
        new = self.search(queries, plan, answer).select("anchor_id", "lost", "vec_id")
        both = new.unionByName(queries.select("anchor_id", F.inline("found")))
        best = both.groupBy("anchor_id").agg(_best("lost", "vec_id", keep).alias("new"))
        return queries.join(best, "anchor_id", "left").select("anchor_id", "label", "vector", F.coalesce("new", "found").alias("found"))


def _best(first: str, second: str, keep: int) -> Column:
    """The least pairs.  A part hands in at most ``keep`` of them for a query."""
    return F.slice(F.array_sort(F.collect_set(F.struct(first, second))), 1, keep)


def falling_sums(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Every pair (i, j) with a[i] + b[j], largest sum first, without forming all pairs."""
    x, y = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
    heap = [(-(a[x[0]] + b[y[0]]), 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        if total == np.inf:
            return
        yield -total, int(x[i]), int(y[j])
        if i + 1 < len(x) and j == 0:
            heapq.heappush(heap, (-(a[x[i + 1]] + b[y[0]]), i + 1, 0))
        if j + 1 < len(y):
            heapq.heappush(heap, (-(a[x[i]] + b[y[j + 1]]), i, j + 1))


def _encoder(width: int, scale: float, largest: float) -> Callable:
    """A function from embeddings to (rows that take part, their whole numbers)."""
    kind = np.dtype("<i2" if largest < 2**15 - 1 else "<i4" if largest < 2**31 - 1 else "<f8")

    def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ends = np.concatenate([[0], np.cumsum(np.diff(column.offsets.to_numpy()))])
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        whole = bad[ends[1:]] == bad[ends[:-1]]
        rows, lengths = np.zeros((len(whole), width), np.float64), np.diff(ends)
        at = np.arange(len(values)) - np.repeat(ends[:-1], lengths)
        rows[np.repeat(np.arange(len(whole)), lengths), at] = values
        return whole, np.floor(scale * rows[whole]).astype(kind)

    encode.kind = kind
    return encode


def _nearest(x: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row and the distance to it."""
    apart = (codes**2).sum(1) - 2 * x @ codes.T
    code = apart.argmin(1) if len(x) else np.zeros(0, np.int64)
    return code, np.linalg.norm(x - codes[code], axis=1)


def _codebook(x: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """k-means; codewords that win no row stay where they are."""
    picked = np.random.default_rng(0).permutation(len(x))[:size]
    codes = np.zeros((size, x.shape[1]))
    codes[:len(picked)] = x[picked]
    for _ in range(rounds if len(x) else 0):
        near, _ = _nearest(x, codes)
        for k in np.unique(near):
            codes[k] = x[near == k].mean(0)
    return codes


def _top(scores: np.ndarray, ids: np.ndarray, keep: int) -> list[tuple[int, int]]:
    """The best rows as (negated score, id)."""
    if len(scores) > keep:
        among = scores >= np.partition(scores, -keep)[-keep]
        scores, ids = scores[among], ids[among]
    order = np.lexsort((ids, -scores))[:keep]
    return [(-int(scores[k]), int(ids[k])) for k in order]


def _positives(keep: int) -> Callable:
    def answer(scores, ids, labels, own, label, wanted):
        same = (labels == label) & (ids != own)
        return [(0, *pair) for pair in _top(scores[same], ids[same], keep)]
    return answer


def _negatives(keep: int, lowest_percent: int) -> Callable:
    def answer(scores, ids, labels, own, label, wanted):
        out = []
        for score in {w for w in wanted if w >= 0}:
            fits = np.flatnonzero((scores <= score) & (100 * scores >= lowest_percent * score))
            fits = fits[labels[fits] != label]
            out += [(score, *pair) for pair in _top(scores[fits], ids[fits], keep)]
        return out
    return answer


def _answers(answer: Callable, kind: np.dtype) -> Callable:
    """Reads, part by part, its vectors and then the queries sent to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stored, ready = None, [], None
        for batch in batches:
            parts, asks = batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(parts)]):
                if b == a:
                    continue
                if parts[a] != part:
                    part, stored, ready = parts[a], [], None
                vectors = np.frombuffer(b"".join(batch["vector"].slice(a, b - a).to_pylist()), kind).reshape(b - a, -1)
                if not asks[a]:
                    stored.append((ids[a:b], labels[a:b], vectors))
                    continue
                if ready is None:
                    ready = [np.concatenate(x) for x in zip(*stored)]
                    ready[2] = ready[2].astype(np.float64).T
                wanted, out = batch["wanted"].slice(a, b - a).to_pylist(), []
                for at in range(0, b - a, QUERIES_AT_ONCE):
                    scores = vectors[at:at + QUERIES_AT_ONCE].astype(np.float64) @ ready[2]
                    for k, row in enumerate(scores, at):
                        out += [(int(ids[a + k]), *r) for r in answer(row, ready[0], ready[1], ids[a + k], labels[a + k], wanted[k])]
                columns = list(zip(*out)) or [[]] * 4
                yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "query", "lost", "vec_id"), columns)})
    return run
