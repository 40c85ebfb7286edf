"""Packing of tokenised documents into fixed-length sequences with a controlled mixture.

Each source is a queue of tokens.  A window is filled by deficit round-robin: every source
may send its share of the window, and what rounding leaves it short is carried to the next
one.  The tokens that source ``s`` has sent after ``r`` windows are therefore a plain function
of ``r``, so each task finds the place of its documents by itself, knowing only how many
tokens of each source stand in the blocks before its own.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.common import materialise
from churnflow.operators.broadcast import broadcast_if_small

END = 1
_CACHED_WORDS = 400_000
_PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")
_TOKENIZERS: dict = {}


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    For vocabularies that drop white space, so that a text's ids are those of its words in
    order.  The ids of words seen before are kept, up to a fixed number of words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = False
        self._words: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        return np.array(self._whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        parts = _PLAIN.fullmatch(word)
        if not parts:
            return self._encode(word)
        letters, marks = parts.groups()
        letters = letters.lower()
        ids = self._words.get(letters)
        if ids is None:
            ids = np.array([t.id for t in self._whole.model.tokenize(letters)], "<u4").tobytes()
            self._words[letters] = ids
        if not marks:
            return ids
        end = self._words.get(marks)
        if end is None:
            end = self._words[marks] = self._encode(marks)
        return ids + end

    def ids(self, text: str) -> bytes:
        # The tokenizer takes these for symbols, Python for white space.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._encode(text)
        words, known = text.split(), self._words
        if len(known) > _CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[word] for word in words])


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def tokenise(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``block, source, start, doc_id, n_tokens, ids`` for every document: its ids with the
    end id, and the tokens of the same source before it in its block (the rows of one task)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sent = _tokenizer(tokenizer_path), {}
        block, end = TaskContext.get().partitionId(), np.array([END], "<u4").tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [tokenizer.ids(t or "") + end for t in part.column("text").to_pylist()]
                sources, starts = part.column("source").to_pylist(), []
                for source, x in zip(sources, ids):
                    starts.append(sent.get(source, 0))
                    sent[source] = starts[-1] + len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(ids), pa.int32()), part.column("source").cast(pa.string()),
                     pa.array(starts, pa.int64()), part.column("doc_id").cast(pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["block", "source", "start", "doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
        run, "block int, source string, start long, doc_id long, n_tokens long, ids binary")


@dataclass(frozen=True)
class Phase:
    """A stretch of the packed stream in which each queue holds a constant share."""

    start: int                # of the stream
    size: int
    first: tuple[int, ...]    # tokens each queue has sent before
    below: tuple[int, ...]    # tokens the queues before each one send here; one more for the total


def plan_phases(totals: list[int], weights: list[float], window: int) -> list[Phase]:
    """Phases in which the queues that still hold tokens share each window by weight; one ends
    when a queue runs empty.  Weights in proportion to the totals give a single phase."""
    left, sent, phases, start = list(totals), [0] * len(totals), [], 0
    while any(left):
        total = sum(w for w, n in zip(weights, left) if n)
        length = min(n * total / w for w, n in zip(weights, left) if n)
        sends = [min(n, round(length * w / total)) if n else 0 for w, n in zip(weights, left)]
        # Rounding may leave a token of each queue.
        if sum(left) - sum(sends) <= len(left):
            sends = list(left)
        below = [0]
        for n in sends:
            below.append(below[-1] + n)
        phases.append(Phase(start, below[-1], tuple(sent), tuple(below)))
        start += below[-1]
        sent, left = [a + b for a, b in zip(sent, sends)], [a - b for a, b in zip(left, sends)]
    return phases


class Placement:
    """Places of a queue's tokens in the packed stream."""

    def __init__(self, phases: list[Phase], window: int):
        self._phases, self._window = phases, window

    def _sent(self, p: Phase, queue: int, windows: int) -> int:
        """Tokens that the queues up to ``queue`` have sent after so many windows of a phase."""
        return min(windows * self._window, p.size) * p.below[queue] // p.size

    def runs(self, queue: int, start: int, n: int) -> Iterator[tuple[int, int]]:
        """``place, length`` of the runs that tokens ``start`` to ``start + n`` of a queue form."""
        at, end = start, start + n
        k = bisect_right([p.first[queue] for p in self._phases], at) - 1
        while at < end:
            p = self._phases[k]
            own = p.below[queue + 1] - p.below[queue]
            x = at - p.first[queue]
            if x >= own:
                k += 1
                continue
            count = lambda r: self._sent(p, queue + 1, r) - self._sent(p, queue, r)
            r = x * p.size // own // self._window
            while count(r) > x:
                r -= 1
            while count(r + 1) <= x:
                r += 1
            # Within a window the queues follow each other.
            place = p.start + r * self._window + self._sent(p, queue, r + 1) - self._sent(p, queue, r) + x - count(r)
            length = min(end - at, count(r + 1) - x)
            yield place, length
            at += length


def _take_turns(rows: DataFrame, sources: DataFrame, weight: float, window: int) -> DataFrame:
    """``rows`` of several sources, ``first`` changed from the place in the source to that in
    the queue they share.

    A document's turn comes when its source, at its share of ``weight``, has sent what stands
    before it.  Turns are cut into steps in which all sources together send about a window.
    """
    least = weight / window
    turn = F.col("first") / F.greatest("weight", F.lit(least)) * least
    rows = (rows.join(broadcast_if_small(sources.select("source", "weight")), "source")
            .withColumn("turn", turn).withColumn("step", F.floor("turn")))
    steps = materialise(rows.groupBy("step").agg(F.sum("n_tokens").alias("n")), "shared-steps")
    steps = steps.select("step", (F.sum("n").over(Window.orderBy("step")) - F.col("n")).alias("base"))
    before = F.sum("n_tokens").over(Window.partitionBy("step").orderBy("turn", "source", "first")) - F.col("n_tokens")
    return (rows.withColumn("before", before).join(broadcast_if_small(steps), "step")
            .withColumn("first", F.col("base") + F.col("before")).drop("weight", "turn", "step", "before", "base"))


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, sequences_per_window: int = 64,
         weights: dict[str, float] | None = None, max_queues: int = 200) -> DataFrame:
    """One row for each piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and the piece's ``ids``.

    Every token of every document is in exactly one piece, and every sequence is full but the
    last.  Windows of ``sequences_per_window`` sequences hold the sources in the proportions
    of ``weights``, while they last; without weights, in those of the whole corpus, which
    every window then keeps to the end.  The ``max_queues`` sources with the most tokens have
    queues of their own.  The others share one, with the sum of their weights; in it their
    documents take turns by weight, and go on with the share of those that have run out.  A
    source that ``weights`` does not name has weight 1.  A null text
    is empty and gives the end id alone, a null source counts as an empty name, repeated rows
    are packed as often as they occur, and an empty table gives no rows.
    """
    window = length * sequences_per_window
    tokens = materialise(tokenise(docs, tokenizer_path), "token-ids")
    blocks = materialise(tokens.groupBy("source", "block").agg(F.sum("n_tokens").alias("n")), "token-blocks")
    sources = blocks.groupBy("source").agg(F.sum("n").alias("n"))
    if weights:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        sources = sources.join(given, "source", "left").fillna(1.0, ["weight"])
    else:
        sources = sources.withColumn("weight", F.col("n").cast("double"))
    top = sources.orderBy(F.desc("n"), "source").limit(max_queues).collect()
    total, weight = sources.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    totals, shares = [r.n for r in top], [r.weight for r in top]
    shared = total > sum(totals)
    if shared:
        totals.append(total - sum(totals))
        shares.append(weight - sum(shares))
    # Shares of less than a token a window would starve a queue.
    shares = [max(s, sum(shares) / window) for s in shares]
    placement = Placement(plan_phases(totals, shares, window), window)
    queue_of = {r.source: i for i, r in enumerate(top)}
    names = F.create_map(*[F.lit(x) for pair in queue_of.items() for x in pair]) if top else F.create_map()
    queue = F.coalesce(F.try_element_at(names.cast("map<string,int>"), F.col("source")), F.lit(len(top)))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("block")) - F.col("n")
    bases = blocks.withColumn("queue", queue).select("source", "block", "queue", before.alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, first, q, ids in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "first", "queue", "ids")]):
                at, n = 0, len(ids) // 4
                for place, run in placement.runs(q, first, n):
                    while run:
                        size = min(run, length - place % length)
                        piece = ids[4 * at:4 * (at + size)]
                        out.append((doc, at, size, zlib.crc32(piece), n, place // length, place % length, piece))
                        at, place, run = at + size, place + size, run - size
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 7 + [pa.binary()])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]) \
                if out else pa.RecordBatch.from_pylist([], schema)

    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(f, pa.int64()) for f in fields] + [("ids", pa.binary())])
    placed = tokens.join(broadcast_if_small(bases), ["source", "block"]).select(
        "doc_id", (F.col("base") + F.col("start")).alias("first"), "queue", "ids", "source", "n_tokens")
    if shared:
        rest = _take_turns(placed.where(F.col("queue") == len(top)), sources, shares[-1], window)
        placed = placed.where(F.col("queue") < len(top)).unionByName(rest)
    placed = placed.select("doc_id", "first", "queue", "ids")
    return placed.mapInArrow(cut, ", ".join(f"{f} long" for f in fields) + ", ids binary")


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
