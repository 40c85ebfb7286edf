"""Repairs the structure of chat conversations at the least cost and says what was done.

A repaired conversation is empty or holds an optional system turn and then user and
assistant turns in alternation.  Turns can be kept, given another role or deleted, and empty
turns can be inserted.  The edits made so far are a chain of linked nodes, so the few
candidates at each turn share their common beginning.  Of two equally cheap chains the one
whose letters come first wins: their longest common prefix is found by jumping back over
ancestors with equal hashes.

A conversation passes through one task in turn order, because the hash of its text has to be
computed in that order.  The task never holds a whole one: as soon as all candidates agree on
a beginning, its text is hashed and dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Whatever one candidate can still become, any other can for this much: an insertion to have the
# same turn last, and one system turn deleted instead of kept.
LARGEST_LEAD = INSERT_COST + DELETE_COST

# Turns between two attempts to settle what the candidates have in common.
SETTLE_EVERY = 2_000

# What has been said so far: nothing, a system turn, a question without answer, whole exchanges.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
COMPLETE = (EMPTY, ANSWERED)
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
NEXT = {EMPTY: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
IN_ORDER = ("su", "ua", "au")

REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts the turn numbers missing between the first and the last.  A turn is ``blank``
    without a character other than white space, else ``duplicate`` if an earlier turn has its role
    and text, else ``truncated`` if its last such character is not one of ``.!?``.  ``illegal``
    counts neighbours whose roles do not follow each other.  ``cost`` and ``audit`` (one letter an
    edit: keep, re-role, delete, insert) describe the cheapest repair, ``repaired_sha256`` its
    ``role:text`` lines.

    Null turn numbers come first, turns with one number in the order of role and text.  A null
    role or text counts as one space.  Repeated rows are duplicates.  Conversations that only
    ``conversations`` has are reported as empty.  Null ids form one conversation.  Empty tables
    give no rows, other columns are ignored.
    """
    spaces = {c: F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text")}
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.lit(True).alias("said"),
                        *[e.alias(c) for c, e in spaces.items()])
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        rows = rows.unionByName(ids.select("conv_id", F.lit(False).alias("said")), allowMissingColumns=True)
    order = ["turn", "role", "text"]
    # Both sorts work on the one shuffle by conversation.
    alike = Window.partitionBy("conv_id", "said", "role", "text").orderBy("turn")
    rows = (rows.repartition("conv_id").withColumn("again", F.row_number().over(alike) > 1)
            .sortWithinPartitions("conv_id", F.col("said"), *order, "again"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "said", *order, "again").mapInArrow(_repaired, REPORT.format(id_type))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, names = None, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    id_type = None
    for batch in batches:
        id_type, done = batch["conv_id"].type, []
        for conv, said, turn, role, text, again in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or conv != current.conv_id:
                if current is not None:
                    done.append((current.conv_id, *current.finish()))
                current = Repair(conv)
            if said:
                current.add(turn, role, text, again)
        if done:
            yield _batch(done, id_type, names)
    if current is not None:
        yield _batch([(current.conv_id, *current.finish())], id_type, names)


def _batch(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    ids, *values = zip(*rows)
    return pa.record_batch({"conv_id": pa.array(ids, id_type), **dict(zip(names, map(pa.array, values)))})


class Edits:
    """The last edit of a chain.  ``back[k]`` is the node 2^k edits earlier."""

    __slots__ = ("letter", "line", "depth", "hash", "back")

    def __init__(self, before: Edits | None, letter: str = "", line: str | None = None):
        self.letter, self.line = letter, line
        self.depth, self.hash, self.back = 0, 0, ()
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * 1_000_003 + ord(letter)) % (2**61 - 1)
            back, node, k = [before], before, 0
            while k < len(node.back):
                node = node.back[k]
                back.append(node)
                k += 1
            self.back = tuple(back)

    def at(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node


def _same(a: Edits, b: Edits) -> bool:
    """Whether two chains of equal length are equal; equal hashes are checked letter by letter
    back to where the chains meet."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` come before those of ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if _same(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and not _same(x.back[k], y.back[k]):
            x, y = x.back[k], y.back[k]
    return x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.best: dict[int, tuple[int, Edits]] = {EMPTY: (0, Edits(None))}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.numbers = self.since = 0
        self.first = self.last = self.role = None
        self.audit, self.digest, self.lines = bytearray(), hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.role is not None and self.role[:1] + role[:1] not in IN_ORDER:
            self.illegal += 1
        self.role = role
        final = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not final else "duplicate" if again else "truncated" if final not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        found: dict[int, tuple[int, Edits]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        self._insert()
        for state, (cost, edits) in self.best.items():
            self._offer(found, state, cost + DELETE_COST, edits, DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            kept = KEPT.get((state, role[:1]))
            if kept is not None:
                self._offer(found, kept, cost + extra, edits, KEEP, f"{role}:{text}")
            new, after = NEXT[state]
            self._offer(found, after, cost + extra + REROLE_COST, edits, REROLE, f"{new}:{text}")
        limit = min(cost for cost, _ in found.values()) + LARGEST_LEAD
        self.best = {state: best for state, best in found.items() if best[0] <= limit}
        self.since += 1
        if self.since >= SETTLE_EVERY:
            self._settle()

    @staticmethod
    def _offer(found: dict, state: int, cost: int, edits: Edits, letter: str, line: str | None) -> bool:
        old = found.get(state)
        if old is not None and old[0] < cost:
            return False
        new = Edits(edits, letter, line)
        if old is None or cost < old[0] or comes_first(new, old[1]):
            found[state] = (cost, new)
            return True
        return False

    def _insert(self) -> None:
        """Turns inserted here: the cheapest states first, as every insertion adds to the cost."""
        waiting = sorted(self.best, key=lambda s: self.best[s][0])
        while waiting:
            state = waiting.pop(0)
            cost, edits = self.best[state]
            role, after = NEXT[state]
            if self._offer(self.best, after, cost + INSERT_COST, edits, INSERT, f"{role}:"):
                waiting = sorted({*waiting, after}, key=lambda s: self.best[s][0])

    def _settle(self) -> None:
        """Hash and drop the beginning that all candidates share."""
        self.since = 0
        ends = [edits for _, edits in self.best.values()]
        depth = min(e.depth for e in ends)
        low, high = 0, depth
        while low < high:
            middle = (low + high + 1) // 2
            if len({id(e.at(middle)) for e in ends}) == 1:
                low = middle
            else:
                high = middle - 1
        shared = ends[0].at(low)
        self._write(shared)
        # The rest starts anew, so that nothing refers to the nodes written.
        moved = {id(shared): Edits(None)}
        for state, (cost, edits) in self.best.items():
            chain = []
            while id(edits) not in moved:
                chain.append(edits)
                edits = edits.back[0]
            node = moved[id(edits)]
            for old in reversed(chain):
                node = moved[id(old)] = Edits(node, old.letter, old.line)
            self.best[state] = (cost, node)

    def _write(self, edits: Edits) -> None:
        chain = []
        while edits.back:
            chain.append(edits)
            edits = edits.back[0]
        for e in reversed(chain):
            self.audit += e.letter.encode()
            if e.line is not None:
                self.digest.update(("\n" * (self.lines > 0) + e.line).encode())
                self.lines += 1

    def finish(self) -> tuple:
        self._insert()
        complete = {s: self.best[s] for s in COMPLETE if s in self.best}
        cost, edits = min(complete.values(), key=lambda b: b[0])
        for other_cost, other in complete.values():
            if other_cost == cost and other is not edits and comes_first(other, edits):
                edits = other
        self._write(edits)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.counts.values(), self.illegal, cost, self.audit.decode(), self.digest.hexdigest()
