"""Conversation repair against an exhaustive search.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from churnflow.llm import conversation_repair
from churnflow.llm.conversation_repair import Repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """The cost, audit and hash of the best of all edits of (role, text, fault)."""
    heap, seen, best = [(0, "", 0, "", ())], set(), None
    while heap and (best is None or heap[0][0] <= best[0]):
        state = heapq.heappop(heap)
        if state in seen:
            continue
        seen.add(state)
        cost, audit, i, roles, lines = state
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found = (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
            best = min(best or found, found)
        if len(roles) < len(rows) + 2:
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, audit + "I", i, roles + new[0], (*lines, new + ":")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                for new, extra, letter in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    heapq.heappush(heap, (cost + extra, audit + letter, i + 1, roles + new[:1], (*lines, f"{new}:{text}")))
    return best


@pytest.mark.parametrize("settle", [2000, 1, 3])
def test_repairs_equal_exhaustive_search(monkeypatch, settle):
    monkeypatch.setattr(conversation_repair, "SETTLE_EVERY", settle)
    rng = random.Random(settle)
    for _ in range(100):
        repair, rows = Repair(0), []
        for i in range(rng.randrange(6)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "other"])
            text, fault = rng.choice([(f"w{i}.", ""), (f"w{i}.", ""), (f"w{i}", "truncated"), (" ", "blank"), (f"w{i}?", "duplicate")])
            rows.append((role, text, fault))
            repair.add(i, role, text, fault == "duplicate")
        assert repair.finish()[-3:] == cheapest(rows)


def test_long_conversations_are_settled_on_the_way():
    rng, repair = random.Random(5), Repair(0)
    for i in range(20_000):
        repair.add(i, rng.choice(["system", "user", "assistant"]), rng.choice(["yes.", "no", " "]), False)
    assert max(edits.depth for _, edits in repair.best.values()) < 3 * conversation_repair.SETTLE_EVERY
    assert len(repair.finish()[-2]) >= 20_000


def test_conversation_report(spark):
    rows = [(1, 0, "user", "Hi?", "x"), (1, 3, "assistant", "Hello", "x"), (1, 3, "assistant", "Hello", "x"), (1, None, "system", "Be kind.", "x"),
            (2, 5, None, None, "x"), (3, 1, "user", "Hi?", "x"), (None, 1, "user", "\n", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 4, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in
              ("", "system:Be kind.\nuser:Hi?\nassistant:Hello", "user:Hi?\nassistant:")}
    assert got == {1: (2, 0, 1, 1, 1, 7, "KKKD", digest["system:Be kind.\nuser:Hi?\nassistant:Hello"]),
                   2: (0, 1, 0, 0, 0, 4, "D", digest[""]), 3: (0, 0, 0, 0, 0, 3, "KI", digest["user:Hi?\nassistant:"]),
                   4: (0, 0, 0, 0, 0, 0, "", digest[""]), None: (0, 1, 0, 0, 0, 4, "D", digest[""])}
    assert repair_conversations(turns.limit(0)).count() == 0
