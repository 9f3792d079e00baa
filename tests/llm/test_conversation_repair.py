"""Conversation repair against a search for the cheapest edits, on turns made up for the test."""

import heapq
import random

import pytest

from acervo.llm import conversation_repair as repair
from acervo.llm.queries import repaired_digests

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and audit by Dijkstra's search over turns read and last role."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, role = heapq.heappop(heap)
        if (at, role) in seen:
            continue
        seen.add((at, role))
        if at == len(turns) and role in ("", "a"):
            return cost, audit
        after = NEXT[role]
        heapq.heappush(heap, (cost + 5, audit + "I", at, after))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, role))
            own, extra = turns[at].lower(), 5 * turns[at].isupper()
            if own == after or own == "s" and not role:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, own))
            if own != after and own.isalpha():
                heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, after))


@pytest.mark.parametrize("section", [1, 3, 48])
def test_repairs_are_the_cheapest(monkeypatch, section):
    monkeypatch.setattr(repair, "SECTION", section)
    repair._section.cache_clear()
    draw = random.Random(section)
    kinds = ["".join(draw.choices("suaxSUAX0123", weights=[3, 9, 9, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=draw.randint(0, 9))) for _ in range(800)]
    kinds.append("".join(draw.choices("uaUA2", k=150)))
    assert [repair.repair_roles(k) for k in kinds] == [cheapest(k) for k in kinds]
    repair._section.cache_clear()


def test_conversations_with_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"),
        (2, None, None, None), (2, 5, "user", "cut"), (None, 1, "assistant", "Yes."), (None, 2, "tool", "x ."),
        *((4, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 601)),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    numbered = repair.number(turns)
    audits = {r.conversation: r for r in repair.audit(numbered).collect()}
    faults = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for k, r in audits.items()}
    assert faults == {1: (1, 0, 1, 0, 1), 2: (0, 1, 0, 1, 1), None: (0, 0, 0, 0, 1), 4: (0, 0, 0, 0, 0)}
    assert (audits[1].cost, audits[1].audit) == (2, "KKKD")
    assert (audits[2].audit, audits[None].audit, audits[4].audit) == ("DD", "RR", "K" * 600)
    lines = {(r.conversation, r.position): (r.role, r.text) for r in repair.repaired(numbered, repair.audit(numbered)).collect()}
    assert [lines[None, i] for i in (0, 1)] == [("user", "Yes."), ("assistant", "x .")] and lines[4, 599] == ("assistant", "600.")
    assert repaired_digests(numbered).count() == 4
    assert repaired_digests(repair.number(turns.limit(0))).count() == 0
