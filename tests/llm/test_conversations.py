"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from depotlens.llm import conversations, jobs

ROWS = "conv_id long, turn long, role string, text string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(turns: list[tuple[str, int]]) -> tuple[int, str, str]:
    """Cheapest edits by Dijkstra's algorithm with whole strings: cost, least letters, roles."""
    heap = [(0, "", "", 0)]
    while True:
        cost, letters, roles, at = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, roles
        after = NEXT[roles[-1:]]
        if len(letters) <= 2 * len(turns) + 3:
            heapq.heappush(heap, (cost + 2, letters + "I", roles + after, at))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", roles, at + 1))
            if fault not in (conversations.BLANK, conversations.DUPLICATE):
                extra = int(fault == conversations.CUT)
                heapq.heappush(heap, (cost + 2 + extra, letters + "R", roles + after, at + 1))
                if initial == after or (initial == "s" and not roles):
                    heapq.heappush(heap, (cost + extra, letters + "K", roles + initial, at + 1))


def test_cheapest_edits():
    rng = random.Random(4)
    states = {"s": conversations.SYSTEM, "u": conversations.USER, "a": conversations.ASSISTANT, "x": 0}
    for _ in range(500):
        turns = [(rng.choice("suaauax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(6))]
        got = conversations.cheapest_edits(bytes(states[i] for i, _ in turns), bytes(f for _, f in turns))
        assert got == search(turns)[:2], turns


def test_long_conversation():
    cost, audit = conversations.cheapest_edits(bytes([2, 3, 3] * 100_000), bytes(300_000))
    assert cost == 200_000 and len(audit) >= 300_000


def test_repaired_turns(spark):
    rng = random.Random(6)
    texts = ["Fine.", "Cut off", " \n", "", None, "What? ", "Other!", "x" * 50_000 + "."]
    roles = ["user", "assistant", "system", None, "tool", ""]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles[:rng.randrange(2, 7)]), rng.choice(texts))
            for c in [None, *range(40)] for _ in range(rng.randrange(1, 9))]
    rows += rows[:20]
    got = {r.conv_id: r for r in jobs.repair_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    assert set(got) == {r[0] for r in rows}
    for key, found in got.items():
        own = [(t, r or (" " if r is None else ""), " " if x is None else x) for c, t, r, x in rows if c == key]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        seen, faults = set(), []
        for _, role, text in own:
            end = text.strip(" \t\n\v\f\r")[-1:]
            faults.append(1 if not end else 2 if (role, text) in seen else 3 if end not in ".!?" else 0)
            seen.add((role, text))
        cost, audit, state = search([(r[:1] or "x", f) for (_, r, _), f in zip(own, faults)])
        left, lines, turns = iter(own), [], iter(state)
        for letter in audit:
            _, role, text = (None, None, "") if letter == "I" else next(left)
            if letter != "D":
                to = next(turns)
                lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[to]}:{text}")
        numbers = {t for t, _, _ in own if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert tuple(found)[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(1), faults.count(2), faults.count(3),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_no_conversations_and_other_columns(spark):
    assert jobs.repair_conversations(spark.createDataFrame([], ROWS)).collect() == []
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "a", 5)], ROWS + ", key string, at int")
    assert [r.audit for r in jobs.repair_conversations(rows).collect()] == ["KI"]
