"""Conversation repair against a plain shortest-path search over labelled paths."""

from __future__ import annotations

import hashlib
import heapq
import random

from isobar.llm import repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(roles: str, faults: str) -> tuple[int, str]:
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(heap, (cost + 3, edits + "I", i, FOLLOWS[last]))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if faults[i] in "-t":
                more = 3 * (faults[i] == "t")
                heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, FOLLOWS[last]))
                if roles[i] == FOLLOWS[last] or (roles[i], last) == ("s", ""):
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles[i]))


def test_cheapest_edits_are_the_first_of_the_shortest():
    r = random.Random(1)
    for _ in range(3_000):
        n = r.randrange(12)
        roles, faults = "".join(r.choices("suuuaaa?", k=n)), "".join(r.choices("-----tbd", k=n))
        assert repair.cheapest_edits(roles, faults) == plain_repair(roles, faults)


def test_long_conversations_take_time_in_proportion():
    r = random.Random(2)
    roles, faults = "".join(r.choices("ua", k=30_000)), "".join(r.choices("---tbd", k=30_000))
    assert repair.cheapest_edits(roles, faults)[0] > 30_000


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"),
        (3, None, None, None), (3, 2, "user", " \n"), (4, 7, "tool", "Done."), (4, 7, "tool", "Done."),
        (None, 1, "assistant", "Yes."), (5, 1, "user", "a" * 3_000_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, edits string")
    found = repair.diagnose(turns.repartition(5))
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 1, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "IK"), 5: (0, 0, 0, 0, 0, 3, "KI"),
    }
    fixed = sorted(repair.repaired_turns(turns, found).where("conv_id IS NULL OR conv_id < 5").collect(), key=lambda r: (r.conv_id or 0, r.position))
    lines = {c: [f"{r.role}:{r.text}" for r in fixed if r.conv_id == c] for c in (1, 2, None)}
    assert lines == {1: ["system:Be brief.", "user:Hi.", "assistant:Hello!"], 2: ["user:Why?", "assistant:Because"], None: ["user:", "assistant:Yes."]}
    assert len(fixed) == 7
    for r in fixed:
        assert r.digest == hashlib.sha256("\n".join(lines[r.conv_id][: r.position]).encode()).hexdigest()
    assert repair.diagnose(turns.limit(0)).count() == repair.repaired_turns(turns.limit(0), found.limit(0)).count() == 0
