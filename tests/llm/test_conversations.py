"""Repaired conversations equal those of a search that keeps every edited text.

All turns here are made up for the test.
"""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from marquee.llm.conversations import SYMBOLS, cheapest, compressed, frequent_pairs, matrices, repair_plans, repair_report, repaired_turns, turn_faults

SCHEMA = "conv_id long, turn long, role string, text string, at string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def searched(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cheapest edits of ``(role, text, fault)`` turns by trying all of them, state by state."""
    best = {"": (0, "", [])}

    def put(into: dict, state: str, way: tuple) -> None:
        if state not in into or way[:2] < into[state][:2]:
            into[state] = way

    def insert() -> None:
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for role in set(NEXT[state]) - {"s"}:
                    put(best, role, (cost + 5, edits + "I", [*lines, FULL[role] + ":"]))

    for role, text, fault in turns:
        insert()
        new: dict = {}
        for state, (cost, edits, lines) in best.items():
            put(new, state, (cost + 2, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            late = 5 * (fault == "truncated")
            if role[:1] and role[0] in NEXT[state]:
                put(new, role[0], (cost + late, edits + "K", [*lines, f"{role}:{text}"]))
            for to in set(NEXT[state]) - {"s"}:
                put(new, to, (cost + late + 1, edits + "R", [*lines, f"{FULL[to]}:{text}"]))
        best = new
    insert()
    return min((best[s] for s in ("", "a") if s in best), key=lambda w: w[:2])


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    rng = random.Random(5)
    texts = ["Yes.", "No!", "why", " \n", "", "Go on?", "é.\n"]
    return {c: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts)) for t in range(rng.randint(1, 14))] for c in range(150)}


def faults(turns: list[tuple]) -> list[tuple[str, str, str | None]]:
    out, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\r\x0b\x0c")
        out.append((role, text, "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


def test_report_equals_search(spark, conversations):
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    rows = spark.createDataFrame(rows, SCHEMA)
    report = {r.conv_id: r for r in repair_report(rows.repartition(3), rows).collect()}
    assert len(report) == len(conversations)
    for c, turns in conversations.items():
        marked = faults(turns)
        cost, edits, lines = searched(marked)
        got = report[c]
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, edits, sha256("\n".join(lines).encode()).hexdigest())
        assert [got.blank, got.duplicate, got.truncated] == [sum(f == name for *_, f in marked) for name in ("blank", "duplicate", "truncated")]


def test_repaired_turns_alternate(spark, conversations):
    rows = spark.createDataFrame([(c, *turn, "x") for c, turns in conversations.items() for turn in turns], SCHEMA)
    by_conversation: dict[int, list] = {}
    for r in repaired_turns(rows, repair_plans(turn_faults(rows))).collect():
        by_conversation.setdefault(r.conv_id, []).append(r)
    for turns in by_conversation.values():
        assert [t.at for t in turns] == sorted(t.at for t in turns)
        roles = "".join(t.role[0] for t in turns).removeprefix("s")
        assert roles and roles == "ua" * (len(roles) // 2)


def test_named_pairs_change_no_result(spark):
    """A grammar is only a shorter way to write the same symbols."""
    rng = random.Random(9)
    sequences = ["".join(rng.choices(SYMBOLS, k=rng.randint(1, 60))) for _ in range(200)] + ["ua" * 3000]
    rules = frequent_pairs(spark.createDataFrame([(s, 2) for s in sequences], "symbols string, times long"), passes=5)
    table = matrices(rules)
    assert len(compressed(sequences[-1], rules)) < 1000
    for s in sequences:
        assert cheapest([compressed(s, rules)], table) == cheapest([s[:7], s[7:]], table)


def test_nulls_repeats_gaps_and_missing_rows(spark):
    rows = spark.createDataFrame(
        [
            (1, None, None, None, "x"), (1, 5, "user", "Hi.", "x"), (1, 5, "user", "Hi.", "x"), (1, 8, "assistant", "Ho.", "x"),
            (None, None, "user", "Hi.", "x"), (2, None, "user", "", "x"),
        ],
        SCHEMA,
    )
    ids = spark.createDataFrame([(1,), (None,), (2,), (3,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(rows, ids).collect()}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].audit) == (2, 1, 1, "DKDK")
    assert (report[None].gaps, report[None].audit, report[None].cost) == (0, "D", 2)
    assert (report[2].audit, report[2].repaired_sha256) == ("D", sha256().hexdigest())
    assert (report[3].gaps, report[3].cost, report[3].audit, report[3].repaired_sha256) == (0, 0, "", sha256().hexdigest())
    assert repair_report(rows.limit(0), ids.limit(0)).collect() == []
